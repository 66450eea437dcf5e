WITH lines AS (
    SELECT lineid, tablename, string_split(linetext, chr(9)) AS f FROM export_lines WHERE len(f) = 8
),
texts (lineid, column_name, value, most) AS (
    SELECT lineid, 'fullname', f[2], 100 FROM lines WHERE tablename = 'clients'
    UNION ALL SELECT lineid, 'email', f[4], 100 FROM lines WHERE tablename = 'clients'
    UNION ALL SELECT lineid, 'phone', f[5], 20 FROM lines WHERE tablename = 'clients'
    UNION ALL SELECT lineid, 'status', f[5], 20 FROM lines WHERE tablename = 'applications'
),
numbers (lineid, column_name, value, overflows) AS (
    SELECT lineid, 'requestedamount', f[4], try_cast(f[4] AS DECIMAL(15, 2)) IS NULL
    FROM lines WHERE tablename = 'applications'
    UNION ALL SELECT lineid, 'paymentratio', f[8], try_cast(f[8] AS DECIMAL(5, 2)) IS NULL
    FROM lines WHERE tablename = 'applications'
)
SELECT lineid, column_name, 'too_long' AS problem, length(value)::INTEGER AS value_length
FROM texts WHERE length(value) > most
UNION ALL
SELECT lineid, column_name, 'overflow', length(value)::INTEGER
FROM numbers WHERE overflows AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
