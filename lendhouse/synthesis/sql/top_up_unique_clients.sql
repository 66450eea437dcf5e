WITH candidates AS (
    SELECT lineid, f[2] AS fullname, f[4] AS email
    FROM (SELECT lineid, string_split(linetext, chr(9)) AS f FROM export_lines WHERE tablename = 'clients')
    WHERE len(f) = 8 AND contains(f[4], '@')
    QUALIFY lineid = min(lineid) OVER (PARTITION BY f[4])
)
SELECT (SELECT coalesce(max(clientid), 0) FROM bank_clients) + row_number() OVER (ORDER BY lineid) AS clientid,
    lineid, fullname, email
FROM candidates ANTI JOIN bank_clients USING (email)
