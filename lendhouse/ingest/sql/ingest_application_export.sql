WITH lines AS (
    SELECT lineid, string_split(linetext, chr(9)) AS f FROM export_lines WHERE tablename = 'applications'
),
typed AS (
    SELECT lineid,
        try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS applicationid,
        try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS clientid,
        CASE WHEN f[3] >= '0001' AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(f[3] AS TIMESTAMP) END AS applicationdate,
        try_cast(regexp_extract(f[4], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(15, 2)) AS requestedamount,
        f[5] AS status,
        try_cast(regexp_extract(f[6], '^-?[0-9]+$') AS INTEGER) AS processingtime,
        try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS BIGINT) AS loanproductid,
        try_cast(regexp_extract(f[8], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS paymentratio
    FROM lines
),
judged AS (
    SELECT lineid, CASE
        WHEN f IS NULL OR len(f) <> 8 THEN 'field_count'
        WHEN list_contains(f, '\N') THEN 'missing_value'
        WHEN applicationid IS NULL OR clientid IS NULL OR applicationdate IS NULL OR requestedamount IS NULL
            OR processingtime IS NULL OR loanproductid IS NULL OR paymentratio IS NULL THEN 'bad_value'
        WHEN length(status) > 20 THEN 'too_long'
    END AS reject_reason
    FROM lines JOIN typed USING (lineid)
)
SELECT judged.*, typed.* EXCLUDE (lineid)
FROM judged LEFT JOIN typed ON typed.lineid = CASE WHEN reject_reason IS NULL THEN judged.lineid END
