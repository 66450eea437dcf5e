WITH lines AS (
    SELECT lineid, string_split(linetext, chr(9)) AS f FROM export_lines WHERE tablename = 'clients' AND len(f) = 8
),
typed AS (
    SELECT try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS clientid,
        nullif(f[2], '\N') AS fullname,
        CASE WHEN f[3] >= '0001' AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d')
            THEN try_cast(f[3] AS DATE) END AS dateofbirth,
        nullif(f[4], '\N') AS email,
        nullif(f[5], '\N') AS phone,
        CASE WHEN f[6] >= '0001' AND regexp_full_match(f[6], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(f[6] AS TIMESTAMP) END AS registrationdate,
        try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS BIGINT) AS jobcategoryid,
        try_cast(regexp_extract(f[8], '^-?[0-9]+$') AS BIGINT) AS creditscoreid,
        lineid
    FROM lines
),
accepted AS (
    FROM typed
    WHERE COLUMNS(* EXCLUDE (phone)) IS NOT NULL
        AND length(fullname) <= 100 AND length(email) <= 100 AND coalesce(length(phone), 0) <= 20
)
SELECT *, count(*) OVER (PARTITION BY clientid) AS accepted_lines
FROM accepted
QUALIFY lineid = max(lineid) OVER (PARTITION BY clientid)
