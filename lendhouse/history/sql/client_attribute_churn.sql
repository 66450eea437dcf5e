WITH cells AS (
    FROM (SELECT DISTINCT clientid, load_dttm, COLUMNS(* EXCLUDE (clientid, load_dttm))::VARCHAR FROM stage_clients)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (clientid, load_dttm))))
),
steps AS (
    SELECT load_dttm, attribute, value, row_number() OVER loads AS position,
        position > 1 AND value IS DISTINCT FROM lag(value) OVER loads AS is_change, lag(value, 2) OVER loads AS older
    FROM cells
    WINDOW loads AS (PARTITION BY clientid, attribute ORDER BY load_dttm)
)
SELECT load_dttm, attribute, count(*) FILTER (position > 1) AS compared, count(*) FILTER (is_change) AS changed,
    count(*) FILTER (is_change AND value IS NULL) AS cleared,
    count(*) FILTER (is_change AND position > 2 AND value IS NOT DISTINCT FROM older) AS reverted
FROM steps
GROUP BY ALL
