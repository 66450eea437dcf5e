WITH runs AS (
    FROM (SELECT DISTINCT applicationid, load_dttm, status FROM stage_applications)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY applicationid ORDER BY load_dttm)
)
SELECT b.applicationid, b.load_dttm, a.status AS from_status, b.status AS to_status, a.load_dttm AS held_since,
    (row_number() OVER (PARTITION BY b.applicationid ORDER BY b.load_dttm))::INTEGER AS change_number
FROM runs b ASOF JOIN runs a ON a.applicationid = b.applicationid AND b.load_dttm > a.load_dttm
