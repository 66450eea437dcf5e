WITH moments AS (
    SELECT clientid, load_dttm AS moment FROM stage_clients
    UNION
    SELECT clientid, j.load_dttm FROM stage_clients c JOIN stage_job_categories j USING (jobcategoryid)
    WHERE j.load_dttm > c.load_dttm
),
starts AS (
    SELECT m.clientid, moment, categoryname
    FROM moments m
    ASOF JOIN (SELECT DISTINCT * FROM stage_clients) c ON c.clientid = m.clientid AND moment >= c.load_dttm
    ASOF LEFT JOIN (SELECT DISTINCT * FROM stage_job_categories) j
        ON j.jobcategoryid = c.jobcategoryid AND moment >= j.load_dttm
    WINDOW in_order AS (PARTITION BY m.clientid ORDER BY moment)
    QUALIFY row_number() OVER in_order = 1 OR categoryname IS DISTINCT FROM lag(categoryname) OVER in_order
)
SELECT clientid, moment AS valid_from_dttm,
    coalesce(strftime(lead(moment) OVER (PARTITION BY clientid ORDER BY moment), '%Y-%m-%d %H:%M:%S'),
        '9999-12-31 23:59:59') AS valid_to_dttm,
    categoryname
FROM starts
