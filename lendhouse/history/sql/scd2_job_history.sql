WITH loaded AS (
    SELECT jobcategoryid, categoryname, load_dttm FROM stage_job_categories
    WHERE load_dttm < TIMESTAMP '2025-05-31 20:00:00'
    UNION
    SELECT jobcategoryid, categoryname, TIMESTAMP '2025-05-31 20:00:00' FROM job_categories WHERE categoryname <> ''
),
changes AS (
    FROM loaded
    QUALIFY categoryname IS DISTINCT FROM lag(categoryname) OVER (PARTITION BY jobcategoryid ORDER BY load_dttm)
)
SELECT jobcategoryid, categoryname, load_dttm AS valid_from_dttm,
    coalesce(strftime(lead(load_dttm) OVER (PARTITION BY jobcategoryid ORDER BY load_dttm), '%Y-%m-%d %H:%M:%S'),
        '9999-12-31 23:59:59') AS valid_to_dttm
FROM changes
