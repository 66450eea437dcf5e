WITH
-- include: history/client_versions
, jobs AS (
    SELECT jobcategoryid, arg_max(categoryname, load_dttm) AS categoryname
    FROM stage_job_categories WHERE load_dttm <= TIMESTAMP '2024-12-31 20:00:03'
    GROUP BY ALL
)
SELECT v.* EXCLUDE (valid_to_dttm), categoryname
FROM client_versions v LEFT JOIN jobs USING (jobcategoryid)
WHERE valid_from_dttm <= TIMESTAMP '2024-12-31 20:00:03'
QUALIFY valid_from_dttm = max(valid_from_dttm) OVER (PARTITION BY clientid)
