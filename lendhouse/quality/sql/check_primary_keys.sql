WITH staged (source_table, row_id, load_dttm) AS (
    SELECT 'stage_job_categories', jobcategoryid, load_dttm FROM stage_job_categories
    UNION ALL SELECT 'stage_clients', clientid, load_dttm FROM stage_clients
    UNION ALL SELECT 'stage_applications', applicationid, load_dttm FROM stage_applications
)
SELECT source_table, row_id, load_dttm::DATE AS load_date, count(*) AS row_count,
    count(DISTINCT load_dttm) AS batch_count
FROM staged
GROUP BY ALL
HAVING count(*) > 1
