WITH
-- include: history/client_versions
, merged (source_table, load_dttm, inserted) AS (
    SELECT 'stage_clients', load_dttm, opens FROM client_rows
    UNION ALL
    SELECT 'stage_job_categories', load_dttm,
        categoryname IS DISTINCT FROM lag(categoryname) OVER (PARTITION BY jobcategoryid ORDER BY load_dttm)
    FROM (SELECT DISTINCT * FROM stage_job_categories)
    UNION ALL
    SELECT 'stage_applications', load_dttm, load_dttm = min(load_dttm) OVER (PARTITION BY applicationid)
    FROM (SELECT DISTINCT * FROM stage_applications)
),
batches AS (
    SELECT source_table, load_dttm, count(*) AS num_rows_extracted, count(*) FILTER (inserted) AS num_rows_loaded
    FROM merged GROUP BY ALL
    UNION ALL SELECT 'loan_types', TIMESTAMP '2025-05-31 20:00:00', count(*), count(*) FROM loan_types
    UNION ALL SELECT 'credit_scores', TIMESTAMP '2025-05-31 20:00:00', count(*), count(*) FROM credit_scores
    UNION ALL SELECT 'loan_products', TIMESTAMP '2025-05-31 20:00:00', count(*), count(*) FROM loan_products
    UNION ALL SELECT 'loans', TIMESTAMP '2025-05-31 20:00:00', count(*), count(*) FROM loans
)
SELECT *, (sum(num_rows_loaded) OVER (PARTITION BY source_table ORDER BY load_dttm))::BIGINT AS num_rows_after,
    'SUCCESS' AS status
FROM batches
