-- The versions current on 2025-06-01, and the clients for whom all of them are known.
current_clients AS (
    FROM stage_clients WHERE load_dttm <= TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY load_dttm DESC) = 1
),
current_jobs AS (
    FROM stage_job_categories WHERE load_dttm <= TIMESTAMP '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY jobcategoryid ORDER BY load_dttm DESC) = 1
),
profiles AS (
    SELECT clientid, fullname, year(age(TIMESTAMP '2025-06-01', dateofbirth::TIMESTAMP))::INTEGER AS client_age,
        categoryname AS job_category, score AS credit_score,
        (SELECT count(*) FROM applications a WHERE a.clientid = c.clientid) AS applications_count
    FROM current_clients c JOIN current_jobs USING (jobcategoryid) JOIN credit_scores USING (creditscoreid)
)
