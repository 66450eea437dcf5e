-- Every loaded row is a version, and stays open until a later row differs from it.
WITH loaded_clients AS (SELECT DISTINCT * FROM stage_clients WHERE load_dttm <= TIMESTAMP '2025-06-01'),
loaded_jobs AS (SELECT DISTINCT * FROM stage_job_categories WHERE load_dttm <= TIMESTAMP '2025-06-01'),
open_clients AS (
    FROM loaded_clients c
    WHERE NOT EXISTS (
        FROM loaded_clients later
        WHERE later.clientid = c.clientid AND later.load_dttm > c.load_dttm AND (
            later.fullname <> c.fullname OR later.dateofbirth <> c.dateofbirth OR later.email <> c.email
            OR later.phone IS DISTINCT FROM c.phone OR later.registrationdate <> c.registrationdate
            OR later.jobcategoryid <> c.jobcategoryid OR later.creditscoreid <> c.creditscoreid
        )
    )
),
open_jobs AS (
    FROM loaded_jobs j
    WHERE NOT EXISTS (
        FROM loaded_jobs later
        WHERE later.jobcategoryid = j.jobcategoryid AND later.load_dttm > j.load_dttm
            AND later.categoryname <> j.categoryname
    )
),
lifetimes AS (SELECT clientid, count(*) AS lifetime FROM applications GROUP BY clientid),
profiles AS (
    SELECT clientid, year(age(TIMESTAMP '2025-06-01', dateofbirth::TIMESTAMP))::INTEGER AS client_age,
        categoryname AS job_category, score AS credit_score, sum(lifetime) AS applications_count
    FROM open_clients
    JOIN open_jobs USING (jobcategoryid)
    JOIN credit_scores USING (creditscoreid)
    JOIN lifetimes USING (clientid)
    GROUP BY ALL
),
-- include: marts/applicants_by_month
FROM applicants_by_month
