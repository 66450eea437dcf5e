WITH
-- include: marts/current_profiles
SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, count(*) AS total_applications,
    count(*) FILTER (c.clientid IS NULL) AS no_client,
    count(*) FILTER (c.clientid IS NOT NULL AND j.jobcategoryid IS NULL) AS no_job,
    count(*) FILTER (j.jobcategoryid IS NOT NULL AND s.creditscoreid IS NULL) AS no_score,
    count(*) FILTER (j.jobcategoryid IS NOT NULL AND s.creditscoreid IS NOT NULL) AS profiled
FROM applications LEFT JOIN current_clients c USING (clientid)
LEFT JOIN current_jobs j USING (jobcategoryid) LEFT JOIN credit_scores s USING (creditscoreid)
GROUP BY ALL
