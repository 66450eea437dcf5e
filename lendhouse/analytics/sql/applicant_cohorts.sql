WITH firsts AS (
    SELECT clientid, date_trunc('month', min(applicationdate))::TIMESTAMP AS cohort_month FROM applications GROUP BY ALL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, applicationdate)::INTEGER AS months_since, cohort_size,
    count(DISTINCT clientid) AS active_clients, count(*) AS application_count,
    ((20000 * active_clients + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_rate
FROM applications JOIN firsts USING (clientid) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
