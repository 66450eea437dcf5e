WITH lifetimes AS (
    SELECT clientid, count(*) AS lifetime_applications, min(applicationdate) AS first_at FROM applications GROUP BY ALL
)
SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, clientid, count(*) AS monthly_applications,
    lifetime_applications, bool_or(applicationdate = first_at) AS is_first_month
FROM applications JOIN lifetimes USING (clientid)
GROUP BY ALL
