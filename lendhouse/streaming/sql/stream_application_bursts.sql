WITH pauses AS (
    SELECT *, applicationdate > lag(applicationdate) OVER (PARTITION BY clientid ORDER BY applicationdate)
        + INTERVAL 30 MINUTES AS after_pause
    FROM applications
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY clientid ORDER BY applicationdate) AS burst FROM pauses
)
SELECT clientid, min(applicationdate) AS first_at, max(applicationdate) AS last_at, count(*) AS application_count,
    sum(requestedamount)::DECIMAL(25, 2) AS requested_amount
FROM numbered
GROUP BY clientid, burst
HAVING count(*) >= 3
