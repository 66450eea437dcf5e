WITH sorted AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, status, count(*) AS n,
        list(processingtime ORDER BY processingtime) AS times
    FROM applications
    GROUP BY ALL
)
SELECT month, status, n AS application_count, times[(50 * n + 99) // 100] AS p50, times[(90 * n + 99) // 100] AS p90,
    times[(99 * n + 99) // 100] AS p99, times[n] AS max_seconds
FROM sorted
