WITH
-- include: history/first_loaded
, sums AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, count(*) AS n,
        count(DISTINCT clientid) AS unique_clients, count(*) FILTER (status = 'Одобрена') AS approved,
        (sum(requestedamount) * 200)::HUGEINT AS amounts,
        count(*) FILTER (load_dttm = (SELECT max(load_dttm) FROM stage_applications)) AS added
    FROM first_loaded
    GROUP BY 1
)
SELECT month, n AS total_applications, unique_clients, approved,
    (((amounts + sign(amounts) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(15, 2) AS avg_requested_amount, added
FROM sums
