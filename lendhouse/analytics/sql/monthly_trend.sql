WITH span AS (
    SELECT generate_series(date_trunc('month', min(applicationdate))::TIMESTAMP, max(applicationdate), INTERVAL 1 MONTH)
    FROM applications
),
typed AS (
    SELECT applicationid, loantypeid, date_trunc('month', applicationdate)::TIMESTAMP AS month
    FROM applications JOIN loan_products USING (loanproductid)
),
series AS (
    SELECT loantypeid, month, count(applicationid) AS n,
        nullif(lag(count(applicationid), 12) OVER (PARTITION BY loantypeid ORDER BY month), 0) AS before
    FROM (SELECT loantypeid, unnest((FROM span)) AS month FROM loan_types) LEFT JOIN typed USING (loantypeid, month)
    GROUP BY loantypeid, month
)
SELECT loantypeid, month, n AS application_count,
    (sum(n) OVER (PARTITION BY loantypeid ORDER BY month ROWS 2 PRECEDING))::BIGINT AS last_3_months,
    (sum(n) OVER (PARTITION BY loantypeid ORDER BY month))::BIGINT AS running_total,
    ((20000 * (n - before) + sign(n - before) * before) // (2 * before) * 0.01)::DECIMAL(15, 2) AS yearly_growth
FROM series
