-- The applications mart. (200 * total +- n) // (2 * n) is total / n in hundredths, halves away from zero.
dated AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, *
    FROM applications LEFT JOIN loan_products USING (loanproductid)
),
favourites AS (
    SELECT month, productname FROM dated WHERE productname IS NOT NULL GROUP BY month, productname
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, productname) = 1
),
sums AS (
    SELECT month, count(*) AS n, count(DISTINCT clientid) AS unique_clients,
        count(*) FILTER (status = 'Одобрена') AS approved,
        count(*) FILTER (status = 'Отклонена') AS rejected,
        count(*) FILTER (status = 'Аннулирована') AS canceled,
        count(*) FILTER (status = 'Анализ') AS analysis,
        (sum(requestedamount) * 200)::HUGEINT AS amounts,
        sum(processingtime) * 200 AS seconds,
        (sum(paymentratio) * 200)::HUGEINT AS ratios
    FROM dated
    GROUP BY month
),
applications_by_month AS (
    SELECT month, n AS total_applications, unique_clients, approved, rejected, canceled, analysis,
        ((20000 * approved + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS approval_rate,
        (((amounts + sign(amounts) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(15, 2) AS avg_requested_amount,
        (((seconds + sign(seconds) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_processing_seconds,
        (((ratios + sign(ratios) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(5, 2) AS avg_payment_ratio,
        productname AS most_popular_product
    FROM sums LEFT JOIN favourites USING (month)
)
