WITH ranked AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, productname, count(*) AS n,
        (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, productname))::INTEGER AS place,
        (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS total
    FROM applications JOIN loan_products USING (loanproductid)
    GROUP BY 1, 2
)
SELECT this.month, this.place AS product_rank, this.productname, this.n AS application_count,
    ((20000 * this.n + this.total) // (2 * this.total) * 0.01)::DECIMAL(5, 2) AS share, before.place AS previous_rank
FROM ranked this
LEFT JOIN ranked before ON before.productname = this.productname AND before.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 5
