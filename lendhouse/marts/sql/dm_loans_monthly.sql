WITH issued AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, clientid, amount, l.status,
        productname, typename, interestrate
    FROM loans l JOIN applications USING (applicationid)
    LEFT JOIN loan_products USING (loanproductid) LEFT JOIN loan_types USING (loantypeid)
),
products AS (
    SELECT month, productname FROM issued WHERE productname IS NOT NULL GROUP BY month, productname
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, productname) = 1
),
types AS (
    SELECT month, typename FROM issued WHERE typename IS NOT NULL GROUP BY month, typename
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, typename) = 1
),
sums AS (
    SELECT month, count(*) AS n, count(DISTINCT clientid) AS clients, sum(amount) AS total,
        (sum(amount) * 200)::HUGEINT AS amounts,
        count(*) FILTER (status = 'Активен') AS active_loans,
        count(*) FILTER (status = 'Просрочен') AS overdue_loans,
        count(*) FILTER (status = 'Закрыт') AS closed_loans,
        (sum(interestrate) * 200)::HUGEINT AS rates, nullif(count(interestrate), 0) AS rated
    FROM issued
    GROUP BY month
)
SELECT month, n AS loans_issued, clients AS unique_clients_with_loans, total::DECIMAL(25, 2) AS total_amount_issued,
    (((amounts + sign(amounts) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(15, 2) AS avg_loan_amount,
    productname AS most_popular_product, typename AS most_popular_type, active_loans, overdue_loans, closed_loans,
    ((20000 * overdue_loans + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS overdue_rate,
    (((rates + sign(rates) * rated) // (2 * rated))::BIGINT * 0.01)::DECIMAL(5, 2) AS avg_interest_rate
FROM sums LEFT JOIN products USING (month) LEFT JOIN types USING (month)
