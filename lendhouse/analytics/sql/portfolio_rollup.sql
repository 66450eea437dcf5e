WITH booked AS (
    SELECT loantypeid, loanproductid, date_trunc('month', applicationdate)::TIMESTAMP AS month, clientid, amount,
        l.status, (amount * 100)::HUGEINT AS cents, (interestrate * 100)::HUGEINT AS basis_points
    FROM loans l JOIN applications USING (applicationid) JOIN loan_products USING (loanproductid)
    WHERE amount > 0
)
SELECT CASE grouping(loantypeid, loanproductid, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'product' WHEN 3 THEN 'type' ELSE 'all' END AS grain,
    loantypeid, loanproductid, month, count(*) AS loan_count, count(DISTINCT clientid) AS borrowers,
    sum(amount)::DECIMAL(25, 2) AS total_amount,
    coalesce(sum(amount) FILTER (status = 'Просрочен'), 0)::DECIMAL(25, 2) AS overdue_amount,
    (((2 * sum(cents * basis_points) + sign(sum(cents * basis_points)) * sum(cents)) // (2 * sum(cents)))::BIGINT
        * 0.01)::DECIMAL(5, 2) AS weighted_rate
FROM booked
GROUP BY ROLLUP (loantypeid, loanproductid, month)
HAVING count(*) > 0
