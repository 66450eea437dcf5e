WITH outcomes AS (
    SELECT a.applicationid, loanproductid, requestedamount, a.status = 'Одобрена' AS is_approved,
        is_approved AND count(loanid) > 0 AS is_funded, sum(amount) AS paid
    FROM applications a LEFT JOIN loans USING (applicationid)
    GROUP BY a.applicationid, loanproductid, requestedamount, a.status
)
SELECT loanproductid, productname, count(applicationid) AS application_count,
    count(*) FILTER (is_approved) AS approved, count(*) FILTER (is_funded) AS funded,
    coalesce(sum(requestedamount) FILTER (is_funded), 0)::DECIMAL(25, 2) AS requested_amount,
    coalesce(sum(paid) FILTER (is_funded), 0)::DECIMAL(25, 2) AS issued_amount,
    ((20000 * approved + application_count) // nullif(2 * application_count, 0) * 0.01)::DECIMAL(5, 2) AS approval_rate,
    ((20000 * funded + approved) // nullif(2 * approved, 0) * 0.01)::DECIMAL(5, 2) AS funding_rate
FROM loan_products LEFT JOIN outcomes USING (loanproductid)
GROUP BY loanproductid, productname
