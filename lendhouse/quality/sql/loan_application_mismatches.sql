WITH paid AS (
    SELECT a.applicationid, a.status, requestedamount, count(loanid) AS loan_count,
        coalesce(sum(amount), 0)::DECIMAL(25, 2) AS loan_amount, bool_or(startdate < applicationdate) AS early
    FROM applications a LEFT JOIN loans l USING (applicationid)
    GROUP BY ALL
),
findings AS (
    SELECT *, 'approved_without_loan' AS finding FROM paid WHERE status = 'Одобрена' AND loan_count = 0
    UNION ALL SELECT *, 'loan_without_approval' FROM paid WHERE status <> 'Одобрена' AND loan_count > 0
    UNION ALL SELECT *, 'several_loans' FROM paid WHERE loan_count >= 2
    UNION ALL SELECT *, 'over_request' FROM paid WHERE loan_count > 0 AND loan_amount > requestedamount
    UNION ALL SELECT *, 'starts_before_application' FROM paid WHERE early
)
SELECT applicationid, finding, loan_count, loan_amount FROM findings
