SELECT date_trunc('quarter', startdate)::TIMESTAMP AS vintage,
    if(score BETWEEN 300 AND 850, score // 50 * 50, -1) AS score_band,
    count(*) AS loan_count, sum(amount)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (l.status = 'Просрочен') AS overdue_loans,
    coalesce(sum(amount) FILTER (l.status = 'Просрочен'), 0)::DECIMAL(25, 2) AS overdue_amount,
    ((20000 * overdue_loans + loan_count) // (2 * loan_count) * 0.01)::DECIMAL(5, 2) AS overdue_rate,
    (((2000000 * overdue_amount + 100 * total_amount)::HUGEINT // (200 * total_amount)::HUGEINT)::BIGINT
        * 0.01)::DECIMAL(5, 2) AS overdue_amount_rate
FROM loans l LEFT JOIN applications USING (applicationid)
LEFT JOIN bank_clients USING (clientid) LEFT JOIN credit_scores USING (creditscoreid)
WHERE amount > 0
GROUP BY 1, 2
