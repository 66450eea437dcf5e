WITH aged AS (
    SELECT *, year(applicationdate) - year(dateofbirth)
        - (strftime(applicationdate, '%m-%d') < strftime(dateofbirth, '%m-%d'))::INTEGER AS years
    FROM applications JOIN bank_clients USING (clientid) LEFT JOIN credit_scores USING (creditscoreid)
)
SELECT jobcategoryid,
    CASE WHEN years >= 50 THEN '50_plus' WHEN years >= 35 THEN '35_49' WHEN years >= 25 THEN '25_34' ELSE 'under_25' END
        AS age_band,
    if(score BETWEEN 300 AND 850, score // 50 * 50, -1) AS score_band,
    count(*) AS application_count, count(DISTINCT clientid) AS unique_clients,
    count(*) FILTER (status = 'Одобрена') AS approved,
    ((20000 * approved + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS approval_rate
FROM aged
GROUP BY 1, 2, 3
