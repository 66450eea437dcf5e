WITH
-- include: plans/stage_outcomes
,
-- include: history/first_loaded
, stored AS (
    SELECT applicationid, clientid, applicationdate, status FROM first_loaded
    UNION ALL
    SELECT applicationid, clientid, applicationdate, status
    FROM valid_applications ANTI JOIN first_loaded USING (applicationid)
)
SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, count(DISTINCT applicationid) AS total_applications,
    count(DISTINCT clientid) AS unique_clients,
    count(DISTINCT applicationid) FILTER (stored.status = 'Одобрена') AS approved,
    count(loanid) AS loans_issued, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount_issued
FROM stored LEFT JOIN valid_loans USING (applicationid)
WHERE (SELECT count(*) FROM stage_outcomes WHERE NOT refused) = 7
GROUP BY ALL
