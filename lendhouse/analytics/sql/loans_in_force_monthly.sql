WITH book AS (
    SELECT amount, startdate, enddate, clientid FROM loans LEFT JOIN applications USING (applicationid)
    WHERE amount > 0 AND startdate < enddate
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(startdate))::TIMESTAMP, max(startdate), INTERVAL 1 MONTH))
        AS month
    FROM book
),
touching AS (
    SELECT *, enddate >= month + INTERVAL 1 MONTH AS runs_on
    FROM months LEFT JOIN book ON startdate < month + INTERVAL 1 MONTH AND enddate >= month
)
SELECT month, count(*) FILTER (startdate >= month) AS started, count(*) FILTER (NOT runs_on) AS ended,
    count(*) FILTER (runs_on) AS in_force,
    coalesce(sum(amount) FILTER (runs_on), 0)::DECIMAL(25, 2) AS amount_in_force,
    count(DISTINCT clientid) FILTER (runs_on) AS borrowers
FROM touching
GROUP BY month
