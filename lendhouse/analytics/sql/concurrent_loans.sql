WITH book AS (
    SELECT clientid, amount, startdate, enddate FROM loans JOIN applications USING (applicationid)
    WHERE amount > 0 AND startdate < enddate
),
events (clientid, moment, step, amount) AS (
    SELECT clientid, startdate, 1, amount FROM book UNION ALL SELECT clientid, enddate, -1, -amount FROM book
),
running AS (
    SELECT clientid, moment, step, sum(step) OVER so_far AS loans, sum(amount) OVER so_far AS amount
    FROM events
    WINDOW so_far AS (PARTITION BY clientid ORDER BY moment)
)
SELECT clientid, count(*) FILTER (step = 1) AS loan_count, max(loans)::BIGINT AS peak_loans,
    first(moment ORDER BY loans DESC, moment) AS peak_at, max(amount)::DECIMAL(25, 2) AS peak_amount
FROM running
GROUP BY clientid
