WITH
-- include: quality/valid_rows
SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, coalesce(reject_reason, 'valid') AS outcome,
    count(*) AS application_count, sum(requestedamount)::DECIMAL(25, 2) AS requested_amount
FROM checked_applications
GROUP BY ALL
