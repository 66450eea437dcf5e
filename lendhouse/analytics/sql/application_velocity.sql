SELECT applicationid, clientid, count(*) OVER one_day AS prior_24h, count(*) OVER thirty_days AS prior_30d,
    coalesce(sum(requestedamount) OVER thirty_days, 0)::DECIMAL(25, 2) AS requested_30d,
    count(*) FILTER (status = 'Отклонена') OVER thirty_days AS rejected_30d
FROM applications
WINDOW
    one_day AS (PARTITION BY clientid ORDER BY applicationdate
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    thirty_days AS (PARTITION BY clientid ORDER BY applicationdate
        RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
