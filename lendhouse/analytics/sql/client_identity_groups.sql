WITH RECURSIVE
-- include: analytics/client_links
, reach (start, clientid) AS (
    SELECT clientid, clientid FROM bank_clients
    UNION
    SELECT start, other FROM reach JOIN links USING (clientid)
)
SELECT start AS clientid, min(reach.clientid) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach
GROUP BY start
