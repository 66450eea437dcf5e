WITH held (source_table, clientid, email) AS (
    SELECT 'bank_clients', clientid, email FROM bank_clients
    UNION ALL
    SELECT 'stage_clients', clientid, email FROM stage_clients
    QUALIFY load_dttm = max(load_dttm) OVER (PARTITION BY clientid)
)
SELECT source_table, email, count(DISTINCT clientid) AS holders,
    min(clientid) AS lowest_clientid, max(clientid) AS highest_clientid
FROM held
GROUP BY ALL
HAVING holders > 1
