WITH RECURSIVE
-- include: analytics/client_links
, reach (clientid, hops, nearest_clientid) USING KEY (clientid) AS (
    SELECT DISTINCT clientid, 0, clientid
    FROM loans l JOIN applications USING (applicationid) JOIN bank_clients USING (clientid)
    WHERE l.status = 'Просрочен'
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_clientid)
    FROM reach JOIN links USING (clientid)
    WHERE other NOT IN (SELECT clientid FROM recurring.reach)
    GROUP BY other
)
SELECT * FROM reach
