SELECT creditscoreid, score, count(DISTINCT c.clientid) AS client_count, count(applicationid) AS application_count
FROM credit_scores LEFT JOIN bank_clients c USING (creditscoreid) LEFT JOIN applications USING (clientid)
WHERE score < 300 OR score > 850
GROUP BY ALL
