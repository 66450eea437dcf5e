SELECT applicationid, a.clientid, c.jobcategoryid, categoryname, c.creditscoreid, score
FROM applications a
ASOF LEFT JOIN (SELECT DISTINCT * FROM stage_clients) c ON c.clientid = a.clientid AND applicationdate >= c.load_dttm
ASOF LEFT JOIN (SELECT DISTINCT * FROM stage_job_categories) j
    ON j.jobcategoryid = c.jobcategoryid AND applicationdate >= j.load_dttm
LEFT JOIN credit_scores s ON s.creditscoreid = c.creditscoreid
