SELECT applicationid, clientid, lead(applicationid) OVER in_order AS next_applicationid,
    lead(status) OVER in_order AS next_status,
    lead(if(status = 'Одобрена', applicationid, NULL) IGNORE NULLS) OVER in_order AS approved_applicationid,
    (lead(if(status = 'Одобрена', applicationdate::DATE, NULL) IGNORE NULLS) OVER in_order
        - applicationdate::DATE)::INTEGER AS days_to_approval
FROM applications
WINDOW in_order AS (PARTITION BY clientid ORDER BY applicationdate, applicationid)
QUALIFY status = 'Отклонена'
