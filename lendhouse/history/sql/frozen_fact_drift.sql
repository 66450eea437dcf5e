WITH
-- include: history/first_loaded
SELECT applicationid, 'changed' AS drift,
    concat_ws(',',
        if(f.clientid IS DISTINCT FROM a.clientid, 'clientid', NULL),
        if(f.applicationdate IS DISTINCT FROM a.applicationdate, 'applicationdate', NULL),
        if(f.requestedamount IS DISTINCT FROM a.requestedamount, 'requestedamount', NULL),
        if(f.status IS DISTINCT FROM a.status, 'status', NULL),
        if(f.processingtime IS DISTINCT FROM a.processingtime, 'processingtime', NULL),
        if(f.loanproductid IS DISTINCT FROM a.loanproductid, 'loanproductid', NULL),
        if(f.paymentratio IS DISTINCT FROM a.paymentratio, 'paymentratio', NULL)) AS changed_columns,
    f.status AS stored_status, a.status AS source_status,
    (a.requestedamount - f.requestedamount)::DECIMAL(16, 2) AS amount_difference
FROM first_loaded f JOIN applications a USING (applicationid)
WHERE changed_columns <> ''
UNION ALL
SELECT applicationid, 'deleted', NULL, status, NULL, NULL FROM first_loaded ANTI JOIN applications USING (applicationid)
