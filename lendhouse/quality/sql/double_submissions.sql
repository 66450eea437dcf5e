SELECT applicationid, min(applicationid) OVER copies AS kept_applicationid, clientid, count(*) OVER copies AS group_size
FROM applications
WINDOW copies AS (PARTITION BY clientid, applicationdate, requestedamount, loanproductid)
QUALIFY applicationid <> kept_applicationid
