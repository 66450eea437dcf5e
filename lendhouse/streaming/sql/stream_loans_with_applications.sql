SELECT a.applicationid, clientid, applicationdate, loanid, amount, startdate
FROM applications a
LEFT JOIN loans l ON l.applicationid = a.applicationid
    AND startdate BETWEEN applicationdate AND applicationdate + INTERVAL 720 HOURS
WHERE a.status = 'Одобрена'
