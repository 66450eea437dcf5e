SELECT loanid, applicationid, clientid, date_trunc('month', applicationdate)::TIMESTAMP AS month, amount,
    requestedamount, startdate, l.status AS loan_status, productname, interestrate, typename, categoryname, score
FROM loans l JOIN applications USING (applicationid)
LEFT JOIN loan_products USING (loanproductid) LEFT JOIN loan_types USING (loantypeid)
LEFT JOIN bank_clients USING (clientid)
LEFT JOIN job_categories USING (jobcategoryid) LEFT JOIN credit_scores USING (creditscoreid)
