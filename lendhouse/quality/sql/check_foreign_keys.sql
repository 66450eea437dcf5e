WITH orphans (source_table, column_name, missing_id, row_id) AS (
    SELECT 'bank_clients', 'jobcategoryid', jobcategoryid, clientid
    FROM bank_clients ANTI JOIN job_categories USING (jobcategoryid)
    UNION ALL SELECT 'bank_clients', 'creditscoreid', creditscoreid, clientid
    FROM bank_clients ANTI JOIN credit_scores USING (creditscoreid)
    UNION ALL SELECT 'loan_products', 'loantypeid', loantypeid, loanproductid
    FROM loan_products ANTI JOIN loan_types USING (loantypeid)
    UNION ALL SELECT 'applications', 'clientid', clientid, applicationid
    FROM applications ANTI JOIN bank_clients USING (clientid)
    UNION ALL SELECT 'applications', 'loanproductid', loanproductid, applicationid
    FROM applications ANTI JOIN loan_products USING (loanproductid)
    UNION ALL SELECT 'loans', 'applicationid', applicationid, loanid
    FROM loans ANTI JOIN applications USING (applicationid)
)
SELECT source_table, column_name, missing_id, count(*) AS child_rows, min(row_id) AS first_key
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
