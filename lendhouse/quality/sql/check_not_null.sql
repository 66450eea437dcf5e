WITH records (source_table, row_id, record) AS (
    SELECT 'loan_types', loantypeid, to_json(t) FROM loan_types t
    UNION ALL SELECT 'credit_scores', creditscoreid, to_json(t) FROM credit_scores t
    UNION ALL SELECT 'job_categories', jobcategoryid, to_json(t) FROM job_categories t
    UNION ALL SELECT 'bank_clients', clientid, to_json(t) FROM bank_clients t
    UNION ALL SELECT 'loan_products', loanproductid, to_json(t) FROM loan_products t
    UNION ALL SELECT 'applications', applicationid, to_json(t) FROM applications t
    UNION ALL SELECT 'loans', loanid, to_json(t) FROM loans t
),
required AS (
    SELECT table_name AS source_table, column_name
    FROM information_schema.columns
    WHERE column_name <> 'phone' AND table_name IN (
        'loan_types', 'credit_scores', 'job_categories', 'bank_clients', 'loan_products', 'applications', 'loans'
    )
)
SELECT source_table, column_name, count(record) FILTER ((record ->> column_name) IS NULL) AS null_rows,
    min(row_id) FILTER ((record ->> column_name) IS NULL) AS first_key, null_rows = 0 AS passed
FROM required LEFT JOIN records USING (source_table)
GROUP BY source_table, column_name
