-- include: quality/valid_rows
-- The tables that the load of 2025-05-31 attempts, and whether each is refused.
, table_checks (source_table, ancestors, breaks_constraint) AS (
    SELECT 'loan_types', []::VARCHAR[], max(length(typename)) > 100 FROM valid_types
    UNION ALL SELECT 'credit_scores', [], false
    UNION ALL SELECT 'job_categories', [], max(length(categoryname)) > 100 FROM valid_jobs
    UNION ALL SELECT 'loan_products', ['loan_types'], max(length(productname)) > 100 FROM valid_products
    UNION ALL
    SELECT 'bank_clients', ['credit_scores', 'job_categories'], count(*) > count(DISTINCT email)
        OR max(length(fullname)) > 100 OR max(length(email)) > 100 OR max(length(phone)) > 20
    FROM valid_clients
    UNION ALL
    SELECT 'applications', ['loan_types', 'loan_products', 'credit_scores', 'job_categories', 'bank_clients'],
        max(length(status)) > 20
    FROM valid_applications
    UNION ALL
    SELECT 'loans', ['loan_types', 'loan_products', 'credit_scores', 'job_categories', 'bank_clients', 'applications'],
        max(length(status)) > 20
    FROM valid_loans
),
verdicts AS (
    SELECT source_table, ancestors, count(row_id) AS extracted, count(row_id) FILTER (reject_reason IS NULL) AS valid,
        (extracted > 0 AND valid = 0) OR coalesce(breaks_constraint, false) AS refused
    FROM table_checks LEFT JOIN checked_rows USING (source_table)
    GROUP BY source_table, ancestors, breaks_constraint
),
stage_outcomes AS (
    FROM verdicts v
    WHERE NOT EXISTS (FROM verdicts p WHERE p.refused AND list_contains(v.ancestors, p.source_table))
        AND NOT EXISTS (FROM data_load_status WHERE loaddate::DATE = DATE '2025-05-31' AND status <> 'DONE')
)
