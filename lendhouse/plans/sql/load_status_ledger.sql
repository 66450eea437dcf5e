WITH deliveries (tablename, recordcount) AS (
    SELECT 'loan_types', count(*) FROM loan_types
    UNION ALL SELECT 'credit_scores', count(*) FROM credit_scores
    UNION ALL SELECT 'job_categories', count(*) FROM job_categories
    UNION ALL SELECT 'clients', count(*) FROM bank_clients
    UNION ALL SELECT 'loan_products', count(*) FROM loan_products
    UNION ALL SELECT 'Applications', count(*) FROM applications
    UNION ALL SELECT 'Loans', count(*) FROM loans
)
SELECT tablename, loaddate, status, recordcount::BIGINT AS recordcount FROM data_load_status
UNION ALL
SELECT tablename, TIMESTAMP '2025-05-31 20:00:00', 'DONE', recordcount FROM deliveries
