WITH
-- include: quality/valid_rows
SELECT * FROM checked_rows WHERE source_table IN ('loan_types', 'job_categories', 'credit_scores', 'loan_products')
