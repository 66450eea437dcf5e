WITH
-- include: quality/valid_rows
, rule_lists (source_table, names) AS (
    VALUES ('loan_types', ['non_empty_row']), ('job_categories', ['non_empty_row']), ('credit_scores', ['score_range']),
        ('bank_clients', ['client_required', 'client_email', 'client_job_fk', 'client_score_fk']),
        ('loan_products', ['product_name', 'product_type_fk', 'product_rate']),
        ('applications',
            ['application_client_fk', 'application_product_fk', 'application_amount', 'application_ratio']),
        ('loans', ['loan_application_fk', 'loan_amount', 'loan_dates'])
),
rules AS (SELECT source_table, unnest(names) AS rule, generate_subscripts(names, 1) AS place FROM rule_lists),
verdicts (source_table, failed) AS (
    SELECT 'loan_types', [typename = ''] FROM loan_types
    UNION ALL SELECT 'job_categories', [categoryname = ''] FROM job_categories
    UNION ALL SELECT 'credit_scores', [score NOT BETWEEN 300 AND 850] FROM credit_scores
    UNION ALL
    SELECT 'bank_clients',
        [fullname = '' OR email = '', NOT contains(email, '@'), j.categoryname IS NULL, s.score IS NULL]
    FROM bank_clients LEFT JOIN valid_jobs j USING (jobcategoryid) LEFT JOIN valid_scores s USING (creditscoreid)
    UNION ALL
    SELECT 'loan_products', [productname = '', t.typename IS NULL, interestrate NOT BETWEEN 0 AND 100]
    FROM loan_products LEFT JOIN valid_types t USING (loantypeid)
    UNION ALL
    SELECT 'applications',
        [c.email IS NULL, p.productname IS NULL, requestedamount <= 0, paymentratio NOT BETWEEN 0 AND 1]
    FROM applications LEFT JOIN valid_clients c USING (clientid) LEFT JOIN valid_products p USING (loanproductid)
    UNION ALL
    SELECT 'loans', [a.clientid IS NULL, amount <= 0, startdate >= enddate]
    FROM loans LEFT JOIN valid_applications a USING (applicationid)
)
SELECT source_table, rule, count(failed) AS checked_rows,
    count(*) FILTER (failed[place]) AS failing_rows,
    count(*) FILTER (list_position(failed, true) = place) AS rejected_rows,
    count(*) FILTER (failed[place] AND list_sum(failed::INTEGER[]) = 1) AS recoverable_rows
FROM rules LEFT JOIN verdicts USING (source_table)
GROUP BY source_table, rule
