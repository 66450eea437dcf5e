WITH
-- include: quality/valid_rows
, client_roots AS (
    SELECT clientid, CASE
        WHEN reject_reason = 'client_job_fk' AND jobcategoryid IN (SELECT jobcategoryid FROM job_categories)
            THEN {'name': 'job_categories', 'id': jobcategoryid}
        WHEN reject_reason = 'client_score_fk' AND creditscoreid IN (SELECT creditscoreid FROM credit_scores)
            THEN {'name': 'credit_scores', 'id': creditscoreid}
        ELSE {'name': 'bank_clients', 'id': clientid}
    END AS root
    FROM checked_clients
),
product_roots AS (
    SELECT loanproductid, CASE
        WHEN reject_reason = 'product_type_fk' AND loantypeid IN (SELECT loantypeid FROM loan_types)
            THEN {'name': 'loan_types', 'id': loantypeid}
        ELSE {'name': 'loan_products', 'id': loanproductid}
    END AS root
    FROM checked_products
),
lost AS (
    SELECT applicationid, requestedamount, root FROM checked_applications JOIN client_roots USING (clientid)
    WHERE reject_reason = 'application_client_fk'
    UNION ALL
    SELECT applicationid, requestedamount, root FROM checked_applications JOIN product_roots USING (loanproductid)
    WHERE reject_reason = 'application_product_fk'
)
SELECT root.name AS root_table, root.id AS root_id, count(*) AS lost_applications,
    sum(requestedamount)::DECIMAL(25, 2) AS lost_amount,
    sum((SELECT count(*) FROM loans WHERE loans.applicationid = lost.applicationid))::BIGINT AS lost_loans
FROM lost
GROUP BY 1, 2
