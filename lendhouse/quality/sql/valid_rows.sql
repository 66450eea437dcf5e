-- Each source table with its rows' first failed rule, and the rows that fail none.
checked_types AS (
    SELECT *, CASE WHEN typename = '' THEN 'non_empty_row' END AS reject_reason FROM loan_types
),
valid_types AS (FROM checked_types WHERE reject_reason IS NULL),
checked_jobs AS (
    SELECT *, CASE WHEN categoryname = '' THEN 'non_empty_row' END AS reject_reason FROM job_categories
),
valid_jobs AS (FROM checked_jobs WHERE reject_reason IS NULL),
checked_scores AS (
    SELECT *, CASE WHEN score NOT BETWEEN 300 AND 850 THEN 'score_range' END AS reject_reason FROM credit_scores
),
valid_scores AS (FROM checked_scores WHERE reject_reason IS NULL),
checked_clients AS (
    SELECT *, CASE
        WHEN fullname = '' OR email = '' THEN 'client_required'
        WHEN NOT contains(email, '@') THEN 'client_email'
        WHEN jobcategoryid NOT IN (SELECT jobcategoryid FROM valid_jobs) THEN 'client_job_fk'
        WHEN creditscoreid NOT IN (SELECT creditscoreid FROM valid_scores) THEN 'client_score_fk'
    END AS reject_reason
    FROM bank_clients
),
valid_clients AS (FROM checked_clients WHERE reject_reason IS NULL),
checked_products AS (
    SELECT *, CASE
        WHEN productname = '' THEN 'product_name'
        WHEN loantypeid IS NULL OR loantypeid NOT IN (SELECT loantypeid FROM valid_types) THEN 'product_type_fk'
        WHEN interestrate NOT BETWEEN 0 AND 100 THEN 'product_rate'
    END AS reject_reason
    FROM loan_products
),
valid_products AS (FROM checked_products WHERE reject_reason IS NULL),
checked_applications AS (
    SELECT *, CASE
        WHEN clientid NOT IN (SELECT clientid FROM valid_clients) THEN 'application_client_fk'
        WHEN loanproductid IS NULL OR loanproductid NOT IN (SELECT loanproductid FROM valid_products)
            THEN 'application_product_fk'
        WHEN requestedamount <= 0 THEN 'application_amount'
        WHEN paymentratio NOT BETWEEN 0 AND 1 THEN 'application_ratio'
    END AS reject_reason
    FROM applications
),
valid_applications AS (FROM checked_applications WHERE reject_reason IS NULL),
checked_loans AS (
    SELECT *, CASE
        WHEN applicationid IS NULL OR applicationid NOT IN (SELECT applicationid FROM valid_applications)
            THEN 'loan_application_fk'
        WHEN amount <= 0 THEN 'loan_amount'
        WHEN startdate >= enddate THEN 'loan_dates'
    END AS reject_reason
    FROM loans
),
valid_loans AS (FROM checked_loans WHERE reject_reason IS NULL),
checked_rows (source_table, row_id, reject_reason) AS (
    SELECT 'loan_types', loantypeid, reject_reason FROM checked_types
    UNION ALL SELECT 'job_categories', jobcategoryid, reject_reason FROM checked_jobs
    UNION ALL SELECT 'credit_scores', creditscoreid, reject_reason FROM checked_scores
    UNION ALL SELECT 'bank_clients', clientid, reject_reason FROM checked_clients
    UNION ALL SELECT 'loan_products', loanproductid, reject_reason FROM checked_products
    UNION ALL SELECT 'applications', applicationid, reject_reason FROM checked_applications
    UNION ALL SELECT 'loans', loanid, reject_reason FROM checked_loans
)
