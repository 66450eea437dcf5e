WITH
-- include: marts/current_profiles
,
-- include: marts/applications_by_month
, lending AS (
    SELECT month, count(*) AS loans_issued, sum(amount)::DECIMAL(25, 2) AS total_amount_issued,
        count(*) FILTER (l.status = 'Просрочен') AS overdue_loans
    FROM loans l JOIN dated USING (applicationid)
    GROUP BY month
),
applicants AS (
    SELECT month, count(DISTINCT clientid) AS new_clients, count(*) AS profiled_applications
    FROM dated JOIN profiles USING (clientid)
    GROUP BY month
)
SELECT month, total_applications, unique_clients, approved, loans_issued, total_amount_issued, overdue_loans,
    new_clients, profiled_applications
FROM applications_by_month LEFT JOIN lending USING (month) LEFT JOIN applicants USING (month)
