-- The clients mart of the clients in `profiles`.
applicants AS (
    SELECT date_trunc('month', applicationdate)::TIMESTAMP AS month, profiles.*, count(*) AS monthly
    FROM applications JOIN profiles USING (clientid)
    GROUP BY ALL
),
jobs AS (
    SELECT month, job_category FROM applicants GROUP BY month, job_category
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, job_category) = 1
),
sums AS (
    SELECT month, count(*) AS n, sum(client_age) * 200 AS ages, sum(credit_score) * 200 AS scores,
        sum(monthly)::BIGINT AS total_applications, sum(applications_count) * 200 AS lifetimes
    FROM applicants
    GROUP BY month
),
applicants_by_month AS (
    SELECT month, n AS new_clients,
        (((ages + sign(ages) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_client_age,
        job_category AS most_common_job,
        (((scores + sign(scores) * n) // (2 * n))::BIGINT * 0.01)::DECIMAL(12, 2) AS avg_credit_score,
        total_applications,
        (((lifetimes + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(15, 2) AS avg_applications_per_client
    FROM sums JOIN jobs USING (month)
)
