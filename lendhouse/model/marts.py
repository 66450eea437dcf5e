"""Names and declared schemas of the three monthly marts."""

APPLICATIONS_MART = "dm_applications_monthly"
LOANS_MART = "dm_loans_monthly"
CLIENTS_MART = "dm_clients_monthly"

MART_SCHEMAS = {
    APPLICATIONS_MART: """
        month timestamp_ntz, total_applications bigint, unique_clients bigint,
        approved bigint, rejected bigint, canceled bigint, analysis bigint, approval_rate decimal(5,2),
        avg_requested_amount decimal(15,2), avg_processing_seconds decimal(12,2),
        avg_payment_ratio decimal(5,2), most_popular_product string""",
    LOANS_MART: """
        month timestamp_ntz, loans_issued bigint, unique_clients_with_loans bigint,
        total_amount_issued decimal(25,2), avg_loan_amount decimal(15,2),
        most_popular_product string, most_popular_type string,
        active_loans bigint, overdue_loans bigint, closed_loans bigint,
        overdue_rate decimal(5,2), avg_interest_rate decimal(5,2)""",
    CLIENTS_MART: """
        month timestamp_ntz, new_clients bigint, avg_client_age decimal(12,2), most_common_job string,
        avg_credit_score decimal(12,2), total_applications bigint, avg_applications_per_client decimal(15,2)""",
}
