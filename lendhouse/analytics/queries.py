"""Report entry points that read tables from a data folder as is, without validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendhouse.analytics import behaviour, demand, estimates, identity, portfolio
from lendhouse.functions.dates import month_start
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
)
from lendhouse.operators.sampling import stratified_sample
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.source import read_tables
from lendhouse.sources.store import publish


def applicant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cohorts of first-time applicants and their retention in later months."""
    return demand.compute_cohort_retention(*read_tables(spark, data_dir, APPLICATIONS))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's funnel from application through approval to disbursement."""
    return demand.compute_product_funnel(
        *read_tables(spark, data_dir, LOAN_PRODUCTS, APPLICATIONS, LOANS)
    )


def approval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval rates by job category, age band and credit score band."""
    return demand.approval_by_segment(
        *read_tables(spark, data_dir, APPLICATIONS, CLIENTS, CREDIT_SCORES)
    )


def top_products_monthly(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each month's most requested products, with their share and prior-month rank."""
    return demand.rank_top_products(
        *read_tables(spark, data_dir, APPLICATIONS, LOAN_PRODUCTS), top
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly demand per loan type, with rolling totals and year-over-year growth."""
    return demand.compute_application_trend(
        *read_tables(spark, data_dir, APPLICATIONS, LOAN_PRODUCTS, LOAN_TYPES)
    )


def processing_time_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact processing time percentiles by month and status, complementing the mean in the mart."""
    return demand.compute_processing_percentiles(
        *read_tables(spark, data_dir, APPLICATIONS), percents
    )


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's application activity in the 24 hours and 30 days before each application."""
    return behaviour.compute_application_velocity(
        *read_tables(spark, data_dir, APPLICATIONS)
    )


def reapplication_after_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's next application and next approval after each rejection."""
    return behaviour.find_reapplications_after_rejection(
        *read_tables(spark, data_dir, APPLICATIONS)
    )


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio totals by loan type, product and month, with subtotals for drill-down dashboards."""
    return portfolio.rollup(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS, LOAN_PRODUCTS)
    )


def vintage_overdue_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overdue rates by origination quarter and borrower score band."""
    return portfolio.compute_vintage_overdue_rates(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS, CLIENTS, CREDIT_SCORES)
    )


def loans_in_force_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of loans started, ended and in force, with the month-end amount and borrower count."""
    return portfolio.compute_monthly_portfolio(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS)
    )


def concurrent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's peak count and peak amount of concurrent loans."""
    return portfolio.compute_peak_exposure(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS)
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all borrowers by open exposure, with their cumulative share of the portfolio."""
    return portfolio.compute_borrower_concentration(
        *read_tables(spark, data_dir, LOANS, APPLICATIONS)
    )


def loan_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic audit sample of loans, stratified to cover every start month and status."""
    (loans,) = read_tables(spark, data_dir, LOANS)
    loans_with_month = loans.select(
        "loanid", month_start("startdate").alias("month"), "status", "amount"
    )
    return stratified_sample(
        loans_with_month, ["month", "status"], "loanid", one_in, seed
    )


def approx_unique_clients(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and use them to estimate distinct applicants per period."""
    sketches = estimates.build_monthly_client_sketches(
        *read_tables(spark, data_dir, APPLICATIONS)
    )
    return estimates.estimate_clients_per_period(
        publish(sketches, resolve_output_folder(spark, sketch_dir, "client-sketches"))
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate percentiles of the requested amount for each product."""
    return estimates.estimate_amount_quantiles(
        *read_tables(spark, data_dir, APPLICATIONS), percents
    )


def frequent_clients_and_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients and products that account for at least 1% of a year's applications."""
    return estimates.find_frequent_values(
        *read_tables(spark, data_dir, APPLICATIONS), ["clientid", "loanproductid"], 0.01
    )


def duplicate_client_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate clients by exact birth date and fuzzy name match."""
    return identity.find_likely_duplicates(*read_tables(spark, data_dir, CLIENTS))


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients linked directly or transitively by shared emails or phone numbers."""
    return identity.build_identity_groups(*read_tables(spark, data_dir, CLIENTS))


def overdue_contact_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's hop count to the nearest overdue borrower in the shared-contact graph."""
    return identity.compute_distance_to_overdue(
        *read_tables(spark, data_dir, CLIENTS, APPLICATIONS, LOANS)
    )
