"""Loan demand and application outcome reports.

Every report aggregates applications first, so window functions run over months, products or distinct
values, never over individual applications.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.clients import age_band, score_band
from lendhouse.functions.conditions import has_status
from lendhouse.functions.dates import age_years, month_from_number, month_number
from lendhouse.functions.exact import money_sum, money_or_zero, percentage
from lendhouse.marts.monthly import with_month
from lendhouse.model.statuses import APPROVED
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.ordered import with_running_sums
from lendhouse.sources.scratch import materialize


def compute_cohort_retention(applications: DataFrame) -> DataFrame:
    """Compute monthly retention for client cohorts, defined by month of first application."""
    activity = (
        applications.groupBy("clientid", month_number("applicationdate").alias("month"))
        .count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("clientid")))
    )
    # Every client is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort"))
    return (
        activity.groupBy("cohort", "month")
        .agg(
            F.count("*").alias("active_clients"),
            F.sum("count").alias("application_count"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            month_from_number("cohort").alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "cohort_size",
            "active_clients",
            "application_count",
            percentage("active_clients", "cohort_size").alias("retention_rate"),
        )
    )


def compute_product_funnel(
    products: DataFrame, applications: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute each product's application, approval and funding funnel, with requested and issued amounts."""
    disbursements = loans.groupBy("applicationid").agg(F.sum("amount").alias("paid"))
    is_funded = has_status(APPROVED) & F.isnotnull("paid")
    product_totals = (
        applications.join(disbursements, "applicationid", "left")
        .groupBy("loanproductid")
        .agg(
            F.count("*").alias("application_count"),
            F.count_if(has_status(APPROVED)).alias("approved"),
            F.count_if(is_funded).alias("funded"),
            money_sum("requestedamount", is_funded).alias("requested"),
            money_sum("paid", is_funded).alias("issued"),
        )
    )
    count_columns = ["application_count", "approved", "funded"]
    return (
        products.join(product_totals, "loanproductid", "left")
        .fillna(0, count_columns)
        .select(
            "loanproductid",
            "productname",
            *count_columns,
            money_or_zero("requested").alias("requested_amount"),
            money_or_zero("issued").alias("issued_amount"),
            percentage("approved", "application_count").alias("approval_rate"),
            percentage("funded", "approved").alias("funding_rate"),
        )
    )


def approval_by_segment(
    applications: DataFrame, clients: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute approval rates by job category, age band at application time and score band."""
    applicants = lookup_join(clients, scores, "creditscoreid").select(
        "clientid", "dateofbirth", "jobcategoryid", "score"
    )
    return (
        lookup_join(applications, applicants, "clientid", "inner")
        .groupBy(
            "jobcategoryid",
            age_band(age_years("dateofbirth", "applicationdate")).alias("age_band"),
            score_band("score").alias("score_band"),
        )
        .agg(
            F.count("*").alias("application_count"),
            F.count_distinct("clientid").alias("unique_clients"),
            F.count_if(has_status(APPROVED)).alias("approved"),
        )
        .withColumn("approval_rate", percentage("approved", "application_count"))
    )


def rank_top_products(
    applications: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return each month's `top_n` product names by application count, with their share and prior-month rank."""
    month_window = Window.partitionBy("month")
    ranked = (
        _count_monthly_applications(applications, products, "productname")
        .withColumn(
            "product_rank",
            F.row_number().over(
                month_window.orderBy(F.desc("application_count"), "productname")
            ),
        )
        .withColumn(
            "share",
            percentage(
                "application_count", F.sum("application_count").over(month_window)
            ),
        )
    )
    previous_month_window = (
        Window.partitionBy("productname").orderBy("month").rangeBetween(-1, -1)
    )
    return ranked.select(
        month_from_number("month").alias("month"),
        "product_rank",
        "productname",
        "application_count",
        "share",
        F.max("product_rank").over(previous_month_window).alias("previous_rank"),
    ).filter(F.col("product_rank") <= top_n)


def compute_application_trend(
    applications: DataFrame, products: DataFrame, loan_types: DataFrame
) -> DataFrame:
    """Compute gap-filled monthly application counts per loan type, with rolling totals and year-over-year growth."""
    first_month = month_number(F.min("applicationdate"))
    last_month = month_number(F.max("applicationdate"))
    months = applications.agg(F.sequence(first_month, last_month)).scalar()
    monthly_counts = (
        loan_types.select("loantypeid", months.alias("months"))
        .select("loantypeid", F.explode("months").alias("month"))
        .join(
            _count_monthly_applications(applications, products, "loantypeid"),
            ["loantypeid", "month"],
            "left",
        )
        .fillna(0, ["application_count"])
    )
    type_window = Window.partitionBy("loantypeid").orderBy("month")
    total = F.sum("application_count")
    return monthly_counts.withColumn(
        "year_ago", total.over(type_window.rangeBetween(-12, -12))
    ).select(
        "loantypeid",
        month_from_number("month").alias("month"),
        "application_count",
        total.over(type_window.rangeBetween(-2, 0)).alias("last_3_months"),
        total.over(type_window).alias("running_total"),
        percentage(
            F.col("application_count") - F.col("year_ago"), "year_ago", 15
        ).alias("yearly_growth"),
    )


def compute_processing_percentiles(
    applications: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of processing time by month and status."""
    group_keys = ["month", "status"]
    histogram = materialize(
        with_month(applications).groupBy(*group_keys, "processingtime").count()
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("application_count")
    )
    percentile_exprs = (
        F.expr(
            f"min(processingtime) FILTER (WHERE 100 * at_or_below >= {percent:d} * application_count) p{percent:d}"
        )
        for percent in percents
    )
    return (
        with_running_sums(
            histogram, group_keys, ["processingtime"], {"at_or_below": F.col("count")}
        )
        .join(totals, group_keys)
        .groupBy(*group_keys, "application_count")
        .agg(*percentile_exprs, F.max("processingtime").alias("max_seconds"))
    )


def _count_monthly_applications(
    applications: DataFrame, products: DataFrame, product_column: str
) -> DataFrame:
    """Count applications by month number and `product_column`, excluding those with no matching product."""
    return (
        applications.groupBy(
            month_number("applicationdate").alias("month"), "loanproductid"
        )
        .count()
        .join(products, "loanproductid")
        .groupBy("month", product_column)
        .agg(F.sum("count").alias("application_count"))
    )
