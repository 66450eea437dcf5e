"""The applications and loans marts, with one row per application month that has data.

Both pre-aggregate by month and product before any dimension lookup. Names, types and rates are joined to
these small aggregates, which are also used to find the most popular values. Distinct client counts are not
additive across products, so they are computed separately and stored in a row with a null product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.conditions import status_counts
from lendhouse.functions.dates import month_start
from lendhouse.functions.exact import mean, money_sum, percentage, ratio
from lendhouse.model.statuses import APPLICATION_OUTCOMES, APPROVED, LOAN_STATES
from lendhouse.operators.joins import lookup_join


def with_month(applications: DataFrame) -> DataFrame:
    """Add `month`, the application date truncated to the start of the month."""
    return applications.withColumn("month", month_start("applicationdate"))


def most_frequent(column: str, count_column: str) -> Column:
    """Aggregate to the non-null `column` value with the highest `count_column`; ties go to the lowest by code point."""
    return F.expr(
        f"min_by({column}, struct(-{count_column}, {column})) FILTER (WHERE {column} IS NOT NULL)"
    )


def build_applications_mart(
    applications: DataFrame,
    products: DataFrame,
    outcomes: Mapping[str, str] = APPLICATION_OUTCOMES,
    applicants: DataFrame | None = None,
) -> DataFrame:
    """Compute each month's application volume, outcomes, averages and most requested product name.

    `outcomes` maps each outcome column to its status value. Applications with any other status or an unknown
    product still count toward the totals. Products that share a name are counted together.

    To reuse precomputed counts, pass `applicants`, whose `clients` must sum to the distinct clients per `month`.
    """
    average_specs = {
        "avg_requested_amount": ("requestedamount", 15),
        "avg_processing_seconds": ("processingtime", 12),
        "avg_payment_ratio": ("paymentratio", 5),
    }
    partial_aggs = [
        F.expr(f"{func}({column}) AS {func}_{column}")
        for column, _ in average_specs.values()
        for func in ("sum", "count")
    ]
    applications_with_month = with_month(applications)
    totals = applications_with_month.groupBy("month", "loanproductid").agg(
        _row_count(), *status_counts(outcomes), *partial_aggs
    )
    if applicants is None:
        applicants = applications_with_month.groupBy("month").agg(
            F.count_distinct("clientid").alias("clients")
        )
    aggregates = totals.unionByName(applicants, allowMissingColumns=True)
    enriched = aggregates.join(
        products.select("loanproductid", "productname"), "loanproductid", "left"
    )
    return (
        _with_value_counts(enriched, "productname")
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("total_applications"),
            F.sum("clients").alias("unique_clients"),
            *(F.sum(outcome).alias(outcome) for outcome in outcomes),
            percentage(F.sum("approved"), F.sum("row_count")).alias("approval_rate"),
            *(
                ratio(
                    F.sum(f"sum_{column}"), F.sum(f"count_{column}"), precision
                ).alias(name)
                for name, (column, precision) in average_specs.items()
            ),
            most_frequent("productname", "productname_votes").alias(
                "most_popular_product"
            ),
        )
    )


def build_loans_mart(
    loans: DataFrame,
    applications: DataFrame,
    products: DataFrame,
    loan_types: DataFrame,
    states: Mapping[str, str] = LOAN_STATES,
) -> DataFrame:
    """Compute loan amounts, state counts and the most popular product and type per application month.

    Loans are grouped by application month rather than start date, so loans without an application are excluded.
    The top product and type are computed independently. The average rate is per loan, not weighted by amount.
    """
    application_lookup = with_month(applications).select(
        "applicationid", "month", "clientid", "loanproductid"
    )
    issued_loans = lookup_join(loans, application_lookup, "applicationid", "inner")
    amount_aggs = [
        F.sum("amount").alias("sum_amount"),
        F.count("amount").alias("count_amount"),
    ]
    aggregates = _aggregate_in_one_pass(
        issued_loans, [*status_counts(states), *amount_aggs]
    )
    enriched = aggregates.join(products, "loanproductid", "left").join(
        loan_types, "loantypeid", "left"
    )
    num_loans_with_rate = F.sum(F.when(F.isnotnull("interestrate"), F.col("row_count")))
    return (
        _with_value_counts(enriched, "productname", "typename")
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("loans_issued"),
            F.sum("clients").alias("unique_clients_with_loans"),
            money_sum("sum_amount").alias("total_amount_issued"),
            ratio(F.sum("sum_amount"), F.sum("count_amount"), 15).alias(
                "avg_loan_amount"
            ),
            most_frequent("productname", "productname_votes").alias(
                "most_popular_product"
            ),
            most_frequent("typename", "typename_votes").alias("most_popular_type"),
            *(F.sum(state).alias(state) for state in states),
            percentage(F.sum("overdue_loans"), F.sum("row_count")).alias(
                "overdue_rate"
            ),
            ratio(
                F.sum(F.col("interestrate") * F.col("row_count")),
                num_loans_with_rate,
                5,
            ).alias("avg_interest_rate"),
        )
    )


def compute_application_volume(applications: DataFrame) -> DataFrame:
    """Compute the key metrics of the applications mart that require no joins."""
    return (
        with_month(applications)
        .groupBy("month")
        .agg(
            F.count("*").alias("total_applications"),
            F.count_distinct("clientid").alias("unique_clients"),
            *status_counts({"approved": APPROVED}),
            mean("requestedamount", 15).alias("avg_requested_amount"),
        )
    )


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _aggregate_in_one_pass(df: DataFrame, measures: Sequence[Column]) -> DataFrame:
    """Aggregate `row_count`, `measures` and `clients` with grouping sets to avoid running an expensive join twice."""
    grouped = df.groupingSets(
        [["month", "loanproductid"], ["month", "clientid"]],
        "month",
        "loanproductid",
        "clientid",
    ).agg((F.grouping("clientid") == 1).alias("is_product"), _row_count(), *measures)
    additive_columns = grouped.columns[grouped.columns.index("row_count") :]
    return grouped.groupBy("month", "loanproductid").agg(
        F.count("clientid").alias("clients"),
        *(
            F.expr(f"sum({column}) FILTER (WHERE is_product) AS {column}")
            for column in additive_columns
        ),
    )


def _with_value_counts(aggregates: DataFrame, *columns: str) -> DataFrame:
    """Add `<column>_votes` for each column: the total `row_count` for the same month and column value."""
    value_counts = {
        f"{column}_votes": F.sum("row_count").over(Window.partitionBy("month", column))
        for column in columns
    }
    return aggregates.repartition("month").withColumns(value_counts)
