"""Approximate aggregations using fixed-size sketches, accepting a few percent of error to avoid shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.dates import period_start
from lendhouse.marts.monthly import with_month

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
CLIENT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1_000

# Keeps the count error for a frequent value below 0.1% of the row count.
MAX_TRACKED_ITEMS = 4_096


def build_monthly_client_sketches(applications: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of client IDs and an exact application count for each month."""
    sketch = F.hll_sketch_agg("clientid", CLIENT_SKETCH_BITS)
    return (
        with_month(applications)
        .groupBy("month")
        .agg(F.count("*").alias("applications"), sketch.alias("clients"))
    )


def estimate_clients_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to application counts and distinct client estimates by month, quarter, year and overall."""
    periods = {
        unit: period_start("month", unit) for unit in ("month", "quarter", "year")
    } | {"all": F.lit(None)}
    period_by_grain = F.create_map(
        *(expr for grain, period in periods.items() for expr in (F.lit(grain), period))
    )
    return (
        sketches.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("month")).alias("period_start"),
            F.sum("applications").alias("application_count"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("unique_clients"),
        )
        .drop("period")
    )


def estimate_amount_quantiles(
    applications: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the requested amount, returning one row per product and percentile."""
    probabilities = [percent / 100 for percent in percents]
    return (
        applications.filter("loanproductid IS NOT NULL")
        .groupBy("loanproductid")
        .agg(
            F.count("*").alias("application_count"),
            F.percentile_approx(
                "requestedamount", probabilities, QUANTILE_ACCURACY
            ).alias("amount"),
        )
        .withColumn("percentile", F.lit(list(percents)))
        .select(
            "loanproductid",
            "application_count",
            F.inline(F.arrays_zip("percentile", "amount")),
        )
        .select("loanproductid", "percentile", "application_count", "amount")
    )


def find_frequent_values(
    applications: DataFrame, dimensions: Sequence[str], min_share: float
) -> DataFrame:
    """Find each dimension's heavy hitters: values with at least `min_share` of a year's applications.

    The threshold is 25% below `min_share`. This margin exceeds the sketch's error, so there are no false negatives.
    """
    threshold = 0.75 * min_share
    top_k_exprs = (
        F.expr(
            f"struct('{name}' AS dimension, approx_top_k({name}, {int(1 / threshold) + 2}, {MAX_TRACKED_ITEMS}) AS values)"
        )
        for name in dimensions
    )
    return (
        applications.groupBy(F.year("applicationdate").alias("application_year"))
        .agg(F.count("*").alias("year_rows"), F.array(*top_k_exprs).alias("candidates"))
        .select("*", F.inline("candidates"))
        .select(
            "application_year",
            "dimension",
            F.inline("values").alias("key_value", "estimated_rows"),
            "year_rows",
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= threshold * F.col("year_rows"))
        )
    )
