"""Anomaly scoring for applications, to flag likely fraud and data entry errors for review.

Signals are on a z-score scale. Product baselines use medians and quartiles, so they are robust to the
outliers being detected. Invalid values get a fixed, high signal.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.dates import age_years
from lendhouse.model.tables import MAX_SCORE, MIN_SCORE
from lendhouse.operators.joins import lookup_join
from lendhouse.sources.scratch import materialize

# Minimum signal to be listed as a reason, and minimum score to flag the row for review.
NOTABLE_SIGNAL_THRESHOLD = 3
REVIEW_THRESHOLD = 4.5

# Shrinkage prior: a client's history gets 50% weight when they have this many other applications.
CLIENT_HISTORY_PRIOR = 3

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class _Feature(NamedTuple):
    """A feature compared within a product: its SQL expression, bin width and minimum standard deviation."""

    value: str
    step: float
    least_deviation: float


_FEATURES = {
    "amount": _Feature("ln(requestedamount)", 0.05, 0.1),
    "ratio": _Feature(
        "if(paymentratio BETWEEN 0 AND 1, double(paymentratio), NULL)", 0.01, 0.02
    ),
    "seconds": _Feature(
        "if(processingtime >= 0, log1p(processingtime), NULL)", 0.05, 0.25
    ),
}

# Maps each rule name to its signal value and failure condition.
_DATA_QUALITY_RULES = {
    "impossible_amount": (8, "requestedamount <= 0"),
    "impossible_ratio": (8, "paymentratio NOT BETWEEN 0 AND 1"),
    "unknown_client": (6, "registrationdate IS NULL"),
    "unknown_product": (5, "is_offered IS NULL"),
    "impossible_processing_time": (5, "processingtime < 0"),
    "before_registration": (5, "applicationdate < registrationdate"),
    "implausible_age": (5, "age NOT BETWEEN 18 AND 100"),
    "unusable_score": (
        3,
        f"registrationdate IS NOT NULL AND (score BETWEEN {MIN_SCORE} AND {MAX_SCORE}) IS NOT TRUE",
    ),
}


def score_anomalies(
    applications: DataFrame, clients: DataFrame, scores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each application's `unusual_score`, `reasons` (data quality failures first) and `needs_review` flag.

    The score is the L2 norm of the signals, so either one strong signal or several weak ones can raise it.
    """
    known_products = products.select("loanproductid", F.lit(True).alias("is_offered"))
    baselines = materialize(
        compute_product_baselines(applications).join(
            known_products, "loanproductid", "left"
        )
    )
    client_history = (
        _with_product_z_scores(applications, baselines, keys_like=applications)
        .groupBy("clientid")
        .agg(
            F.sum("capped_z").alias("habit_sum"),
            F.count("capped_z").alias("habit_count"),
        )
    )
    borrowers = lookup_join(clients, scores, "creditscoreid").select(
        "clientid", "dateofbirth", "registrationdate", "score"
    )
    enriched = lookup_join(
        applications, client_history.join(borrowers, "clientid", "left"), "clientid"
    )

    # Leave-one-out mean of the client's capped amount z-scores, shrunk toward zero.
    client_mean_z = (
        f"(habit_sum - capped_z) / (habit_count - 1 + {CLIENT_HISTORY_PRIOR})"
    )
    signals = {
        **{
            name: f"if({condition}, {signal}, 0)"
            for name, (signal, condition) in _DATA_QUALITY_RULES.items()
        },
        "amount_for_product": "abs(amount_z)",
        "amount_for_client": f"if(habit_count > {CLIENT_HISTORY_PRIOR}, abs(amount_z - {client_mean_z}), 0)",
        "ratio_for_product": "abs(ratio_z)",
        "slow_decision": "greatest(seconds_z, 0)",
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(F.col(name) >= NOTABLE_SIGNAL_THRESHOLD, name) for name in signals),
    )
    return (
        _with_product_z_scores(enriched, baselines, keys_like=applications)
        .withColumn("age", age_years("dateofbirth", "applicationdate"))
        .selectExpr(
            "*",
            *(
                f"coalesce(double({signal}), 0) AS {name}"
                for name, signal in signals.items()
            ),
        )
        .select(
            "applicationid",
            "clientid",
            "loanproductid",
            "requestedamount",
            (
                F.rint(100 * F.sqrt(sum(F.col(name) * F.col(name) for name in signals)))
                / 100
            ).alias("unusual_score"),
            F.nullif(reasons, F.lit("")).alias("reasons"),
        )
        .withColumn("needs_review", F.col("unusual_score") >= REVIEW_THRESHOLD)
    )


def compute_product_baselines(applications: DataFrame) -> DataFrame:
    """Estimate each feature's `<name>_median` and `<name>_deviation` per product from a few hundred histogram bins."""
    bins = (
        F.rint(F.expr(expr) / bin_width).cast("int").alias(name)
        for name, (expr, bin_width, _) in _FEATURES.items()
    )
    feature_window = Window.partitionBy("loanproductid", "measure")
    histogram = (
        applications.select("loanproductid", *bins)
        .unpivot("loanproductid", list(_FEATURES), "measure", "bar")
        .groupBy("loanproductid", "measure", "bar")
        .agg(F.count("bar").alias("height"))
        .filter("height > 0")
        .withColumn(
            "share",
            F.sum("height").over(feature_window.orderBy("bar"))
            / F.sum("height").over(feature_window),
        )
    )
    baseline_exprs = []
    for name, (_, bin_width, min_stddev) in _FEATURES.items():
        q1, median, q3 = (
            F.expr(
                f"min(bar) FILTER (WHERE measure = '{name}' AND share >= {quantile})"
            )
            * bin_width
            for quantile in (0.25, 0.5, 0.75)
        )
        stddev = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(min_stddev))
        baseline_exprs += [
            median.alias(f"{name}_median"),
            stddev.alias(f"{name}_deviation"),
        ]
    return histogram.groupBy("loanproductid").agg(*baseline_exprs)


def _with_product_z_scores(
    applications: DataFrame, baselines: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Add `<name>_z` for each feature, and `capped_z`, the amount z-score clipped to limit any one outlier's effect."""
    z_score_exprs = (
        f"({expr} - {name}_median) / {name}_deviation {name}_z"
        for name, (expr, *_) in _FEATURES.items()
    )
    standardized = lookup_join(
        applications, baselines, "loanproductid", keys_like=keys_like
    ).selectExpr("*", *z_score_exprs)
    return standardized.withColumn(
        "capped_z",
        F.sign("amount_z")
        * F.least(F.abs("amount_z"), F.lit(NOTABLE_SIGNAL_THRESHOLD)),
    )
