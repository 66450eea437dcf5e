"""K-means segmentation of applicants by credit score, application count and approval rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.clients import is_valid_score
from lendhouse.functions.conditions import has_status
from lendhouse.model.statuses import APPROVED
from lendhouse.operators.joins import lookup_join
from lendhouse.sources.scratch import materialize

# Log-transform the application count so that a shared point-of-sale account does not dominate the distances.
_FEATURE_EXPRESSIONS = ("score", "ln(application_count)", "approved_share")


class ConvergenceError(RuntimeError):
    """Raised when model fitting reaches its iteration limit."""


def summarize_applicants(
    clients: DataFrame, scores: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return the credit score, application count and approval rate of each applicant with a valid score."""
    application_stats = applications.groupBy("clientid").agg(
        F.count("*").alias("application_count"),
        (F.count_if(has_status(APPROVED)) / F.count("*")).alias("approved_share"),
    )
    scored_clients = lookup_join(
        clients, scores.filter(is_valid_score("score")), "creditscoreid", "inner"
    )
    return scored_clients.select("clientid", "score").join(
        application_stats, "clientid"
    )


def with_segments(
    summaries: DataFrame, num_segments: int, seed: int, max_iterations: int = 1_000
) -> DataFrame:
    """Add a zero-based `segment` by clustering the summaries on features standardized to unit variance.

    Raises ConvergenceError if k-means does not converge before `max_iterations`.
    """
    summaries = materialize(summaries)
    feature_stats = summaries.agg(
        *(
            F.expr(f"array(avg({c}), stddev_pop({c}), max({c}) - min({c}))")
            for c in _FEATURE_EXPRESSIONS
        )
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev, value_range) in zip(
            _FEATURE_EXPRESSIONS, feature_stats.first()
        )
        if value_range
    ]
    if not scaled_features:
        return summaries.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*scaled_features))
    # Most clients share a feature vector with others, so fit on distinct vectors weighted by count.
    weighted = (
        summaries.groupBy("score", "application_count", "approved_share")
        .count()
        .withColumn("features", features)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_iterations, tol=5e-3, weightCol="count"
    ).fit(weighted)
    if model.summary.numIter >= max_iterations:
        raise ConvergenceError(
            f"The {num_segments} segments had not settled after {max_iterations} iterations"
        )
    return (
        model.setPredictionCol("segment")
        .transform(summaries.withColumn("features", features))
        .drop("features")
    )
