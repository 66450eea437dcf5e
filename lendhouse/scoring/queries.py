"""Run the models on a data folder. Trained models are saved to `model_dir`, by default the session's shared folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.dates import instant
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
)
from lendhouse.scoring.cases import build_approval_cases, build_overdue_cases
from lendhouse.scoring.forecast import forecast_daily_volume
from lendhouse.scoring.oddness import score_anomalies
from lendhouse.scoring.outcomes import OutcomeModel
from lendhouse.scoring.segments import summarize_applicants, with_segments
from lendhouse.sources.scratch import materialize, resolve_output_folder
from lendhouse.sources.source import FolderSource, read_tables


def approval_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Train on decided applications dated before `cutoff` and predict the approval probability of the later ones."""
    cases = build_approval_cases(FolderSource(spark, data_dir).read)
    scored = _train_and_score(
        cases, ["loanproductid", "jobcategoryid"], cutoff, model_dir
    )
    return scored.select("applicationid", "label", "probability")


def overdue_risk_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Train on closed and overdue loans that started before `cutoff`, then score later loans and all active loans."""
    cases = build_overdue_cases(FolderSource(spark, data_dir).read)
    return _train_and_score(cases, ["jobcategoryid"], cutoff, model_dir).select(
        "loanid", "label", "probability"
    )


def client_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    seed: int = 0,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Cluster applicants by credit score, application count and approval rate."""
    summaries = summarize_applicants(
        *read_tables(spark, data_dir, CLIENTS, CREDIT_SCORES, APPLICATIONS)
    )
    return with_segments(summaries, segments, seed, max_iterations)


def application_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 5, 1), days: int = 28
) -> DataFrame:
    """Forecast daily applications per loan type using data before `start`, alongside the actual counts."""
    return forecast_daily_volume(
        *read_tables(spark, data_dir, APPLICATIONS, LOAN_PRODUCTS, LOAN_TYPES),
        start,
        days,
    )


def unusual_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's anomaly score relative to its client and product, with reasons and a review flag."""
    return score_anomalies(
        *read_tables(
            spark, data_dir, APPLICATIONS, CLIENTS, CREDIT_SCORES, LOAN_PRODUCTS
        )
    )


def _train_and_score(
    cases: DataFrame, categories: Sequence[str], cutoff: datetime, model_dir: str | None
) -> DataFrame:
    """Train on the labelled cases before `cutoff`, persist the model, and score all other cases."""
    spark = cases.sparkSession
    is_training = F.isnotnull("label") & (F.col("happened_at") < instant(cutoff))
    cases = materialize(cases.withColumn("is_history", is_training).drop("happened_at"))
    model = OutcomeModel(spark, resolve_output_folder(spark, model_dir, "model"))
    model.train(cases.filter("is_history"), categories)
    return model.score(cases.filter("NOT is_history"))
