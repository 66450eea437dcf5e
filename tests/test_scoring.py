"""Tests for the scoring models, including evaluation on holdout data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendhouse.model.statuses import APPROVED, REJECTED
from lendhouse.model.tables import LOAN_PRODUCTS, LOAN_TYPES
from lendhouse.scoring import queries
from lendhouse.scoring.cases import build_approval_cases, build_overdue_cases
from lendhouse.scoring.forecast import forecast_daily_volume
from lendhouse.scoring.outcomes import OutcomeModel
from lendhouse.scoring.segments import ConvergenceError
from lendhouse.sources.source import FolderSource
from tests.support.frames import collect_sorted_rows
from tests.support.second_engine import fetch
from tests.support.small_bank import application, client


def roc_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_approval_model_beats_credit_score_baseline_and_can_be_reloaded(
    spark, medium_dir, tmp_path
):
    cases_df = build_approval_cases(FolderSource(spark, medium_dir).read)
    holdout_pdf = queries.approval_model(spark, medium_dir, str(tmp_path)).toPandas()
    rescored_df = (
        OutcomeModel(spark, str(tmp_path))
        .score(cases_df)
        .selectExpr("applicationid", "score", "probability AS again")
    )
    scored_pdf = holdout_pdf.merge(rescored_df.fillna(0).toPandas())
    assert len(scored_pdf) == cases_df.where("year(happened_at) >= 2025").count()
    assert (
        roc_auc(scored_pdf.label, scored_pdf.probability)
        > roc_auc(scored_pdf.label, scored_pdf.score) + 0.03
    )
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.label.mean(), abs=0.03
    )
    assert scored_pdf.probability.equals(scored_pdf.again)


def test_overdue_model_beats_credit_score_baseline(spark, medium_dir):
    scores_df = build_overdue_cases(FolderSource(spark, medium_dir).read).select(
        "loanid", F.zeroifnull("score").alias("score")
    )
    scored_pdf = (
        queries.overdue_risk_model(spark, medium_dir)
        .join(scores_df, "loanid")
        .dropna(subset="label")
        .toPandas()
    )
    assert (
        roc_auc(scored_pdf.label, scored_pdf.probability)
        > roc_auc(scored_pdf.label, -scored_pdf.score) + 0.03
    )


def test_overdue_model_scores_all_active_and_holdout_loans_in_messy_data(
    spark, messy_dir, as_if_large
):
    expected = fetch(
        messy_dir,
        """SELECT loanid, CASE status WHEN 'Просрочен' THEN 1 WHEN 'Закрыт' THEN 0 END AS label FROM loans
        WHERE status = 'Активен' OR (label IS NOT NULL AND startdate >= '2024-07-01')""",
    )
    scored_rows = collect_sorted_rows(queries.overdue_risk_model(spark, messy_dir))
    assert [row[:2] for row in scored_rows] == expected
    assert all(0 <= probability <= 1 for *_, probability in scored_rows)


def test_holdout_labels_do_not_leak_with_single_class_training_data(spark, source_with):
    def predict_probabilities(holdout_status):
        training_rows = [
            application(key, applicationdate=datetime(2024, 5, 1)) for key in range(20)
        ]
        source = source_with(
            applications=[
                *training_rows,
                *(application(key, status=holdout_status) for key in range(20, 40)),
            ]
        )
        return [
            probability
            for _, probability in collect_sorted_rows(
                queries.approval_model(spark, source.folder).drop("label")
            )
        ]

    assert predict_probabilities(APPROVED) == pytest.approx(
        predict_probabilities(REJECTED)
    )


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark, medium_dir):
    clients_pdf = queries.client_segments(spark, medium_dir).toPandas()
    features = np.column_stack(
        [
            clients_pdf.score,
            np.log(clients_pdf.application_count),
            clients_pdf.approved_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clients_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[clients_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clients_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[clients_pdf.index, clients_pdf.segment].sum()
        <= 0.5 * (features**2).sum()
    )


def test_segmentation_raises_when_not_converged(spark, tiny_dir):
    with pytest.raises(ConvergenceError):
        queries.client_segments(spark, tiny_dir, max_iterations=1)


def test_identical_clients_share_one_segment(spark, source_with):
    source = source_with(
        bank_clients=map(client, (1, 2)),
        applications=[application(1), application(2, clientid=2)],
    )
    assert collect_sorted_rows(queries.client_segments(spark, source.folder)) == [
        (1, 300, 1, 1.0, 0),
        (2, 300, 1, 1.0, 0),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    daily_counts_sql = """SELECT loantypeid, applicationdate::DATE, count(*)
        FROM applications JOIN loan_products USING (loanproductid) GROUP BY ALL"""
    counts = {
        (loan_type, day): count
        for loan_type, day, count in fetch(large_dir, daily_counts_sql)
    }
    last_week = {
        day.weekday(): day
        for day in (date(2025, 4, 24) + timedelta(days=n) for n in range(7))
    }
    forecast_error = naive_error = 0
    for loan_type, day, actual, forecast in collect_sorted_rows(
        queries.application_volume_forecast(spark, large_dir)
    ):
        assert actual == counts.get((loan_type, day), 0) and forecast >= 0
        forecast_error += abs(actual - forecast)
        naive_error += abs(
            actual - counts.get((loan_type, last_week[day.weekday()]), 0)
        )
    assert forecast_error < naive_error


def test_forecast_tracks_downward_trend_for_high_volume_loan_type(spark, source_with):
    start, source = date(2025, 5, 1), source_with()
    applications_df = spark.range(-70, 28).selectExpr(
        f"CAST(date_add(DATE '{start}', int(id)) AS timestamp_ntz) AS applicationdate",
        "explode(array_repeat(1L, int(10000 - 20 * id))) AS loanproductid",
    )
    forecast_df = forecast_daily_volume(
        applications_df, source.read(LOAN_PRODUCTS), source.read(LOAN_TYPES), start, 28
    )
    naive_error = sum(20 * 7 * (day // 7 + 1) for day in range(28))
    assert (
        forecast_df.agg(F.expr("sum(abs(actual - forecast))")).first()[0]
        < 1.02 * naive_error
    )


def test_forecast_is_zero_for_loan_type_without_history(spark, source_with):
    source = source_with(
        applications=[application(1, applicationdate=datetime(2025, 5, 1))]
    )
    forecast_df = queries.application_volume_forecast(spark, source.folder)
    assert collect_sorted_rows(forecast_df, "actual", "forecast") == [(0, 0.0)] * 55 + [
        (1, 0.0)
    ]


def test_only_injected_anomalies_are_flagged_for_review(spark, source_with):
    rng = random.Random(4)
    amounts = (Decimal(rng.randrange(800, 1_500)) for _ in range(300))
    normal_rows = [
        application(key, clientid=key % 3 + 1, requestedamount=amount)
        for key, amount in enumerate(amounts)
    ]
    anomalies = {
        application(
            300, requestedamount=Decimal(100_000)
        ): "amount_for_product,amount_for_client",
        application(301, requestedamount=Decimal(-1)): "impossible_amount",
        application(302, paymentratio=Decimal("0.95")): "ratio_for_product",
        application(303, clientid=9): "unknown_client",
        application(304, loanproductid=None): "unknown_product",
        application(305, applicationdate=datetime(2023, 1, 1)): "before_registration",
        application(306, processingtime=2**31 - 1): "slow_decision",
    }
    scored_df = queries.unusual_applications(
        spark, source_with(applications=[*normal_rows, *anomalies]).folder
    )
    assert scored_df.where("unusual_score >= 0").count() == 307
    flagged_rows = collect_sorted_rows(
        scored_df.where("needs_review"), "applicationid", "reasons"
    )
    assert flagged_rows == [
        (row.applicationid, reasons) for row, reasons in anomalies.items()
    ]
