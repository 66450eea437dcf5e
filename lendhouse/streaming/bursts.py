"""Detect bursts of applications per client by sessionizing events that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.functions.dates import epoch_micros, instant, to_micros
from lendhouse.functions.exact import money_sum
from lendhouse.operators import union_all
from lendhouse.sources.scratch import materialize
from lendhouse.sources.store import Revision, Store, rows_per_file
from lendhouse.streaming.job import StreamJob

MAX_GAP = timedelta(minutes=30)
MIN_APPLICATIONS = 3

BURSTS = "bursts"
SHORT_RUNS = "short_runs"

_SCHEMA = """
    clientid bigint, first_at timestamp_ntz, last_at timestamp_ntz,
    application_count bigint, requested_amount decimal(25,2)"""


class BurstDetector(StreamJob):
    """Tracks sessions of at least `min_applications` applications, each within `max_gap` of the previous one.

    Shorter sessions are stored too, since a late row can extend or merge them. Applications in the same time
    bucket of width `max_gap` always share a session, so each micro-batch is pre-aggregated into one partial
    session per client and bucket. Even a high-volume client thus has at most one partial and one stored session
    per bucket. Only files containing a session adjacent to a new partial session are re-sessionized and rewritten.
    """

    columns = ("clientid", "applicationdate", "requestedamount")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = MAX_GAP,
        min_applications: int = MIN_APPLICATIONS,
    ) -> None:
        super().__init__(Store(spark, path, {BURSTS: _SCHEMA, SHORT_RUNS: _SCHEMA}))
        self.max_gap = max_gap
        self.min_applications = min_applications

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        spans_df = batch_df.selectExpr(
            "clientid",
            "applicationdate AS first_at",
            "applicationdate AS last_at",
            "1 AS application_count",
            "requestedamount AS requested_amount",
        )
        partial_sessions_df = materialize(
            _merge_spans(spans_df.withColumn("part", self._slot("first_at")))
        )
        count, earliest, latest = partial_sessions_df.agg(
            F.count("*"), F.min("first_at"), F.max("last_at")
        ).first()
        if not count:
            return
        buckets_df = partial_sessions_df.select(
            "clientid", self._slot("first_at").alias("slot")
        )

        def filter_adjacent_sessions(stored_df: DataFrame) -> DataFrame:
            meets_lower_bound = F.col("last_at") >= instant(earliest - self.max_gap)
            candidates_df = stored_df.filter(
                meets_lower_bound
                & (F.col("first_at") <= instant(latest + self.max_gap))
            )
            nearby_buckets = F.explode(
                F.sequence(self._slot("first_at") - 1, self._slot("last_at") + 1)
            )
            return candidates_df.withColumn("slot", nearby_buckets).join(
                buckets_df, buckets_df.columns, "left_semi"
            )

        affected_dfs = [
            revision.take_files(table, filter_adjacent_sessions)
            for table in (BURSTS, SHORT_RUNS)
        ]
        revision.facts["fragments"] = cumulative_count = (
            revision.facts.get("fragments", 0) + count
        )
        is_burst = F.col("application_count") >= self.min_applications
        sessions_df = self._chain(union_all([partial_sessions_df, *affected_dfs]))
        revision.split(
            sessions_df,
            is_burst,
            BURSTS,
            SHORT_RUNS,
            rows_per_file(cumulative_count),
            order=["first_at"],
        )

    def result(self) -> DataFrame:
        return self.store.read(BURSTS)

    def _slot(self, timestamp_col: str) -> Column:
        micros = epoch_micros(timestamp_col)
        gap_micros = to_micros(self.max_gap)
        return F.call_function(
            "div", micros - F.pmod(micros, gap_micros), F.lit(gap_micros)
        )

    def _chain(self, spans_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("clientid").orderBy("first_at")
        max_previous_end = F.max("last_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = epoch_micros("first_at") - epoch_micros(
            max_previous_end
        ) > to_micros(self.max_gap)
        session_id = F.count_if("after_pause").over(window_spec)
        return _merge_spans(
            spans_df.withColumn("after_pause", is_new_session).withColumn(
                "part", session_id
            )
        )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate time spans into one row per client and `part`."""
    return (
        spans_df.groupBy("clientid", "part")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("application_count").alias("application_count"),
            money_sum("requested_amount").alias("requested_amount"),
        )
        .drop("part")
    )
