"""Record a change event whenever an existing application arrives with a different status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.model.spec import LOAD_DTTM
from lendhouse.operators.joins import prefilter_by_keys
from lendhouse.operators.skew import deduplicate_if_skewed
from lendhouse.sources.store import Revision, Store
from lendhouse.streaming.job import StreamJob

EVENTS = "events"
INITIAL_STATUSES = "first_sightings"

_SCHEMA = """
    applicationid bigint, load_dttm timestamp_ntz, from_status string, to_status string,
    held_since timestamp_ntz, change_number int"""


class StatusChangeTracker(StreamJob):
    """Appends status change events derived from stage rows, which must arrive in load order.

    An application's initial status is stored as change 0. Its current status, when that status began and its
    change count can then be derived from the stored rows, so no state has to be rewritten.
    """

    columns = ("applicationid", LOAD_DTTM, "status")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            Store(spark, path, {EVENTS: _SCHEMA, INITIAL_STATUSES: _SCHEMA})
        )

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        incoming_df = deduplicate_if_skewed(
            batch_df.withColumnRenamed("status", "to_status"), "applicationid"
        )
        existing_df = prefilter_by_keys(
            revision.read(EVENTS, INITIAL_STATUSES), incoming_df, "applicationid"
        )
        # A late duplicate has the same load time as the stored row and must sort after it.
        window_spec = Window.partitionBy("applicationid").orderBy(
            LOAD_DTTM, F.asc_nulls_last("change_number")
        )
        changes_df = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .withColumn("from_status", F.lag("to_status").over(window_spec))
            .filter("from_status IS DISTINCT FROM to_status")
            .select(
                "applicationid",
                LOAD_DTTM,
                "from_status",
                "to_status",
                F.lag(LOAD_DTTM).over(window_spec).alias("held_since"),
                (F.row_number().over(window_spec) - 1).alias("number"),
                F.isnull("change_number").alias("is_new"),
            )
        )
        new_changes_df = (
            changes_df.filter("is_new")
            .drop("is_new")
            .withColumnRenamed("number", "change_number")
        )
        revision.split(
            new_changes_df,
            F.col("change_number") > 0,
            into=EVENTS,
            otherwise=INITIAL_STATUSES,
        )

    def result(self) -> DataFrame:
        return self.store.read(EVENTS)
