"""Streaming validation and merge sinks that write to the same table types as the nightly jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendhouse.model.spec import Table
from lendhouse.operators.batches import Batches, with_load_time
from lendhouse.operators.validation import Reader, with_reject_reason
from lendhouse.sources.scratch import materialize
from lendhouse.sources.store import Revision
from lendhouse.streaming.job import StreamJob
from lendhouse.warehouse.detail import DetailTable
from lendhouse.warehouse.stage import ValidatedTable


class ValidationSink(StreamJob):
    """Appends valid rows to a stage table and quarantines invalid rows with their reject reason.

    Each micro-batch becomes one stage batch, with its processing time as the load time. Valid parent keys
    are materialized once, when the job is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, read_valid: Reader
    ) -> None:
        self.target = ValidatedTable(spark, path, table.stage_schema)
        self.table = table
        self.parent_keys = {
            parent: materialize(read_valid(parent).select(parent.key))
            for parent in table.parents
        }
        super().__init__(self.target.store)

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        validated_df = with_reject_reason(
            batch_df, self.table, self.parent_keys.__getitem__
        )
        self.target.add(revision, with_load_time(validated_df, datetime.now()))

    def result(self) -> DataFrame:
        return self.target.outcomes()


class MergeSink(StreamJob):
    """Merges stage rows into a detail table using that table's merge strategy. Rows must arrive in load order.

    A micro-batch may contain part of a stage batch or several stage batches.
    """

    def __init__(self, target: DetailTable) -> None:
        self.target = target
        super().__init__(target.store)

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        self.target.merge_into(revision, Batches.of_archive(batch_df, complete=False))

    def result(self) -> DataFrame:
        return self.target.read()
