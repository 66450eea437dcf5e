"""Base class for streaming jobs, providing exactly-once micro-batch processing.

Late rows must never be dropped, so there is no watermark and job state never expires. State is
therefore persisted in tables rather than in the executors' state stores.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendhouse.sources.scratch import scratch_scope
from lendhouse.sources.store import Revision, Store


class StreamJob(ABC):
    """Applies each micro-batch of a stream to a store.

    On restart, Spark uses the checkpoint inside the store to replay an unfinished micro-batch with the
    same batch ID and rows. The ID is committed atomically with the batch's changes, so a batch that
    was committed just before the job stopped is detected and skipped.
    """

    # Columns used by `apply`. Spark cannot prune columns through `foreachBatch`, so they are selected on the stream.
    columns: Sequence[str] = ("*",)

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        """Apply one micro-batch to the store's pending revision."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or with `availableNow` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.select(*self.columns)
            .writeStream.foreachBatch(self.deliver)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.store.folder.child("checkpoint"))

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping it if `batch_id` is already committed."""
        if batch_id > self.store.facts().get("last_delivery", -1):
            with scratch_scope(), self.store.revise() as revision:
                self.apply(batch_df, revision)
                revision.facts["last_delivery"] = batch_id
