"""The audit log: one row for every attempt to load a table into a layer."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendhouse.functions.dates import instant
from lendhouse.session import submit
from lendhouse.sources.source import records_to_df
from lendhouse.sources.store import ROWS, Revision, Store

logger = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
STAGE_FAILURE = "FAILURE"
MERGE_FAILURE = "FAILED"
MAX_ERROR_LENGTH = 500

# Each append adds a small folder. Above this threshold they are compacted into one, which is never rewritten.
MAX_FOLDERS = 32

AUDIT_SCHEMA = """
    log_id bigint, process_name string, source_database string, source_table string,
    target_database string, target_table string, load_dttm timestamp_ntz,
    num_rows_extracted bigint, num_rows_loaded bigint, num_rows_after bigint,
    load_timestamp timestamp_ntz, end_timestamp timestamp_ntz, load_duration decimal(10,2),
    status string, error_message string, notes string"""


@dataclass(frozen=True)
class AuditEntry:
    """One load attempt. `load_dttm` identifies the batch; `load_timestamp` is the wall-clock start time."""

    process_name: str
    source_database: str
    source_table: str
    target_database: str
    target_table: str
    load_dttm: datetime
    load_timestamp: datetime
    status: str
    num_rows_extracted: int = 0
    num_rows_loaded: int = 0
    num_rows_after: int = 0
    error_message: str | None = None
    notes: str | None = None
    end_timestamp: datetime = field(default_factory=datetime.now)


# Callback that submits entries to the audit log.
Recorder = Callable[[Sequence[AuditEntry]], None]


class AuditLog:
    """An append-only table of load attempts, with sequential IDs starting at 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path, {ROWS: AUDIT_SCHEMA})

    def read(self, after: int = 0) -> DataFrame:
        """Return the entries whose `log_id` is greater than `after` (all entries by default)."""
        return self.store.read().filter(f"log_id > {after:d}")

    def succeeded(self, layer: str, load_time: datetime) -> set[str]:
        """Return the names of the tables in `layer` with a successful load logged for `load_time`."""
        matches_load = (F.col("target_database") == layer) & (
            F.col("load_dttm") == instant(load_time)
        )
        successes = self.read().filter(matches_load & (F.col("status") == SUCCESS))
        return set(successes.agg(F.collect_set("target_table")).first()[0])

    def last_id(self) -> int:
        return self.store.facts().get("last_id", 0)

    def last_stage_load(self) -> datetime | None:
        """Return the load time of the last run that attempted to refresh a stage table."""
        return self._moment("last_stage_load")

    def last_night(self) -> datetime | None:
        """Return the load time of the last nightly run recorded by `begin_night`."""
        return self._moment("last_night")

    def begin_night(self, load_time: datetime) -> None:
        """Record the start of a nightly run, so it is tracked even if it fails before attempting any table."""
        with self.store.revise() as revision:
            revision.facts["last_night"] = load_time.isoformat()

    def append(self, entries: Sequence[AuditEntry]) -> None:
        """Append the entries, computing durations and truncating error messages to MAX_ERROR_LENGTH."""
        if not entries:
            return
        with self.store.revise() as revision:
            last_id = revision.facts.get("last_id", 0)
            records = [
                _record(entry, log_id)
                for log_id, entry in enumerate(entries, last_id + 1)
            ]
            revision.append(
                records_to_df(
                    self.store.spark, records, StructType.fromDDL(AUDIT_SCHEMA)
                )
            )
            self._pack_tiny_folders(revision)
            revision.facts["last_id"] = last_id + len(entries)
            for entry in entries:
                logger.info(
                    "%s: %s, %d rows loaded",
                    entry.process_name,
                    entry.status,
                    entry.num_rows_loaded,
                )
                if entry.target_database == "stage":
                    revision.facts["last_stage_load"] = entry.load_dttm.isoformat()

    @contextmanager
    def recording(self) -> Iterator[Recorder]:
        """Yield a non-blocking recorder that lets concurrent loads log through a single writer thread.

        All entries are flushed by the time the block exits. Write errors are raised on exit, unless
        the block raises its own exception, which takes precedence.
        """
        queue, futures = deque(), []

        def flush() -> None:
            self.append([entry for _ in range(len(queue)) for entry in queue.popleft()])

        def record(entries: Sequence[AuditEntry]) -> None:
            queue.append(entries)
            futures.append(submit(self.store.spark, executor, flush))

        try:
            with ThreadPoolExecutor(1) as executor:
                yield record
        finally:
            errors = [future.exception() for future in futures if future.exception()]
            for error in errors:
                logger.error("Audit entries were not stored", exc_info=error)
        if errors:
            raise errors[0]

    def _pack_tiny_folders(self, revision: Revision) -> None:
        num_compacted = revision.facts.get("packed_folders", 0)
        if len(small_folders := revision.folders[ROWS][num_compacted:]) > MAX_FOLDERS:
            del revision.folders[ROWS][num_compacted:]
            revision.append(self.store.scan(ROWS, small_folders).coalesce(1))
            revision.facts["packed_folders"] = num_compacted + 1

    def _moment(self, metadata_key: str) -> datetime | None:
        text = self.store.facts().get(metadata_key)
        return datetime.fromisoformat(text) if text else None


def _record(entry: AuditEntry, log_id: int) -> dict:
    duration_seconds = (entry.end_timestamp - entry.load_timestamp).total_seconds()
    return {
        **asdict(entry),
        "log_id": log_id,
        "load_duration": round(Decimal(duration_seconds), 2),
        "error_message": entry.error_message and entry.error_message[:MAX_ERROR_LENGTH],
    }
