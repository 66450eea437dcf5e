"""Detail tables, which persist batches using one of three merge strategies: insert-only, SCD Type 2 or upsert."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from lendhouse.errors import InvalidBatch
from lendhouse.functions.conditions import any_of, is_distinct_from
from lendhouse.functions.dates import instant
from lendhouse.model.spec import LOAD_DTTM, VALID_FROM, VALID_TO, Table
from lendhouse.operators import merges
from lendhouse.operators.batches import Batches
from lendhouse.operators.joins import prefilter_by_keys, set_aside, semi_join_by_key
from lendhouse.operators.merges import (
    FIRST_LOAD,
    IS_CONFLICT,
    IS_INSERT,
    IS_REPEAT,
    LAST_LOAD,
)
from lendhouse.operators.skew import cache_row_count
from lendhouse.operators.versions import (
    MERGED_VERSION_COUNT,
    IS_CHANGE,
    OPEN_END,
    PREVIOUS,
    merge_unchanged_versions,
    is_effective_at,
    is_open,
)
from lendhouse.sources.scratch import materialize
from lendhouse.sources.store import ROWS, Revision, Store, rows_per_file

logger = logging.getLogger(__name__)

# A backlog is merged this many batches at a time, since each batch adds two observed metrics to the pass.
BATCHES_PER_PASS = 32

OPEN = "open"
CLOSED = "closed"


@dataclass(frozen=True)
class MergeCount:
    """Row counts for one batch: distinct rows extracted, rows inserted and table size after the merge.

    For a reprocessed batch, `inserted` is the difference from the previous merge.
    """

    load_time: datetime
    extracted: int
    inserted: int
    rows_after: int


class DetailTable(ABC):
    """A stored table into which batches are merged in load time order.

    A backlog of batches shares one pass over the stored rows and produces the same table and per-batch
    counts as merging them one at a time. A merge is published atomically. It fails on null keys and
    on conflicting rows for the same key and load time.

    The table tracks each batch's row count, so a partially delivered batch is merged again when more
    rows arrive. Later batches that were already merged are reprocessed if the new rows affect them.
    """

    def __init__(self, store: Store, table: Table) -> None:
        self.store = store
        self.table = table

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all stored rows."""

    @abstractmethod
    def current(self, as_of: datetime) -> DataFrame:
        """Return the rows used for reporting at `as_of`, without metadata columns."""

    def merged_loads(self) -> list[datetime]:
        """Return the load times of all merged batches in ascending order."""
        return list(_get_merged_loads(self.store.facts()))

    def pending(self, batches: Batches) -> Batches:
        """Return the unmerged batches, plus the earliest batch that has gained rows and all batches after it."""
        merged_loads = _get_merged_loads(self.store.facts())
        reprocess_from = min(
            _find_grown_batches(merged_loads, batches), default=datetime.max
        )
        return batches.without(
            load_time for load_time in merged_loads if load_time < reprocess_from
        )

    def merge(self, batches: Batches) -> list[MergeCount]:
        """Merge the batches, publish the result and return the row counts for each batch."""
        if not batches.load_times:
            return []
        with self.store.revise() as revision:
            counts = self.merge_into(revision, batches)
        for count in counts:
            logger.info("Merged into %s: %s", self.table.name, count)
        return counts

    def merge_into(self, revision: Revision, batches: Batches) -> list[MergeCount]:
        """Merge the batches into a revision that the caller publishes."""
        batches, reverted_counts = self._prepare_for_late_rows(revision, batches)
        chunks = batches.in_order(BATCHES_PER_PASS)
        return [
            count
            for chunk in chunks
            for count in self._merge_pass(revision, chunk, reverted_counts)
        ]

    @abstractmethod
    def _mark(self, revision: Revision, batches: Batches) -> DataFrame:
        """Flag each row with its merge action; see `lendhouse.operators.merges`."""

    @abstractmethod
    def _write(self, revision: Revision, marked: DataFrame, batches: Batches) -> None:
        """Write the result of `_mark` to the revision."""

    @abstractmethod
    def _accounts_for(self, same_values: Column) -> Column:
        """Return a condition that is true if a `stored` row makes a `late` row with the same key redundant.

        A late row is redundant if merging it on time would have changed nothing.
        """

    @abstractmethod
    def _undo(self, revision: Revision, since: Column) -> DataFrame:
        """Roll back the merges at or after `since` and return the load time of each row they inserted."""

    def _prepare_for_late_rows(
        self, revision: Revision, batches: Batches
    ) -> tuple[Batches, dict[datetime, int]]:
        """Handle batches that gained rows after later batches were merged.

        Return the batches to merge and the number of rolled-back inserts per load time.
        """
        merged_loads = _get_merged_loads(revision.facts)
        earlier_loads = list(merged_loads)[:-1]
        late_batches = batches.only(
            set(_find_grown_batches(merged_loads, batches)) & set(earlier_loads)
        )
        if not late_batches.load_times:
            return batches, {}
        changed = (
            is_distinct_from(F.col(f"late.{name}"), F.col(f"stored.{name}"))
            for name in self.table.attributes
        )
        is_redundant = F.expr(
            f"late.{self.table.key} = stored.{self.table.key}"
        ) & self._accounts_for(~any_of(changed))
        stored = revision.read(*self.store.schemas).alias("stored")
        if (
            late_batches.thinned(self.table.key)
            .alias("late")
            .join(stored, is_redundant, "left_anti")
            .isEmpty()
        ):
            _record_loads(revision, late_batches)
            return batches.without(earlier_loads), {}
        replay_loads = [
            load_time
            for load_time in merged_loads
            if load_time >= late_batches.load_times[0]
        ]
        partial_loads = {
            load_time
            for load_time, size in batches.sizes.items()
            if size < (merged_loads.get(load_time) or 0)
        }
        if not set(replay_loads) <= set(batches.load_times) - partial_loads:
            return batches, {}
        reverted_counts = (
            self._undo(revision, instant(replay_loads[0]))
            .toDF(LOAD_DTTM)
            .groupBy(LOAD_DTTM)
            .count()
            .collect()
        )
        _set_loads(
            revision,
            {
                load_time: size
                for load_time, size in merged_loads.items()
                if load_time < replay_loads[0]
            },
        )
        return batches, dict(reverted_counts)

    def _merge_pass(
        self,
        revision: Revision,
        batches: Batches,
        reverted_counts: Mapping[datetime, int],
    ) -> list[MergeCount]:
        metric_exprs = [
            f"count_if({IS_CONFLICT} OR {self.table.key} IS NULL) AS conflicts"
        ]
        for n, load_time in enumerate(batches.load_times):
            in_batch = f"{LOAD_DTTM} = TIMESTAMP_NTZ '{load_time}'"
            metric_exprs.append(
                f"count_if({in_batch} AND NOT {IS_REPEAT}) AS extracted{n}"
            )
            metric_exprs.append(f"count_if({in_batch} AND {IS_INSERT}) AS inserted{n}")
        observation = Observation()
        self._write(
            revision,
            self._mark(revision, batches).observe(
                observation, *map(F.expr, metric_exprs)
            ),
            batches,
        )
        metrics = observation.get
        self._refuse(metrics["conflicts"])
        counts = []
        for n, load_time in enumerate(batches.load_times):
            inserted = metrics[f"inserted{n}"] - reverted_counts.get(load_time, 0)
            revision.facts["rows"] = revision.facts.get("rows", 0) + inserted
            counts.append(
                MergeCount(
                    load_time,
                    metrics[f"extracted{n}"],
                    inserted,
                    revision.facts["rows"],
                )
            )
        _record_loads(revision, batches)
        return counts

    def _refuse(self, conflict_count: int) -> None:
        if conflict_count:
            raise InvalidBatch(
                f"{conflict_count} rows for {self.table.name} lack a key or differ from what "
                "the same key had at the same load time"
            )


class InsertOnlyTable(DetailTable):
    """Keeps the first row for each key. A merge reads only the stored keys and writes only the new rows.

    Files are sorted by `cluster_by`, if given, to enable data skipping for range filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: Table,
        cluster_by: str | None = None,
    ) -> None:
        super().__init__(Store(spark, path, {ROWS: table.stage_schema}), table)
        self.cluster_by = cluster_by

    def read(self) -> DataFrame:
        return self.with_load_times().drop(LOAD_DTTM)

    def current(self, as_of: datetime) -> DataFrame:
        rows = self.read()
        cache_row_count(rows, self.store.facts().get("rows", 0))
        return rows

    def with_load_times(self) -> DataFrame:
        """Return all stored rows, each with the load time of the batch that inserted it."""
        return self.store.read()

    def _merge_pass(
        self,
        revision: Revision,
        batches: Batches,
        reverted_counts: Mapping[datetime, int],
    ) -> list[MergeCount]:
        counts = super()._merge_pass(revision, batches, reverted_counts)
        snapshot_size = batches.snapshot_size
        return (
            counts
            if snapshot_size is None
            else [replace(count, extracted=snapshot_size) for count in counts]
        )

    def _mark(self, revision: Revision, batches: Batches) -> DataFrame:
        marked = merges.mark_new_keys(
            revision.read(), batches, self.table, revision.facts.get("rows", 0)
        )
        # Rows with an existing key are only needed for counting, so drop them when the snapshot size is known.
        return marked if batches.snapshot_size is None else marked.filter(IS_INSERT)

    def _write(self, revision: Revision, marked: DataFrame, batches: Batches) -> None:
        self._append(
            revision, marked.filter(IS_INSERT).select(*self.table.stage_schema.names)
        )

    def _accounts_for(self, same_values: Column) -> Column:
        stored_load_time = F.col(f"stored.{LOAD_DTTM}")
        late_load_time = F.col(f"late.{LOAD_DTTM}")
        return (stored_load_time < late_load_time) | (
            (stored_load_time == late_load_time) & same_values
        )

    def _undo(self, revision: Revision, since: Column) -> DataFrame:
        is_reverted = F.col(LOAD_DTTM) >= since
        rows = revision.take_files(ROWS, lambda stored: stored.filter(is_reverted))
        self._append(revision, rows.filter(~is_reverted))
        return rows.filter(is_reverted).select(LOAD_DTTM)

    def _append(self, revision: Revision, rows: DataFrame) -> None:
        observation = Observation()
        ordered = (
            rows.sortWithinPartitions(self.cluster_by) if self.cluster_by else rows
        )
        revision.append(ordered.observe(observation, F.count("*").alias("rows")))
        if not observation.get["rows"]:
            revision.withdraw_last()


class VersionedTable(DetailTable):
    """Keeps the full history of each key (SCD Type 2): a changed row closes the open version and opens a new one.

    Closed versions are append-only. A merge rewrites only the files containing the open versions of its
    keys, regardless of history size. Batches older than the last merged one are rejected, as are their
    late-arriving rows that would change the history, unless the later batches are also supplied in full.

    With `keep_unchanged`, every row opens a version but still closes only those that differ from it.
    This reproduces some legacy warehouses, where an unchanged key gains an open version per load.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, keep_unchanged: bool = False
    ) -> None:
        super().__init__(
            Store(
                spark, path, {OPEN: table.history_schema, CLOSED: table.history_schema}
            ),
            table,
        )
        self.keep_unchanged = keep_unchanged

    def read(self) -> DataFrame:
        return self.store.read(OPEN, CLOSED)

    def open_versions(self) -> DataFrame:
        return self.store.read(OPEN)

    def current(self, as_of: datetime) -> DataFrame:
        has_later_loads = any(load_time > as_of for load_time in self.merged_loads())
        versions = self.read() if has_later_loads else self.open_versions()
        return versions.filter(is_effective_at(instant(as_of))).select(
            *self.table.columns
        )

    def repair(self, archive: Batches, missed_load: datetime) -> None:
        """Backfill the batch with load time `missed_load` after later batches have been merged.

        Only that batch's keys are reprocessed, and only from that time on. `archive` must also contain
        the later batches, because a row that was a no-op when first merged may now be a change.
        """
        key = self.table.key
        with self.store.revise() as revision:
            replay_loads = {
                missed_load,
                *(
                    load_time
                    for load_time in _get_merged_loads(revision.facts)
                    if load_time > missed_load
                ),
            }
            if unavailable_loads := sorted(replay_loads - set(archive.load_times)):
                raise InvalidBatch(
                    f"Repairing {self.table.name} needs the batch of {unavailable_loads[0]}"
                )
            affected_keys = materialize(
                archive.only([missed_load]).rows.select(key).distinct()
            )
            history = revision.read(OPEN, CLOSED)
            prior_versions = history.filter(
                F.col(VALID_FROM) < instant(missed_load)
            ).join(affected_keys, key, "left_semi")
            replay_rows = (
                archive.only(replay_loads)
                .thinned(key)
                .join(affected_keys, key, "left_semi")
            )

            observation = Observation()
            marked = merges.mark_new_versions(
                prior_versions, replay_rows, self.table, self.keep_unchanged
            )
            marked = marked.observe(
                observation, F.count_if(IS_CONFLICT).alias("conflicts")
            )
            unaffected_versions = history.join(affected_keys, key, "left_anti")
            self._replace_all(
                revision,
                unaffected_versions.unionByName(
                    merges.kept_versions(marked, self.table)
                ),
            )
            self._refuse(observation.get["conflicts"])
            _record_loads(revision, archive.only([missed_load]))

    def compact(self) -> DataFrame:
        """Merge consecutive identical versions and return the stored history with MERGED_VERSION_COUNT."""
        with self.store.revise() as revision:
            history = revision.read(OPEN, CLOSED)
            self._replace_all(
                revision,
                merge_unchanged_versions(
                    history, self.table.key, self.table.attributes
                ),
            )
        written_schemas = dict.fromkeys(
            (OPEN, CLOSED),
            self.table.history_schema.add(MERGED_VERSION_COUNT, LongType()),
        )
        return Store(self.store.spark, self.store.folder.path, written_schemas).read(
            OPEN, CLOSED
        )

    def _mark(self, revision: Revision, batches: Batches) -> DataFrame:
        merged_loads = _get_merged_loads(revision.facts)
        last_merged = max(merged_loads, default=datetime.min)
        if batches.load_times[0] < last_merged:
            raise InvalidBatch(
                f"The batch of {batches.load_times[0]} is older than the last one in {self.table.name}, {last_merged}"
            )
        key = self.table.key
        open_versions = _take_matching_files(revision, OPEN, batches, self.table.key)
        candidate_versions = prefilter_by_keys(open_versions, batches.rows, key)
        marked = merges.mark_new_versions(
            candidate_versions, batches.thinned(key), self.table, self.keep_unchanged
        )
        if (
            batches.complete
            and batches.load_times[0] == last_merged
            and not _find_grown_batches(merged_loads, batches)
        ):
            # Replaying a fully merged batch must not close another version.
            is_replayed = F.col(LOAD_DTTM) == instant(last_merged)
            closes_version = (
                is_replayed & F.col(IS_CHANGE) & F.isnotnull(f"{PREVIOUS}.{VALID_FROM}")
            )
            marked = marked.withColumn(IS_CONFLICT, F.col(IS_CONFLICT) | closes_version)
        return marked.unionByName(
            set_aside(open_versions, batches.rows, key), allowMissingColumns=True
        )

    def _write(self, revision: Revision, marked: DataFrame, batches: Batches) -> None:
        versions = merges.kept_versions(marked, self.table)
        revision.split(
            versions,
            is_open(),
            OPEN,
            CLOSED,
            _choose_rows_per_file(revision, batches),
            order=[self.table.key],
        )

    def _accounts_for(self, same_values: Column) -> Column:
        load_time = F.col(LOAD_DTTM)
        return same_values & (
            F.col(VALID_FROM) == load_time
            if self.keep_unchanged
            else is_effective_at(load_time)
        )

    def _undo(self, revision: Revision, since: Column) -> DataFrame:
        is_reverted = F.col(VALID_FROM) >= since
        should_reopen = F.col(VALID_TO) >= since
        open_versions = revision.take_files(
            OPEN, lambda stored: stored.filter(is_reverted)
        )
        versions = open_versions.union(
            revision.take_files(CLOSED, lambda stored: stored.filter(should_reopen))
        )
        valid_to = F.when(should_reopen, instant(OPEN_END)).otherwise(F.col(VALID_TO))
        revision.split(
            versions.filter(~is_reverted).withColumn(VALID_TO, valid_to),
            is_open(),
            into=OPEN,
            otherwise=CLOSED,
        )
        return versions.filter(is_reverted).select(VALID_FROM)

    def _replace_all(self, revision: Revision, versions: DataFrame) -> None:
        revision.clear(OPEN, CLOSED)
        revision.split(versions, is_open(), into=OPEN, otherwise=CLOSED)
        revision.facts["rows"] = revision.read(OPEN, CLOSED).count()


class LatestStateTable:
    """Keeps the latest row for each key with its first and last load times. Batches may arrive in any order."""

    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        schema = table.schema.add(FIRST_LOAD, TimestampNTZType()).add(
            LAST_LOAD, TimestampNTZType()
        )
        self.store = Store(spark, path, {ROWS: schema})
        self.table = table

    def read(self) -> DataFrame:
        return self.store.read()

    def merge(self, batches: Batches) -> None:
        """Upsert the batches that are new or have gained rows. A newer row replaces the entire stored row.

        Only files containing a key from those batches are rewritten.
        """
        merged_loads = _get_merged_loads(self.store.facts())
        batches = batches.without(
            set(merged_loads) - set(_find_grown_batches(merged_loads, batches))
        )
        if not batches.load_times:
            return
        with self.store.revise() as revision:
            stored = _take_matching_files(revision, ROWS, batches, self.table.key)
            latest = merges.latest_states(stored, batches.rows, self.table)
            revision.append(
                latest.sortWithinPartitions(self.table.key),
                file_rows=_choose_rows_per_file(revision, batches),
            )
            _record_loads(revision, batches)


def _take_matching_files(
    revision: Revision, part: str, batches: Batches, key: str
) -> DataFrame:
    """Remove the files containing a batch key from the revision and return their rows.

    For a full-table snapshot, all files are removed.
    """
    if not batches.unique_keys:
        return revision.take_files(
            part, lambda stored: semi_join_by_key(stored, batches.rows, key)
        )
    stored = revision.read(part)
    revision.clear(part)
    return stored


def _choose_rows_per_file(revision: Revision, batches: Batches) -> int:
    """Return the row limit per output file, or 0 (no limit) for snapshots.

    Small files only help when a merge rewrites few of them, and a snapshot rewrites them all.
    """
    if batches.unique_keys:
        return 0
    stored_count = revision.facts.get("rows") or sum(
        filter(None, _get_merged_loads(revision.facts).values())
    )
    return rows_per_file(
        stored_count
        + sum(batches.sizes.get(load_time, 0) for load_time in batches.load_times)
    )


def _get_merged_loads(facts: Mapping[str, Any]) -> dict[datetime, int | None]:
    """Map each merged load time, in ascending order, to its row count, or None if it was not counted."""
    return {
        datetime.fromisoformat(text): facts.get("load_sizes", {}).get(text)
        for text in facts.get("loads", [])
    }


def _find_grown_batches(
    merged_loads: Mapping[datetime, int | None], batches: Batches
) -> list[datetime]:
    """Return the load times of the batches that have gained rows since they were merged."""
    redelivered = (
        load_time
        for load_time in batches.load_times
        if batches.complete and load_time in merged_loads
    )
    return [
        load_time
        for load_time in redelivered
        if batches.sizes.get(load_time, 0) > (merged_loads[load_time] or 0)
    ]


def _record_loads(revision: Revision, batches: Batches) -> None:
    loads = _get_merged_loads(revision.facts)
    for load_time in batches.load_times:
        size = batches.sizes.get(load_time, loads.get(load_time))
        loads[load_time] = (
            size if batches.complete else size + (loads.get(load_time) or 0)
        )
    _set_loads(revision, loads)


def _set_loads(revision: Revision, loads: Mapping[datetime, int | None]) -> None:
    sizes = {load_time.isoformat(): loads[load_time] for load_time in sorted(loads)}
    revision.facts.update(loads=list(sizes), load_sizes=sizes)
