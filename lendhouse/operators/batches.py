"""Filtering and deduplication of stage batches. A batch is the set of rows with the same load time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.dates import is_on_date, instant
from lendhouse.model.spec import LOAD_DTTM
from lendhouse.operators.skew import cache_row_count, deduplicate_if_skewed


@dataclass(frozen=True)
class Batches:
    """Stage rows with their load times, in ascending order, and their source table.

    Retried writes may have left duplicates, unless `unique_keys` guarantees that each key occurs once.
    `complete` is False when a stream has split the input, so more rows may arrive for the last batch.
    `sizes` holds the row count, including duplicates, of each counted batch. Unlike those batches, a snapshot
    cannot grow, so its row count is stored separately in `snapshot_size` when known.
    """

    rows: DataFrame
    load_times: tuple[datetime, ...]
    origin: str
    unique_keys: bool = False
    complete: bool = True
    sizes: Mapping[datetime, int] = field(default_factory=dict)
    snapshot_size: int | None = None

    @classmethod
    def of_archive(
        cls, archive_df: DataFrame, origin: str = "stage", complete: bool = True
    ) -> Batches:
        """Create batches from an archive that may contain multiple loads."""
        sizes = dict(archive_df.groupBy(LOAD_DTTM).count().collect())
        return cls(
            archive_df, tuple(sorted(sizes)), origin, complete=complete, sizes=sizes
        )

    @classmethod
    def of_snapshot(
        cls,
        df: DataFrame,
        load_time: datetime,
        origin: str = "stage",
        size: int | None = None,
    ) -> Batches:
        """Create a single batch from a table with unique keys. `size` is its exact row count, if known."""
        return cls(
            with_load_time(df, load_time),
            (load_time,),
            origin,
            unique_keys=True,
            snapshot_size=size,
        )

    def row_count(self) -> int:
        """Return the row count, including duplicates. Runs a count only if `snapshot_size` is unknown."""
        return self.rows.count() if self.snapshot_size is None else self.snapshot_size

    def only(self, load_times: Iterable[datetime]) -> Batches:
        """Return the batches with the given load times."""
        selected_times = tuple(sorted(set(load_times) & set(self.load_times)))
        if selected_times == self.load_times:
            return self
        filtered_df = self.rows.filter(
            F.col(LOAD_DTTM).isin([*map(instant, selected_times)])
        )
        return replace(
            self, rows=filtered_df, load_times=selected_times, snapshot_size=None
        )

    def without(self, load_times: Iterable[datetime]) -> Batches:
        """Return all batches except those with the given load times."""
        return self.only(set(self.load_times) - set(load_times))

    def before(self, cutoff: datetime) -> Batches:
        """Return the batches loaded strictly before `cutoff`."""
        return self.only(
            load_time for load_time in self.load_times if load_time < cutoff
        )

    def on(self, load_date: date) -> Batches:
        """Return the batches loaded on `load_date`."""
        return self.only(
            load_time for load_time in self.load_times if load_time.date() == load_date
        )

    def including(self, other: Batches) -> Batches:
        """Union these batches with those in `other` whose load times are not already present."""
        other = other.without(self.load_times)
        if not other.load_times:
            return self
        load_times = tuple(sorted(self.load_times + other.load_times))
        combined_df = self.rows.unionByName(other.rows)
        return replace(
            self,
            rows=combined_df,
            load_times=load_times,
            unique_keys=False,
            snapshot_size=None,
        )

    def thinned(self, key: str) -> DataFrame:
        """Return the rows, deduplicated if they are too skewed for a window partitioned by `key`."""
        if set(self.load_times) <= set(self.sizes):
            cache_row_count(
                self.rows, sum(self.sizes[load_time] for load_time in self.load_times)
            )
        return self.rows if self.unique_keys else deduplicate_if_skewed(self.rows, key)

    def in_order(self, chunk_size: int = 1) -> Iterator[Batches]:
        """Yield the batches oldest first, up to `chunk_size` at a time."""
        for start in range(0, len(self.load_times), chunk_size):
            yield self.only(self.load_times[start : start + chunk_size])


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set the load time column to `load_time` on every row."""
    return df.withColumn(LOAD_DTTM, instant(load_time))


def filter_by_load_date(stage_df: DataFrame, load_date: date) -> DataFrame:
    """Return the rows loaded on `load_date`, across all batches."""
    return stage_df.filter(is_on_date(LOAD_DTTM, load_date))


def filter_loaded_as_of(stage_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows loaded at or before `as_of`."""
    return stage_df.filter(F.col(LOAD_DTTM) <= instant(as_of))


def get_latest_records(stage_df: DataFrame, key: str) -> DataFrame:
    """Return the record with the latest load time for each key."""
    return _deduplicate_by_key(stage_df, key, "max_by")


def get_latest_records_as_of(
    stage_df: DataFrame, key: str, as_of: datetime
) -> DataFrame:
    """Return each key's latest record loaded at or before `as_of`, without the load time column."""
    return get_latest_records(filter_loaded_as_of(stage_df, as_of), key).drop(LOAD_DTTM)


def get_earliest_records(stage_df: DataFrame, key: str) -> DataFrame:
    """Return the record with the earliest load time for each key."""
    return _deduplicate_by_key(stage_df, key, "min_by")


def _deduplicate_by_key(stage_df: DataFrame, key: str, agg_func: str) -> DataFrame:
    """Keep one row per key. Load time ties are exact duplicates, so per-column aggregates are safe and prunable."""
    agg_exprs = (
        F.expr(f"{agg_func}({name}, {LOAD_DTTM}) AS {name}")
        for name in stage_df.columns
        if name != key
    )
    return stage_df.groupBy(key).agg(*agg_exprs)
