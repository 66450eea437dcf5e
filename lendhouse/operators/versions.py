"""Version histories for slowly changing dimensions (SCD Type 2).

A version is valid over [VALID_FROM, VALID_TO), and an open version ends at OPEN_END. Windows are partitioned
by key, so each partition has one row per load plus any duplicates left by `deduplicate_if_skewed`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.conditions import (
    any_of,
    is_distinct_from,
    first_matching_label,
)
from lendhouse.functions.dates import instant, timestamp_text
from lendhouse.model.spec import LOAD_DTTM, VALID_FROM, VALID_TO
from lendhouse.operators.skew import deduplicate_if_skewed

OPEN_END = datetime(9999, 12, 31, 23, 59, 59)

# Columns added by `detect_changes`.
IS_CHANGE = "_is_change"
PREVIOUS = "_previous"

MERGED_VERSION_COUNT = "folded_versions"


def is_open() -> Column:
    """Return a predicate for versions that have not been closed."""
    return F.col(VALID_TO) == instant(OPEN_END)


def is_effective_at(as_of: Column) -> Column:
    """Return a predicate for versions in effect at `as_of`."""
    return (F.col(VALID_FROM) <= as_of) & ((F.col(VALID_TO) > as_of) | is_open())


def with_end_as_text(history_df: DataFrame) -> DataFrame:
    """Format VALID_TO as a string, since the year 9999 overflows pandas and many reporting tools."""
    return history_df.withColumn(VALID_TO, timestamp_text(VALID_TO))


def detect_changes(
    df: DataFrame, key: str, attributes: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Detect changes between consecutive records of each key, ordered by VALID_FROM and `then_by`.

    Adds IS_CHANGE (the record is the key's first or differs from the previous one), PREVIOUS (a struct of
    the previous record's order columns) and VALID_TO (the start of the next change, or OPEN_END). Sorting
    newest first computes all three with one shuffle and one sort.
    """
    order_by = [VALID_FROM, *then_by]
    newest_first = Window.partitionBy(key).orderBy(*map(F.desc, order_by))

    def get_previous(name: str) -> Column:
        return F.lead(name).over(newest_first)

    is_change = get_previous(VALID_FROM).isNull() | any_of(
        is_distinct_from(F.col(name), get_previous(name)) for name in attributes
    )
    flagged_df = df.withColumns(
        {
            IS_CHANGE: is_change,
            PREVIOUS: F.struct(*(get_previous(n).alias(n) for n in order_by)),
        }
    )
    newer_rows_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.min(F.when(F.col(IS_CHANGE), F.col(VALID_FROM))).over(
        newer_rows_window
    )
    return flagged_df.withColumn(VALID_TO, F.coalesce(next_change, instant(OPEN_END)))


def build_version_history(
    stage_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build a history with one version per change in `attributes`. The staged rows may contain duplicates."""
    snapshots_df = deduplicate_if_skewed(
        stage_df.select(key, *attributes, F.col(LOAD_DTTM).alias(VALID_FROM)), key
    )
    return (
        detect_changes(snapshots_df, key, attributes)
        .where(IS_CHANGE)
        .select(key, *attributes, VALID_FROM, VALID_TO)
    )


def merge_unchanged_versions(
    history_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive unchanged versions into one, recording their count in MERGED_VERSION_COUNT."""
    newest_first = Window.partitionBy(key).orderBy(F.desc(VALID_FROM))
    merged_count = F.col("_age") - F.lag("_age", default=0).over(newest_first)
    return (
        detect_changes(history_df, key, attributes)
        .withColumn("_age", F.row_number().over(newest_first))
        .where(IS_CHANGE)
        .select(
            *history_df.columns, merged_count.cast("long").alias(MERGED_VERSION_COUNT)
        )
    )


def compare_histories(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return versions that differ, labeled 'added', 'removed' or 'end_moved', with both end times as strings."""

    def select_intervals(history_df: DataFrame, end_alias: str) -> DataFrame:
        return history_df.select(key, VALID_FROM, F.col(VALID_TO).alias(end_alias))

    old_end = F.col("old_valid_to")
    new_end = F.col("new_valid_to")
    change_type = first_matching_label(
        {
            "added": old_end.isNull(),
            "removed": new_end.isNull(),
            "end_moved": old_end != new_end,
        }
    )
    return (
        select_intervals(old_df, "old_valid_to")
        .join(select_intervals(new_df, "new_valid_to"), [key, VALID_FROM], "full")
        .where(is_distinct_from(old_end, new_end))
        .select(
            key,
            VALID_FROM,
            change_type.alias("repair"),
            timestamp_text(old_end).alias("old_valid_to"),
            timestamp_text(new_end).alias("new_valid_to"),
        )
    )
