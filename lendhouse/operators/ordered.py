"""Exact window calculations over ordered groups that are too large for one task.

A standard window sends a whole group to one task: the whole table when numbering rows, or a third of it
when one client is a shared point-of-sale account. These operators range-partition the rows into slices, run
the window within each slice, and combine the result with aggregates from the group's other slices.

Each operator reads its input several times: pass a table scan or a materialized result. Ordering columns
are sorted ascending, should not be null and should together uniquely identify a row within its group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions import numeric_array_literal
from lendhouse.operators.slices import CARRIED, SLICE, RangeSlices

_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningTotals:
    """Rows with their running totals, and the grand total of each sum."""

    rows: DataFrame
    totals: dict[str, int | Decimal]


def compute_running_totals(
    df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
) -> RunningTotals:
    """Compute a table-wide running total, including the current row, for each expression in `sums`."""
    slices = RangeSlices(df, [], order_by)
    sliced_df = slices.locate(df, order_by)
    slice_totals = sliced_df.groupBy(SLICE).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    totals_by_slice = {row[SLICE]: row.asDict() for row in slice_totals.collect()}
    running_window = (
        Window.partitionBy(SLICE).orderBy(*order_by).rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_sums, totals = {}, {}
    for name, value in sums.items():
        with localcontext(prec=38):
            offsets = list(
                accumulate(
                    (
                        totals_by_slice.get(n, {}).get(name) or 0
                        for n in range(slices.count)
                    ),
                    initial=0,
                )
            )
        data_type = slice_totals.schema[name].dataType.simpleString()
        offset = numeric_array_literal(offsets, data_type)[F.col(SLICE)]
        running_sums[name] = (
            offset + F.coalesce(F.sum(value).over(running_window), F.lit(0))
        ).cast(data_type)
        totals[name] = offsets[-1]
    return RunningTotals(sliced_df.withColumns(running_sums).drop(SLICE), totals)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Set `output_col` to consecutive row numbers in the given order, starting at `after` + 1."""
    numbered_df = compute_running_totals(df, order_by, {"_position": F.lit(1)}).rows
    return numbered_df.withColumn(output_col, F.col("_position") + after).drop(
        "_position"
    )


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key, or 0 for an empty table. Appended rows are numbered after it."""
    return df.agg(F.max(key)).first()[0] or 0


def with_running_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each expression in `sums`."""
    slices = RangeSlices(df, partition_by, order_by)
    sliced_df = slices.locate(df, order_by)
    slice_totals = (
        sliced_df.filter(slices.in_cut_group)
        .groupBy(*partition_by, SLICE)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    )
    preceding_slices = (
        Window.partitionBy(*partition_by).orderBy(SLICE).rowsBetween(*_PRECEDING_FRAME)
    )
    running_window = (
        Window.partitionBy(*partition_by, SLICE)
        .orderBy(*order_by)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    partial_df = sliced_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )
    offsets = [F.sum(name).over(preceding_slices).alias(name) for name in sums]
    return slices.attach(partial_df, slice_totals, offsets).select(
        *df.columns, *(_add_carried_offset(name) for name in sums)
    )


def with_next_non_null(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the next non-null value of each expression in `values`, taken from later rows in the same group."""
    slices = RangeSlices(df, partition_by, order_by)
    sliced_df = slices.locate(df, order_by)
    sort_key = F.struct(*order_by)
    slice_first_values = (
        sliced_df.filter(slices.in_cut_group)
        .groupBy(*partition_by, SLICE)
        .agg(
            *(
                F.min_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            )
        )
    )
    # A preceding frame in descending order takes one pass; a following frame would be rescanned for every row.
    following_slices = (
        Window.partitionBy(*partition_by)
        .orderBy(F.desc(SLICE))
        .rowsBetween(*_PRECEDING_FRAME)
    )
    following_rows = (
        Window.partitionBy(*partition_by, SLICE)
        .orderBy(*map(F.desc, order_by))
        .rowsBetween(*_PRECEDING_FRAME)
    )
    partial_df = sliced_df.withColumns(
        {
            name: F.last(value, True).over(following_rows)
            for name, value in values.items()
        }
    )
    fallback_values = [
        F.last(name, True).over(following_slices).alias(name) for name in values
    ]
    next_values = (F.coalesce(name, f"{CARRIED}.{name}").alias(name) for name in values)
    return slices.attach(partial_df, slice_first_values, fallback_values).select(
        *df.columns, *next_values
    )


def with_trailing_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    time_col: str,
    id_col: str,
    sums: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """For each named (column, span) in `sums`, add the column's per-group rolling sum over [time - span, time).

    `time_col` and `id_col` are bigint columns. A sliding frame would be recomputed for every row, so the
    result is the difference of two cumulative sums: rows before `time` minus rows before `time - span`.
    A row enters the sum lagged by `lag` just after `time + lag`. If that falls in a later slice than the
    row's own, the row is replicated to that slice, so only groups spanning multiple slices are replicated.
    """
    sum_specs = {
        f"_{column}_{lag}": (column, lag)
        for column, span in sums.values()
        for lag in (0, span)
    }
    entry_slice_cols = {lag: f"_enters_{lag}" for _, lag in sum_specs.values()}
    # Double the timestamps so rows fall on even ticks and enter the sums on odd ticks. Slices are balanced
    # over both; otherwise all replicas of a burst of rows could land in a single slice.
    shifts = {"_home": 0} | {
        name: 2 * lag + 1 for lag, name in entry_slice_cols.items()
    }
    shifted_df = df.withColumn(
        "_shift", F.explode(numeric_array_literal(shifts.values(), "bigint"))
    )
    slices = RangeSlices(
        shifted_df.withColumn("_tick", 2 * F.col(time_col) + F.col("_shift")),
        partition_by,
        ["_tick", id_col],
    )
    sliced_df = df
    for name, shift in shifts.items():
        sliced_df = slices.locate(
            sliced_df, [2 * F.col(time_col) + shift, id_col], name
        )
    replicated_df = sliced_df.withColumn(
        SLICE, F.explode(F.array_distinct(F.array(*shifts)))
    )

    sum_exprs = {
        name: F.sum(F.when(F.col(entry_slice_cols[lag]) == F.col(SLICE), F.col(column)))
        for name, (column, lag) in sum_specs.items()
    }
    slice_totals = (
        replicated_df.filter(slices.in_cut_group)
        .groupBy(*partition_by, SLICE)
        .agg(*(total.alias(name) for name, total in sum_exprs.items()))
    )
    preceding_slices = (
        Window.partitionBy(*partition_by).orderBy(SLICE).rowsBetween(*_PRECEDING_FRAME)
    )
    time_window = Window.partitionBy(*partition_by, SLICE).orderBy(time_col)
    running_sums = {
        name: sum_exprs[name].over(
            time_window.rangeBetween(Window.unboundedPreceding, -lag - 1)
        )
        for name, (_, lag) in sum_specs.items()
    }
    # Repartition first so the window input columns, one per sum, are not included in the shuffle.
    partial_df = (
        replicated_df.repartition(*partition_by, SLICE)
        .withColumns(running_sums)
        .filter(F.col("_home") == F.col(SLICE))
    )
    offsets = [F.sum(name).over(preceding_slices).alias(name) for name in sum_specs]
    trailing_sums = (
        (
            _add_carried_offset(f"_{column}_0")
            - _add_carried_offset(f"_{column}_{span}")
        ).alias(name)
        for name, (column, span) in sums.items()
    )
    return slices.attach(partial_df, slice_totals, offsets).select(
        *df.columns, *trailing_sums
    )


def _add_carried_offset(name: str) -> Column:
    return F.expr(f"coalesce({name}, 0) + coalesce({CARRIED}.{name}, 0)").alias(name)
