"""Range partitioning of ordered groups into similarly sized slices, so large groups span multiple tasks."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from lendhouse.functions import as_column, numeric_array_literal
from lendhouse.functions.dates import epoch_micros
from lendhouse.operators.skew import has_few_rows
from lendhouse.session import get_shuffle_partitions

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
SLICES_PER_TASK = 8
ROWS_PER_SLICE = 200_000
MAX_SLICES = 32_768
SAMPLE_ROWS_PER_SLICE = 16

SLICE = "_slice"
CARRIED = "_carried"

_PIECE = "_piece"
_GROUP = "_group"
_MARK = "_mark"
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class RangeSlices:
    """Split large groups into at most about MAX_SLICES ranges, sorted by group hash and then by `order_by`.

    Boundaries are sampled once and embedded in the plan as literals. A row's slice therefore depends only
    on its own values and is stable across task retries and jobs, unlike with `repartitionByRange`.
    The first order column must be numeric or a timestamp. A piece is one (group, slice) combination.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._partition_by = partition_by
        self._leads_with_time = isinstance(
            rows.schema[order_by[0]].dataType, TimestampNTZType
        )
        # Keep 53 bits so that the hash is exactly representable as a double.
        self._group = (
            F.shiftright(F.xxhash64(*partition_by), 11) if partition_by else F.lit(0)
        )
        self._groups, self._leads = [], []
        is_small = has_few_rows(rows)
        # In a small table, each group fits in one task without splitting.
        if not (partition_by and is_small):
            bounds_df = self._sampled_cuts(
                rows,
                order_by,
                tasks=1 if is_small else get_shuffle_partitions(rows.sparkSession),
            )
            serialized_df = bounds_df.select(
                F.to_json("cuts", _TIMESTAMP_FORMAT_OPTIONS), "cuts.group", "cuts.lead"
            )
            bounds_json, self._groups, self._leads = serialized_df.first()
            self._cuts = F.from_json(
                F.lit(bounds_json), bounds_df.schema["cuts"].dataType
            )
        self.count = len(self._groups) + 1
        # Only groups containing a boundary span multiple slices. Together they have at most 2 * count pieces.
        self.in_cut_group = (
            self._group.isin(sorted(set(self._groups)))
            if self._groups
            else F.lit(False)
        )

    def locate(
        self,
        rows: DataFrame,
        order_values: Sequence[Column | str],
        output_column: str = SLICE,
    ) -> DataFrame:
        """Add `output_column` with the slice index for each row's group and `order_values`.

        The group and first order value are encoded as a single numeric key for fast lookup against the
        boundaries. The other order values are only needed when several boundaries share that key.
        """
        if not self._groups:
            return rows.withColumn(output_column, F.lit(0))
        low, high = min(self._leads), max(self._leads)
        width = 2 * (high - low) or 1.0
        group_ids = {
            group: group_id
            for group_id, group in enumerate(sorted(set(self._groups)), 1)
        }
        bound_counts = Counter(
            group_ids[group] + (value - low) / width
            for group, value in zip(self._groups, self._leads)
        )

        # A group's boundaries lie 0 to 0.5 above its ID. Clamp offsets so that adjacent groups cannot overlap.
        offset = F.least(
            F.greatest((self._lead(order_values) - low) / width, F.lit(-0.1)),
            F.lit(0.6),
        )
        indexed_df = _with_rank(
            rows, F.when(self.in_cut_group, self._group), group_ids, _GROUP
        )
        ranked_df = _with_rank(
            indexed_df.withColumn(_MARK, F.col(_GROUP) + offset),
            F.col(_MARK),
            bound_counts,
            output_column,
        )
        slice_index = numeric_array_literal(
            accumulate(bound_counts.values(), initial=0), "int"
        )[F.zeroifnull(output_column)]
        if tied_keys := [key for key, count in bound_counts.items() if count > 1]:
            slice_index = F.when(
                F.col(_MARK).isin(tied_keys), self._cuts_before(order_values)
            ).otherwise(slice_index)
        return ranked_df.select(*rows.columns, slice_index.alias(output_column))

    def attach(
        self, rows: DataFrame, pieces_df: DataFrame, carry_columns: Sequence[Column]
    ) -> DataFrame:
        """Join each piece's `carry_columns` to its rows as the CARRIED struct.

        `pieces_df` must have one row per piece of each split group.
        """
        piece_key = F.struct(*self._partition_by, SLICE)
        carry_df = pieces_df.select(
            piece_key.alias(_PIECE), F.struct(*carry_columns).alias(CARRIED)
        )
        return rows.join(
            F.broadcast(carry_df),
            F.when(self.in_cut_group, piece_key) == F.col(_PIECE),
            "left",
        )

    def _sampled_cuts(
        self, rows: DataFrame, order_by: Sequence[str], tasks: int
    ) -> DataFrame:
        """Return one row with the ascending boundary array `cuts`. MAX_SLICES limits the sample size."""
        row_count = rows.count()
        target_slices = min(
            max(SLICES_PER_TASK * tasks, row_count // ROWS_PER_SLICE), MAX_SLICES
        )
        fraction = min(1.0, target_slices * SAMPLE_ROWS_PER_SLICE / max(row_count, 1))
        sample_df = (
            rows.select(*self._partition_by, *order_by)
            .sample(fraction, seed=0)
            .dropna(subset=order_by[0])
        )
        sort_keys = F.sort_array(F.collect_list(self._position(order_by)))
        candidates_df = sample_df.agg(
            F.filter(
                sort_keys, lambda _, i: (i + 1) % SAMPLE_ROWS_PER_SLICE == 0
            ).alias("cuts")
        )

        def is_in_large_group(bound: Column, i: Column) -> Column:
            return bound["group"].isin(
                F.get("cuts", i - 1)["group"], F.get("cuts", i + 1)["group"]
            )

        return candidates_df.select(F.filter("cuts", is_in_large_group).alias("cuts"))

    def _cuts_before(self, order_values: Sequence[Column | str]) -> Column:
        """Count the boundaries before a row using a binary search on the full sort key."""
        sort_key = self._position(order_values)

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.try_element_at(self._cuts, index + step) < sort_key, index + step
            ).otherwise(index)

        steps = [2**power for power in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)

    def _position(self, order_values: Sequence[Column | str]) -> Column:
        order_fields = (
            as_column(value).alias(f"order{n}") for n, value in enumerate(order_values)
        )
        return F.struct(
            self._group.alias("group"),
            self._lead(order_values).alias("lead"),
            *order_fields,
        )

    def _lead(self, order_values: Sequence[Column | str]) -> Column:
        first_value = order_values[0]
        return (
            epoch_micros(first_value)
            if self._leads_with_time
            else as_column(first_value)
        ).cast("double")


def _with_rank(
    rows: DataFrame, value: Column, bounds: Iterable[float], output_column: str
) -> DataFrame:
    """Add `output_column` with the number of ascending `bounds` at or below `value`, or null if `value` is null."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="_ranked", outputCol="_rank"
    )
    ranked_df = bucketizer.transform(rows.withColumn("_ranked", value))
    return ranked_df.select(
        *rows.columns, F.col("_rank").cast("int").alias(output_column)
    )
