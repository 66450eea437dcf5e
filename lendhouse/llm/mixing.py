"""Interleave sources so that every prefix of the mix matches the target weights, using only DataFrame functions.

Based on Baruah et al., "Proportionate Progress" (1996). Each source is split into blocks, and each slot in the
mix holds one block. Block j (0-based) of a source with weight w is released at slot floor(j / w) and due before
slot ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline, so after t slots
every source's block count differs from w * t by less than one.

With integer weights the schedule is periodic, and the period is their sum. One period is computed up front, and
each document's slot is then derived from its rank within its source, regardless of corpus size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendhouse.functions import numeric_array_literal
from lendhouse.llm.frames import temp_column_name
from lendhouse.operators.slices import MAX_SLICES, SLICES_PER_TASK
from lendhouse.session import get_shuffle_partitions

# Together with MAX_SLICES, these cap the size of every table this module collects or broadcasts.
MAX_SOURCES = 1_000
MAX_PERIOD = 10_000


class PooledSource(Enum):
    """Sentinel weight key that cannot collide with a real `source` value."""

    OTHERS = "all sources that are not named, together"


Source = str | None | PooledSource
Weights = Mapping[Source, int]


class _Tempering(NamedTuple):
    mean: float = 1.0
    exponent: float = 1.0

    def target(self, size: Column) -> Column:
        """Return the target document count for a source of this size. The defaults keep every document."""
        # Round before flooring so that floating-point error cannot drop a document.
        return F.least(
            size,
            F.floor(F.round(self.mean * F.pow(size / self.mean, self.exponent), 4)),
        )


class TemperedWeights(dict[Source, int]):
    """Source weights plus their tempering parameters, which are used to split the pool's weight among its sources."""

    def __init__(self, weights: Weights, tempering: _Tempering) -> None:
        super().__init__(weights)
        self.tempering = tempering


# For each slot in a period, select the source (an index into `quotas`) whose released block has the earliest deadline.
_EARLIEST_DEADLINE_FIRST = """
aggregate(
    sequence(0, period - 1),
    named_struct('served', array_repeat(0, size(quotas)), 'picks', ''),
    (state, slot) -> transform(
        array(array_min(transform(quotas, (quota, source) -> if(
            state.served[source] * period DIV quota <= slot,
            named_struct('deadline', ((state.served[source] + 1) * period + quota - 1) DIV quota, 'source', source),
            NULL
        ))).source),
        pick -> named_struct(
            'served', transform(state.served, (served, source) -> served + int(source = pick)),
            'picks', concat(state.picks, ' ', pick)
        )
    )[0],
    state -> CAST(split(ltrim(state.picks), ' ') AS array<int>)
)"""


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.5) -> TemperedWeights:
    """Compute mixing weights that downsample large sources. A null `source` counts as its own source.

    Sources up to the mean source size are weighted by document count. Above the mean, the weight grows
    as size ** `exponent`. Sources with at most 1 / MAX_SOURCES of the total weight are then pooled and
    their weights summed. If the pool itself does not exceed that threshold, the next smallest source is
    added to it. Weights are scaled to sum to at most MAX_PERIOD and rounded down, though never to zero,
    so that no source is exhausted early.
    """
    counts_df = docs.groupBy(F.col("source").cast("string")).count()
    tempering = _Tempering(counts_df.agg(F.avg("count")).first()[0] or 1.0, exponent)
    targets_df = counts_df.select(
        "source", tempering.target(F.col("count")).alias("target")
    )
    total = targets_df.agg(F.sum("target")).first()[0] or 0
    targets = dict(targets_df.filter(F.col("target") * MAX_SOURCES > total).collect())
    if pool_target := total - sum(targets.values()):
        if pool_target * MAX_SOURCES <= total:
            pool_target += targets.pop(
                min(targets, key=lambda source: (targets[source], repr(source)))
            )
        targets[PooledSource.OTHERS] = pool_target
    n_periods = math.ceil(total / MAX_PERIOD)
    return TemperedWeights(
        {source: n_docs // n_periods for source, n_docs in targets.items()}, tempering
    )


def schedule_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    epochs: int = 1,
    seed: int = 0,
    shuffle_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each document one position per `epoch` in a mix that interleaves sources according to `weights`.

    Each source's documents are shuffled by a hash of `seed` and the `shuffle_by` columns, then split into
    blocks of `block_rows`. Adds `target_weight`, the `block` with its `release`, `deadline` and `slot`,
    the document's 0-based `position`, and `in_mix`. The mix ends at the first block that a source cannot
    fill, because the weights no longer hold; `in_mix` is false for later documents. Deadline ties are
    broken by source name.

    Sources missing from `weights` share the weight and blocks of PooledSource.OTHERS, in proportion to their
    tempered sizes if the weights come from `compute_tempered_weights` and to their raw sizes otherwise.
    Each stays within one document of its proportional share.

    A null source is treated like any other. Sources without a positive weight get null positions, and a
    weighted source with no documents ends the mix at its first slot. Document text is not used. Rows with
    equal `shuffle_by` values, such as duplicates, get consecutive ranks.
    """
    scheduled_df = _assign_positions(
        docs, weights, block_rows, epochs, seed, shuffle_by
    )
    temp_col = temp_column_name()
    schedule_cols = (
        "epoch",
        "target_weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )
    flattened_df = scheduled_df.select(
        "document.*", F.struct(*schedule_cols).alias(temp_col)
    )
    return flattened_df.withColumns(
        {name: F.col(temp_col)[name] for name in schedule_cols}
    ).drop(temp_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 1,
    epochs: int = 1,
    seed: int = 0,
    shuffle_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the documents that `schedule_sources` includes in the mix, unmodified and ordered by position."""
    scheduled_df = _assign_positions(
        docs, weights, block_rows, epochs, seed, shuffle_by
    )
    return scheduled_df.filter("in_mix").orderBy("position").select("document.*")


def _assign_positions(
    docs: DataFrame,
    weights: Weights,
    block_rows: int,
    epochs: int,
    seed: int,
    shuffle_by: Sequence[str],
) -> DataFrame:
    """Compute the `schedule_sources` columns, with the input columns nested in a `document` struct."""
    if block_rows < 1 or epochs < 1:
        raise ValueError("block_rows and epochs must be at least 1")
    sources, quotas = _reduce_weights(weights)
    period = sum(quotas)
    source_index = _source_index(
        dict.fromkeys(weights, -1) | {source: i for i, source in enumerate(sources)}
    )
    shuffle_key = F.xxhash64(F.lit(seed), *shuffle_by)
    keyed_df = docs.select(
        F.struct("*").alias("document"),
        source_index.alias("source"),
        shuffle_key.alias("draw"),
    )
    source_sizes = dict(
        keyed_df.filter("source >= 0").groupBy("source").count().collect()
    )
    quota = F.get(numeric_array_literal(quotas, "bigint"), "source")
    schedule_df = _build_period_schedule(docs.sparkSession, quotas)
    pool_index = (
        sources.index(PooledSource.OTHERS) if PooledSource.OTHERS in sources else None
    )
    keyed_df = keyed_df.withColumns(
        {"share": F.lit(1.0), "epochs": F.sequence(F.lit(0), F.lit(epochs - 1))}
    )
    usable_sizes = [source_sizes.get(i, 0) for i in range(len(quotas))]
    if pool_index in source_sizes:
        tempering = (
            weights.tempering if isinstance(weights, TemperedWeights) else _Tempering()
        )
        pooled_df, usable_sizes[pool_index] = _schedule_pooled_sources(
            keyed_df.filter(F.col("source") == pool_index), tempering, epochs
        )
        keyed_df = keyed_df.filter(F.col("source") != pool_index).unionByName(pooled_df)
    size = F.get(numeric_array_literal(usable_sizes, "bigint"), "source")

    first_incomplete_block = F.floor(size * epochs / block_rows)
    incomplete_df = schedule_df.filter(F.col("turn") == first_incomplete_block % quota)
    end_slot = incomplete_df.agg(
        F.min(F.floor(first_incomplete_block / quota) * period + F.col("phase"))
    ).first()[0]

    blocks_df = (
        _rank_within_source(keyed_df, source_sizes, len(quotas))
        .withColumns({"size": size, "quota": quota})
        .withColumn("epoch", F.explode("epochs"))
        .withColumn("rank", F.expr("rank + (epoch - epochs[0]) * size"))
        .withColumn("block", F.expr(f"rank DIV {block_rows}"))
        .withColumn("turn", F.expr("block % quota"))
    )
    slot = F.expr(f"block DIV quota * {period} + phase")
    return blocks_df.join(
        F.broadcast(schedule_df), ["source", "turn"], "left"
    ).withColumns(
        {
            "target_weight": F.coalesce(
                F.col("quota") / period * F.col("share"), F.lit(0.0)
            ),
            "release": F.expr(f"block * {period} DIV quota"),
            "deadline": F.expr(f"((block + 1) * {period} + quota - 1) DIV quota"),
            "slot": slot,
            "position": slot * block_rows + F.col("rank") % block_rows,
            "in_mix": F.coalesce(slot < end_slot, F.lit(False)),
        }
    )


def _build_period_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return one row per `phase` of the period, with its `source` and that source's 0-based occurrence index, `turn`."""
    params_df = spark.range(1).select(
        numeric_array_literal(quotas, "int").alias("quotas"),
        F.lit(sum(quotas)).alias("period"),
    )
    schedule_df = params_df.select(
        F.posexplode(F.expr(_EARLIEST_DEADLINE_FIRST)).alias("phase", "source")
    )
    return schedule_df.withColumn(
        "turn", F.row_number().over(Window.partitionBy("source").orderBy("phase")) - 1
    )


def _schedule_pooled_sources(
    pooled_df: DataFrame, tempering: _Tempering, epochs: int
) -> tuple[DataFrame, int]:
    """Return the pooled rows, repeated per epoch, and the total target count, at which the smallest sources run out.

    Each row gets its source's `share` of the pool and a new shuffle key (`draw`) that spaces the source's
    target documents evenly. Documents beyond the target sort last. Keys stay uniformly distributed and large
    sources are ranked in slices, so neither this step nor the next sends a large source to a single task.
    """
    n_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(pooled_df.sparkSession), MAX_SLICES
    )
    # Null-safe join key: the prefix keeps the null source distinct from every named source.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col("document.source").cast("string")), F.lit("")
    )
    sliced_df = pooled_df.withColumns(
        {"member": source_key, "part": F.pmod("draw", n_slices)}
    )
    source_window = Window.partitionBy("member")
    slice_offset = F.sum("count").over(source_window.orderBy("part")) - F.col("count")
    jitter = (
        F.pmod(F.xxhash64("member", F.min("lowest").over(source_window)), 2**20) / 2**20
    )
    stats_df = sliced_df.groupBy("member", "part").agg(
        F.count("*").alias("count"), F.min("draw").alias("lowest")
    )
    stats_df = stats_df.withColumns(
        {
            "before": slice_offset,
            "size": F.sum("count").over(source_window),
            "stagger": jitter,
        }
    )
    size, target = F.col("size"), F.col("target")
    stats_df = stats_df.withColumn("target", tempering.target(size))
    total_rows, total_target = (
        stats_df.filter("before = 0").agg(F.sum(size), F.sum(target)).first()
    )

    rank_in_slice = (
        F.row_number().over(Window.partitionBy("member", "part").orderBy("draw")) - 1
    )
    ranked_df = sliced_df.join(stats_df, ["member", "part"]).withColumn(
        "rank", F.col("before") + rank_in_slice
    )
    position = F.expr("epoch * size + rank + stagger") / epochs
    target_fraction = total_target / total_rows
    surplus_quantile = target_fraction + (1 - target_fraction) * (position - target) / (
        size - target
    )
    quantile = F.when(position < target, target_fraction * position / target).otherwise(
        surplus_quantile
    )
    shuffle_key = F.least(F.floor(quantile * 2**52) - 2**51, F.lit(2**51 - 1)) * 2**12
    updated_cols = {
        "draw": shuffle_key,
        "share": target / total_target,
        "epochs": F.array("epoch"),
    }
    return (
        ranked_df.withColumn("epoch", F.explode("epochs"))
        .withColumns(updated_cols)
        .select(pooled_df.columns),
        total_target,
    )


def _rank_within_source(
    df: DataFrame, source_sizes: Mapping[int, int], n_sources: int
) -> DataFrame:
    """Add a 0-based `rank` within each source, ordered by `draw`. The rank is null for unweighted sources.

    `draw` is uniformly distributed, so equal-width ranges split a source into evenly sized slices. The slice count
    is proportional to the source's row count. A row's rank is its rank in the slice plus the slice's row offset.
    """
    total_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    total_rows = max(sum(source_sizes.values()), 1)
    slices_per_source = [
        math.ceil(total_slices * source_sizes.get(i, 0) / total_rows)
        for i in range(n_sources)
    ]
    # Slice ids are consecutive across sources. Rows from unweighted sources use the ids after the last weighted slice.
    first_slice = F.get(
        numeric_array_literal(accumulate(slices_per_source, initial=0), "int"), "source"
    )
    n_source_slices = F.coalesce(
        F.get(numeric_array_literal(slices_per_source, "bigint"), "source"),
        F.lit(total_slices),
    )
    local_slice = F.shiftright(
        (F.shiftright("draw", 32) + 2**31) * n_source_slices, 32
    ).cast("int")
    sliced_df = df.withColumn(
        "slice", F.coalesce(first_slice, F.lit(sum(slices_per_source))) + local_slice
    )
    slice_sizes = dict(
        sliced_df.filter("source >= 0").groupBy("slice").count().collect()
    )
    offsets = numeric_array_literal(
        accumulate(
            (slice_sizes.get(i, 0) for i in range(sum(slices_per_source))), initial=0
        ),
        "bigint",
    )
    rank_in_slice = F.row_number().over(Window.partitionBy("slice").orderBy("draw")) - 1
    return sliced_df.withColumn(
        "rank", F.get(offsets, "slice") - F.get(offsets, first_slice) + rank_in_slice
    )


def _reduce_weights(weights: Weights) -> tuple[list[Source], list[int]]:
    """Return the positive-weight sources, sorted by name with unnamed ones first, and their block quotas per period."""
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError("Weights are whole numbers of parts, such as 70, 25 and 5")
    sources = sorted(
        filter(weights.get, weights),
        key=lambda name: (isinstance(name, str), str(name)),
    )
    divisor = math.gcd(*weights.values())
    quotas = [weights[source] // divisor for source in sources]
    if len(sources) > MAX_SOURCES or sum(quotas) > MAX_PERIOD:
        raise ValueError(
            f"At most {MAX_SOURCES} weights may add up to at most {MAX_PERIOD} in lowest terms"
        )
    # With no positive weights, fall back to a single slot for a placeholder source that matches no rows.
    return sources, quotas or [1]


def _source_index(indices: Mapping[Source, int]) -> Column:
    """Return a column with the index of each row's source, or -1 if it has none."""
    named_indices = {name: i for name, i in indices.items() if isinstance(name, str)}
    default_index = indices.get(PooledSource.OTHERS, -1)
    lookup = F.from_json(F.lit(json.dumps(named_indices)), "map<string, int>")
    source = F.col("source").cast("string")
    return F.when(source.isNull(), indices.get(None, default_index)).otherwise(
        F.coalesce(lookup[source], F.lit(default_index))
    )
