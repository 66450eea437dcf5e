"""Fuzzy matching of strings within an edit distance of one, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lendhouse.operators.joins import lookup_join
from lendhouse.session import get_shuffle_partitions
from lendhouse.sources.scratch import materialize

# Larger groups are split into tiles of about this many members, and each pair of tiles is expanded independently.
MEMBERS_PER_TILE = 64

# Target row count per prefilter task. Larger blocks skip the prefilter, so no single task receives all their rows.
ROWS_PER_TASK = 50_000

_IS_SHARED = "tiles > 1 OR size(members) > 1"


def find_pairs_within_one_edit(
    rows: DataFrame, id_col: str, block: str, text_col: str
) -> DataFrame:
    """Return each unique pair of rows in the same `block` whose non-empty strings are within one code point edit.

    The output columns are `<id_col>_a`, `<id_col>_b` (the higher ID), the blocking key and `distance`.

    Matching strings become equal after deleting at most one character from each (symmetric delete). Each
    distinct string is hashed whole and with each character deleted, and only strings sharing a hash are
    compared, so cost scales with the number of similar strings rather than block size. Rows sharing no hash
    are dropped within their block before any hash is shuffled. A final check on the actual values rules out
    hash collisions. Pairs from a frequent string or hash are distributed across all tasks.
    """
    candidates = materialize(_find_candidates(rows, id_col, block, text_col)).filter(
        F.col(text_col) != ""
    )
    distinct_texts = candidates.select(block, text_col, "spelling").distinct()
    variants = _with_deletion_variants(distinct_texts, block, text_col).select(
        "spelling", "variant"
    )
    variant_tiles = materialize(_split_into_tiles(variants).filter(_IS_SHARED))
    candidate_pairs = (
        _expand_member_pairs(variant_tiles, _build_self_pairs(variant_tiles))
        .filter("a < b")
        .select("a", "b")
        .distinct()
    )

    record = F.struct(
        F.col(id_col).alias("id"),
        F.col(block).alias("block"),
        F.col(text_col).alias("text"),
    )
    record_tiles = materialize(_split_into_tiles(candidates.select(record, "spelling")))
    return (
        _expand_member_pairs(
            record_tiles, candidate_pairs.union(_build_self_pairs(record_tiles))
        )
        .filter("a.block = b.block AND (group_a < group_b OR a.id < b.id)")
        .select(
            F.least("a.id", "b.id").alias(f"{id_col}_a"),
            F.greatest("a.id", "b.id").alias(f"{id_col}_b"),
            F.col("a.block").alias(block),
            F.levenshtein("a.text", "b.text").alias("distance"),
        )
        .filter("distance <= 1")
    )


def _find_candidates(
    rows: DataFrame, id_col: str, block: str, text_col: str
) -> DataFrame:
    """Return the rows that may have a match, adding `spelling`, a hash of the blocking key and text."""
    rows = rows.select(id_col, block, text_col).filter(F.isnotnull(block))
    observation = Observation()
    block_sizes = rows.groupBy(block).agg(F.count("*").alias("block_rows"))
    block_sizes = block_sizes.observe(observation, F.sum("block_rows").alias("rows"))
    oversized_blocks = materialize(
        block_sizes.filter(F.col("block_rows") > ROWS_PER_TASK).select(block)
    )
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        (observation.get["rows"] or 0) // ROWS_PER_TASK,
    )
    text_hash = F.xxhash64(block, text_col).alias("spelling")
    partitioned_df = (
        lookup_join(rows, oversized_blocks, block, "left_anti")
        .repartition(num_partitions, block)
        .select("*", text_hash)
    )
    oversized_df = lookup_join(rows, oversized_blocks, block, "left_semi").select(
        "*", text_hash
    )
    return _filter_shared_variants(partitioned_df, id_col, block, text_col).unionByName(
        oversized_df
    )


def _filter_shared_variants(
    rows: DataFrame, id_col: str, block: str, text_col: str
) -> DataFrame:
    """Keep rows that share a variant with another row. Input partitioned by `block` is not shuffled."""
    # Keep the text only on the variant with no deletion, so the other variant rows stay small.
    original_text = F.when(F.col("position") > F.length(text_col), F.col(text_col))
    variants = _with_deletion_variants(rows, block, text_col).withColumn(
        text_col, original_text
    )
    return (
        variants.withColumn(
            "is_shared", F.count("*").over(Window.partitionBy("variant", block)) > 1
        )
        .filter(F.col("is_shared") | F.isnotnull(text_col))
        .withColumn(
            "has_shared",
            F.bool_or("is_shared").over(Window.partitionBy("spelling", block)),
        )
        .filter(F.col("has_shared") & F.isnotnull(text_col))
        .select(*rows.columns)
    )


def _with_deletion_variants(rows: DataFrame, block: str, text_col: str) -> DataFrame:
    """Explode each row by character `position`, adding `variant`, the hash with that character deleted."""
    # The position past the end deletes nothing, and a run of repeated characters needs only its first position.
    positions = F.explode(F.sequence(F.lit(1), F.length(text_col) + 1))
    is_run_start = F.expr(
        f"position = 1 OR substr({text_col}, position, 1) <> substr({text_col}, position - 1, 1)"
    )
    variant_hash = F.xxhash64(block, F.overlay(text_col, F.lit(""), "position", 1))
    return (
        rows.withColumn("position", positions)
        .filter(is_run_start)
        .withColumn("variant", variant_hash)
    )


def _split_into_tiles(memberships: DataFrame) -> DataFrame:
    """Hash (member, group) rows into tiles, returning `group`, `tile`, the tile count `tiles` and `members`."""
    memberships = memberships.toDF("member", "group")
    tile_counts = memberships.groupBy("group").agg(
        F.ceil(F.count("*") / MEMBERS_PER_TILE).alias("tiles")
    )
    joined = lookup_join(
        memberships, materialize(tile_counts.filter("tiles > 1")), "group"
    ).fillna(1, ["tiles"])
    tile = F.pmod(F.xxhash64("member"), "tiles").alias("tile")
    return joined.groupBy("group", tile, "tiles").agg(
        F.collect_list("member").alias("members")
    )


def _build_self_pairs(tiles: DataFrame) -> DataFrame:
    return tiles.filter(_IS_SHARED).select("group").distinct().select("group", "group")


def _expand_member_pairs(tiles: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Expand each pair of groups into the Cartesian product of their members, as columns `a` and `b`."""
    pairs = group_pairs.toDF("group_a", "group_b")
    num_partitions = get_shuffle_partitions(tiles.sparkSession)
    for side in "ab":
        group_col, tile_col, count_col, _ = side_cols = [
            f"{name}_{side}" for name in tiles.columns
        ]
        side_tiles = tiles.toDF(*side_cols)
        joined = pairs.join(
            side_tiles.filter(f"{count_col} > 1")
            .select(group_col, count_col)
            .distinct(),
            group_col,
            "left",
        )
        pairs = joined.withColumn(
            tile_col, F.expr(f"explode(sequence(0, coalesce({count_col}, 1) - 1))")
        )
        # An explicit partition count stops AQE from coalescing the small partitions before they are exploded.
        pairs = pairs.join(
            side_tiles.drop(count_col), [group_col, tile_col]
        ).repartition(num_partitions, "group_a", "group_b", "tile_a", tile_col)
    return pairs.withColumn("a", F.explode("members_a")).withColumn(
        "b", F.explode("members_b")
    )
