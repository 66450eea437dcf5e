"""Exact Jaccard self-join on word shingles, using PartEnum signatures for candidate generation.

1. Deduplicate: documents with the same shingle set are grouped under one representative.
2. Filter: drop sets that share too few signatures with the rest of the corpus to have a match, then
   apply the same filter to the shingles of the remaining sets. Few sets in a corpus pass both.
3. Prefix filter: each set keeps its rarest signatures, just enough that similar sets still share one.
   Overlapping signature buckets are merged into neighbourhoods, so each set is shuffled about once.
4. Verify: tasks compare the sets in a neighbourhood exactly, in fixed-size tiles. Pairs below the
   threshold are never materialized as rows.

Shingles are compared by their 64-bit hashes. Otherwise the join is exact and applies no caps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.frames import (
    salted_join_by_counts,
    row_key,
    settle,
    temp_column_name,
    with_struct_fields,
)
from lendhouse.llm.partenum import SimilarityConfig, compute_shingle_sets
from lendhouse.llm.shared_hashes import count_shared_hashes
from lendhouse.llm.workers import apply_chunked_udf, concatenate_texts, iter_text_chunks
from lendhouse.operators.graph import find_components_from_edges
from lendhouse.operators.joins import lookup_join

# A tile has two blocks of at most 512 sets or this many shingles; comparing them takes under 50 MB.
SHINGLES_PER_BLOCK = 1 << 18
_MIN_WEIGHT = 512

_SHINGLE_STATS_SCHEMA = "struct<n_shingles: bigint, digest: binary, n_signatures: bigint, least_shared: bigint>"
_SIGNATURES_SCHEMA = "node bigint, band int, needed int, signatures array<bigint>"
_EDGES_SCHEMA = "high bigint, low bigint, n_shared bigint, n_union bigint"


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `copy_of` for each row, ignoring other columns.

    `component_id` is the lowest id in the row's connected component, and `copy_of` is the lowest id with
    the same shingle set. A text that is null or has no words has no shingles and matches nothing. Every
    row is treated as a document regardless of its id, and a component whose ids are all null has a null
    `component_id`. `block_size` only affects memory use.
    """
    grouped = _SimilarityJoin(docs, similarity, block_size).documents()
    id_columns = (
        F.col("leader.doc_id").alias("component_id"),
        F.col("example.doc_id").alias("copy_of"),
    )
    return grouped.select("row.doc_id", "n_shingles", *id_columns)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets: `left_id` <= `right_id`, `n_shared` and `n_union`.

    Each set is identified by the `copy_of` that `find_similarity_groups` assigns to its documents. A cluster
    of n near duplicates yields up to n^2/2 pairs, so prefer that function when only the groups are needed.
    """
    return _SimilarityJoin(docs, similarity, block_size).pairs()


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last), unchanged, in each group from `find_similarity_groups`.

    Ties between different texts with that id are broken by hash, and only one copy of a duplicate row is kept.
    """
    representatives = (
        _SimilarityJoin(docs, similarity, SHINGLES_PER_BLOCK)
        .documents()
        .filter("row = leader")
    )
    join_keys = {
        temp_column_name(): _owner_id(*row_key()),
        temp_column_name(): row_key()[1],
    }
    keys_to_keep = settle(
        representatives.select(
            _owner_id(F.col("row.doc_id"), F.col("row.text_hash")), "row.text_hash"
        ).toDF(*join_keys)
    )
    return (
        docs.withColumns(join_keys)
        .join(keys_to_keep, list(join_keys), "left_semi")
        .dropDuplicates(list(join_keys))
        .drop(*join_keys)
    )


class _SimilarityJoin:
    """Materialized stages of the join, from documents to neighbourhoods of candidate shingle sets."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, block_size: int
    ) -> None:
        self._spark = docs.sparkSession
        self._similarity = similarity
        self._block_size = block_size
        text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
        self._texts = docs.select(
            *row_key(), _owner_id(*row_key()), text_bytes.alias("text")
        )
        self._rows = self._measured_rows()
        self._classes = settle(
            self._rows.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "least_shared")
            .agg(F.min("row").alias("example"), F.count("*").alias("copies"))
        )
        self._sets = self._sets_that_may_link()
        self._members = self._neighbourhoods()

    def documents(self) -> DataFrame:
        """Return each `row` with `n_shingles` and the first row of its set (`example`) and component (`leader`)."""
        nodes = settle(
            self._with_roots(
                self._sets.select("node", "digest", "example"), self._roots()
            )
        )
        representatives = lookup_join(
            nodes,
            nodes.groupBy("root").agg(F.min("example").alias("leader")),
            "root",
            "inner",
        )
        distinct_sets = self._classes.join(
            representatives.select("digest", "leader"), "digest", "left"
        )
        distinct_sets = settle(
            distinct_sets.select(
                "digest",
                "copies",
                "example",
                F.coalesce("leader", "example").alias("leader"),
            )
        )
        rows = self._rows.select("row", "n_shingles", "digest")
        non_empty_docs = salted_join_by_counts(
            rows.filter("n_shingles > 0"), distinct_sets, "digest", "copies"
        )
        empty_docs = rows.filter("n_shingles = 0").select(
            "row", "n_shingles", "row", "row"
        )
        return non_empty_docs.select("row", "n_shingles", "example", "leader").union(
            empty_docs
        )

    def pairs(self) -> DataFrame:
        block_assignments = self._members.withColumns(
            {"root": F.col("node"), "block": _block_id("blocks")}
        )
        edges = self._compare(
            _replicate_to_tiles(block_assignments, F.greatest("blocks", F.lit(2))),
            every_link=True,
        )
        edges = settle(edges.distinct())
        for endpoint in ("high", "low"):
            ids = self._sets.select(
                F.col("node").alias(endpoint),
                F.col("example.doc_id").alias(f"{endpoint}_id"),
            )
            edges = edges.join(ids, endpoint)
        sorted_ids = F.array_sort(F.array("high_id", "low_id"))
        return edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "n_shared",
            "n_union",
        )

    def _measured_rows(self) -> DataFrame:
        stats = apply_chunked_udf(
            self._spark,
            partial(_compute_shingle_stats, similarity=self._similarity),
            _SHINGLE_STATS_SCHEMA,
            F.col("text"),
        )
        row = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash"
        ).alias("row")
        return settle(
            with_struct_fields(self._texts.select(row, "text"), stats).drop("text")
        )

    def _sets_that_may_link(self) -> DataFrame:
        """Return the distinct sets that share enough signatures, each with a `node` id and packed `shingles`."""
        similarity = self._similarity

        def compute_text_signatures(texts: pa.Array) -> list[np.ndarray]:
            return [
                similarity.signatures(shingles)
                for shingles in compute_shingle_sets(texts, similarity.words)
            ]

        def pack_shingle_sets(texts: pa.Array) -> list[bytes]:
            return [
                shingles.tobytes()
                for shingles in compute_shingle_sets(texts, similarity.words)
            ]

        shared_counts = count_shared_hashes(
            self._texts,
            compute_text_signatures,
            _sum_column(self._rows, "n_signatures"),
        )
        text_hash = F.col("example.text_hash")
        distinct_sets = self._classes.select(
            "*", _owner_id(F.col("example.doc_id"), text_hash), text_hash
        )
        candidates = settle(
            distinct_sets.join(shared_counts, "owner").filter("shared >= least_shared")
        )
        texts = self._texts.join(candidates, ["owner", "text_hash"]).dropDuplicates(
            ["owner", "text_hash"]
        )
        shingles = apply_chunked_udf(
            self._spark, pack_shingle_sets, "binary", F.col("text")
        ).alias("shingles")
        node = F.monotonically_increasing_id().alias("node")
        return settle(texts.select(node, "digest", "example", "n_shingles", shingles))

    def _rare_signatures(self) -> DataFrame:
        """Return each `node` with the bucket (`pool`) of every shared signature in its prefix.

        A bucket is identified by the lowest node with that signature. Similar sets share at least
        `least_shared` signatures. With signatures in one global order, rarest first, they still share one
        after each set drops its last `least_shared` - 1.
        """
        packed_sets = self._sets.select(
            F.col("node").alias("owner"), F.col("shingles").alias("text"), "n_shingles"
        )
        shared_counts = count_shared_hashes(
            packed_sets, _unpack_shingle_sets, _sum_column(packed_sets, "n_shingles")
        )
        candidates = packed_sets.join(shared_counts, "owner").filter(
            f"100 * shared >= {self._similarity.percent} * n_shingles"
        )
        signatures = settle(
            candidates.mapInArrow(
                partial(_compute_signatures, similarity=self._similarity),
                _SIGNATURES_SCHEMA,
            )
        )
        postings = signatures.select(
            "node", "band", "needed", F.explode("signatures").alias("signature")
        )
        signature_counts = settle(
            postings.groupBy("signature").agg(
                F.count("*").alias("holders"), F.min("node").alias("pool")
            )
        )
        rarity_rank = F.row_number().over(
            Window.partitionBy("node", "band").orderBy("holders", "signature")
        )
        ranked = salted_join_by_counts(
            postings, signature_counts, "signature", "holders"
        ).withColumn("rarity", rarity_rank)
        return (
            ranked.filter("rarity <= needed AND holders > 1")
            .select("node", "pool")
            .distinct()
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return each `node` of every non-singleton `neighbourhood`, with its `weight` and the number of `blocks`.

        Each bucket is merged into the lowest bucket that any of its members belongs to, so it is never split.
        """
        buckets = settle(
            self._rare_signatures().withColumn(
                "home", F.min("pool").over(Window.partitionBy("node"))
            )
        )
        bucket_mapping = buckets.groupBy("pool").agg(
            F.min("home").alias("neighbourhood"), F.count("*").alias("members")
        )
        members = (
            lookup_join(buckets, bucket_mapping.filter("members > 1"), "pool", "inner")
            .select("node", "neighbourhood")
            .distinct()
        )
        weights = self._sets.select(
            "node", F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
        )
        members = settle(members.join(weights, "node"))
        block_counts = members.groupBy("neighbourhood").agg(
            self._blocks(F.sum("weight")).alias("blocks")
        )
        return settle(lookup_join(members, block_counts, "neighbourhood", "inner"))

    def _roots(self) -> DataFrame:
        """Find the connected components of the similarity graph.

        A single-block neighbourhood needs only one tile. A larger one is first hash-partitioned into blocks
        with two different seeds, which connects a cluster of near duplicates at linear cost. The second pass
        then skips pairs within the largest component and compares only the remaining nodes with all others.
        """
        seeded_members = self._members.withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
        )
        tiles = seeded_members.withColumns(
            {"second": _block_id("blocks", "first"), "root": F.col("node")}
        )
        roots = find_components_from_edges(self._compare(tiles))
        multi_block_members = self._members.filter("blocks > 1")
        if multi_block_members.isEmpty():
            return roots

        multi_block_members = settle(self._with_roots(multi_block_members, roots))
        component_weights = multi_block_members.groupBy("neighbourhood", "root").agg(
            F.sum("weight").alias("weight")
        )
        layouts = component_weights.groupBy("neighbourhood").agg(
            F.max(F.struct("weight", "root"))["root"].alias("core"),
            self._blocks(F.max("weight")).alias("inner"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        in_largest_component = F.col("root") == F.col("core")
        block_assignments = lookup_join(
            multi_block_members, layouts.filter("outer > 0"), "neighbourhood", "inner"
        ).withColumn(
            "block",
            F.when(in_largest_component, F.col("outer") + _block_id("inner")).otherwise(
                _block_id("outer")
            ),
        )
        edges = self._compare(
            _replicate_to_tiles(
                block_assignments,
                F.col("outer")
                + F.when(in_largest_component, 0).otherwise(F.col("inner")),
            )
        )
        return find_components_from_edges(edges.select("high", "low").union(roots))

    def _compare(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        """Find edges between different roots in each tile: all if `every_link`, otherwise a spanning forest."""
        threshold_percent = self._similarity.percent

        def compare_tile(tile: pa.Table) -> pa.Table:
            return _find_edges_in_tile(tile, threshold_percent, every_link)

        # Group tiles by node first so that its shingles are joined once rather than once per tile.
        tile = F.struct("neighbourhood", "first", "second")
        tiles_per_node = tiles.groupBy("node", "root").agg(
            F.collect_list(tile).alias("tiles")
        )
        tiles_with_shingles = tiles_per_node.join(self._sets, "node").select(
            F.inline("tiles"), "node", "root", "shingles"
        )
        return tiles_with_shingles.groupBy(
            "neighbourhood", "first", "second"
        ).applyInArrow(compare_tile, _EDGES_SCHEMA)

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._block_size)

    @staticmethod
    def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
        return nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )


def _owner_id(doc_id: Column, text_hash: Column) -> Column:
    """Return a compact, non-null row identifier that rarely collides."""
    return F.coalesce(doc_id, text_hash).alias("owner")


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _block_id(n_blocks_col: str, *seed_cols: str) -> Column:
    return F.pmod(F.xxhash64("node", *seed_cols), n_blocks_col)


def _replicate_to_tiles(block_assignments: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each node to every tile that pairs its `block` with another block below `n_blocks`."""
    block_pairs = block_assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).filter("other <> block")
    return block_pairs.withColumns(
        {"first": F.least("block", "other"), "second": F.greatest("block", "other")}
    )


def _compute_shingle_stats(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[tuple]:
    stats = []
    for shingles in compute_shingle_sets(texts, similarity.words):
        bands = similarity.bands(len(shingles))
        min_shared = min((band.least_shared for band in bands), default=0)
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        stats.append(
            (
                len(shingles),
                digest,
                sum(band.n_signatures for band in bands),
                min_shared,
            )
        )
    return stats


def _unpack_shingle_sets(packed_sets: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in packed_sets.to_pylist()]


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    field_types = {
        "node": pa.int64(),
        "band": pa.int32(),
        "needed": pa.int32(),
        "signatures": pa.list_(pa.int64()),
    }
    for chunk in iter_text_chunks(batches):
        signature_rows = []
        for node, shingles in zip(
            chunk["owner"].to_pylist(), _unpack_shingle_sets(chunk["text"])
        ):
            for band in similarity.bands(len(shingles)):
                prefix_length = band.n_signatures - band.least_shared + 1
                signature_rows.append(
                    (
                        node,
                        band.largest,
                        prefix_length,
                        band.sign(shingles).view(np.int64),
                    )
                )
        yield pa.RecordBatch.from_struct_array(
            pa.array(signature_rows, pa.struct(field_types))
        )


def _find_edges_in_tile(
    tile: pa.Table, threshold_percent: int, every_link: bool
) -> pa.Table:
    """Find edges between the sets in a tile that meet the Jaccard threshold.

    Each set is encoded as a bitset over the shingles that occur in multiple sets, so an intersection size is
    a popcount. Sets are sorted by node so that a retried task selects the same edges.
    """
    tile = tile.sort_by("node")
    shingle_bytes, offsets = concatenate_texts(tile["shingles"].combine_chunks())
    roots = tile["root"].to_numpy()
    sizes = np.diff(offsets) // 8
    _, shingle_ids, shingle_counts = np.unique(
        shingle_bytes.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = shingle_counts[shingle_ids] > 1
    row = np.repeat(np.arange(len(roots)), sizes)[is_shared]
    column = np.cumsum(shingle_counts > 1)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(roots), column.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )

    components = roots.copy()
    edges = [np.empty((4, 0), np.int64)]
    for i in range(len(roots) - 1):
        candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
        n_shared = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        n_union = sizes[i] + sizes[candidates] - n_shared
        matches = np.flatnonzero(100 * n_shared >= threshold_percent * n_union)
        if len(matches) and not every_link:
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)], matches = (
                components[i],
                matches[first_indices],
            )
        endpoints = roots[candidates[matches]], roots[i]
        edges.append(
            np.stack(
                [
                    np.maximum(*endpoints),
                    np.minimum(*endpoints),
                    n_shared[matches],
                    n_union[matches],
                ]
            )
        )
    return pa.table(
        list(np.hstack(edges)), names=["high", "low", "n_shared", "n_union"]
    )
