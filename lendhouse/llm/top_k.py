"""Exact top-k inner product search over quantized vectors, using columnar branch and bound.

Queries and candidates are hash-partitioned into fixed-size blocks, and each task searches one pair of blocks.
Neither side is broadcast, so both can scale. Each task emits at most `k` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.workers import ship_library

# A block holds 16,384 vectors of 64 components, or fewer longer ones: 8 MB as float64.
COMPONENTS_PER_BLOCK = 1 << 20
DIMENSIONS_PER_STEP = 16

# Integer sums below this limit are exact in float64.
_FLOAT64_EXACT_LIMIT = 2.0**52
# Bounds are widened by this fraction of the product of the two norms, far more than any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    block_size: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a bigint `vec_id` and an array `embedding`; other columns are ignored. Each component x
    is quantized to floor(scale * x), and the score is the exact inner product of these integers, clamped to
    the bigint range. Ties are broken by lowest id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated, and different query vectors with the
    same id share one ranking. `block_size` is measured in components and only affects memory usage.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks = _compute_num_blocks(queries, block_size)
    num_candidate_blocks = _compute_num_blocks(candidates, block_size)
    tiled_queries = queries.distinct().withColumns(
        {
            "row": _block_id(num_query_blocks),
            "column": _explode_block_ids(num_candidate_blocks),
        }
    )
    tiled_candidates = candidates.distinct().withColumns(
        {
            "row": _explode_block_ids(num_query_blocks),
            "column": _block_id(num_candidate_blocks),
        }
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, scale)

    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_candidates.groupBy("row", "column")
    )
    local_top_k = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ColumnarBlock:
    """Vectors in a columnar layout, with precomputed suffix norms for each step of dimensions."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Sort dimensions by descending sum of squares so the bounds tighten early.
        self._dimensions = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self._columns = np.ascontiguousarray(vectors.T[self._dimensions])
        self._remaining = _compute_suffix_norms(self._columns)

    def contenders(self, query: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the `eligible` vectors that could be in the top `k`, including ties.

        After each step of dimensions, the remaining inner product is bounded by the product of the suffix
        norms. Fully scoring the current top `k` gives a threshold that at least `k` vectors reach.
        Vectors whose upper bound is below it are pruned and skipped in later steps.
        """
        active = np.flatnonzero(eligible)
        query = query[self._dimensions]
        query_suffix_norms = _compute_suffix_norms(query[:, None])[:, 0]
        margin = (
            _ROUNDING_TOLERANCE
            * query_suffix_norms[0]
            * self._remaining[0].max(initial=0)
        )
        partial_scores = np.zeros(len(active))
        threshold = -np.inf
        for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP), 1):
            if len(active) <= k:
                break
            end = start + DIMENSIONS_PER_STEP
            weights = query[start:end]
            columns = self._columns[start:end]
            # While many vectors are still active, scanning whole columns is faster than gathering by index.
            is_dense = 4 * len(active) > len(eligible)
            partial_scores += (
                (weights @ columns)[active]
                if is_dense
                else weights @ columns.take(active, axis=1)
            )
            top_k = np.argpartition(partial_scores, -k)[-k:]
            threshold = max(
                threshold,
                (
                    partial_scores[top_k]
                    + query[end:] @ self._columns[end:, active[top_k]]
                ).min(),
            )
            unpruned = np.flatnonzero(
                ~(
                    partial_scores
                    + query_suffix_norms[step] * self._remaining[step][active]
                    < threshold - margin
                )
            )
            active = active[unpruned]
            partial_scores = partial_scores[unpruned]
        return active


def _compute_suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Return a matrix whose row s holds each vector's L2 norm from step s onward. The last row is zero."""
    squared_norms = np.add.reduceat(
        np.square(columns), np.arange(0, len(columns), DIMENSIONS_PER_STEP)
    )
    return np.sqrt(
        np.cumsum(np.vstack([squared_norms, np.zeros(columns.shape[1])])[::-1], axis=0)[
            ::-1
        ]
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, scale: int
) -> pa.Table:
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in (queries, candidates)
    )
    ids = candidates["vec_id"].to_numpy()
    vectors = _quantize(candidates["embedding"], width, scale)
    block = ColumnarBlock(vectors)
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _quantize(queries["embedding"], width, scale)
    ):
        candidate_indices = block.contenders(query, ids != query_id, k)
        scores = _compute_exact_inner_products(vectors[candidate_indices], query)
        top_k = np.lexsort((ids[candidate_indices], ~scores))[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    ids[candidate_indices[top_k]],
                    scores[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _quantize(embeddings: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Quantize embeddings into an integer-valued float64 matrix with one row per vector."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(lengths), width))
    vectors[np.arange(width) < lengths[:, None]] = np.floor(
        pc.list_flatten(embeddings).to_numpy() * scale
    )
    return np.nan_to_num(vectors, copy=False)


def _compute_exact_inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < _FLOAT64_EXACT_LIMIT:
        return (vectors @ query).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(vectors) @ to_python_int(query), _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return vectors.filter(F.isnotnull("vec_id") & is_finite)


def _compute_num_blocks(vectors: DataFrame, block_size: int) -> int:
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return max(1, math.ceil(count * (width or 1) / block_size))


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
