import math

import numpy as np
import pytest

from lendhouse.llm import queries
from lendhouse.llm.top_k import COMPONENTS_PER_BLOCK, ColumnarBlock, top_inner_products
from lendhouse.plain_sql import load_plain_sql
from tests.support.frames import create_df, get_query_plan, collect_sorted_rows
from tests.support.second_engine import assert_matches_sql

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    valid = {
        n: v
        for n, v in rows
        if None not in (n, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid.items()
    }
    for query_id in sorted(n for n in quantized if n % 5 == 0):
        products = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
            if n != query_id
        }
        scores = {
            n: max(min(product, 2**63 - 1), -(2**63)) for n, product in products.items()
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def search(spark, rows, k, **options):
    vectors_df = create_df(spark, SCHEMA, rows).selectExpr(
        "*", "0 AS score", "0 AS row", "0 AS rank"
    )
    return top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options
    )


@pytest.mark.parametrize("block_size", [COMPONENTS_PER_BLOCK, 1500])
def test_top_k_matches_brute_force_across_block_sizes(spark, block_size):
    vectors = (np.random.default_rng(17).normal(size=(300, 40)) / 6).tolist()
    edge_cases = [
        [0.0] * 40,
        None,
        [math.nan],
        [None, 1.0],
        [math.inf],
        [],
        [0.5, -0.5],
        [-1e30] * 3,
        [3e5 + 0.01] * 40,
    ]
    rows = [
        *enumerate(
            [*edge_cases, [1e9], [3e5] * 39, *vectors, *[vectors[0]] * 100], -20
        ),
        (None, vectors[1]),
        (-19, None),
    ]
    result_df = search(spark, rows + rows[:60], 5, block_size=block_size)
    assert collect_sorted_rows(result_df) == list(brute_force_top_k(rows, 5))
    assert "Broadcast" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(n, [1.0, -n]) for n in range(count)]
    assert collect_sorted_rows(search(spark, rows, 5)) == list(
        brute_force_top_k(rows, 5)
    )


def test_score_bounds_prune_candidates_to_top_k():
    vectors = np.floor(np.random.default_rng(18).normal(size=(5000, 64)) * 32)
    candidates = ColumnarBlock(vectors).contenders(vectors[0], np.arange(5000) > 0, 5)
    assert sorted(candidates) == sorted(np.argsort(vectors @ vectors[0])[-6:-1])


def test_nearest_embeddings_report_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, tiny_dir),
        tiny_dir,
        load_plain_sql(queries.nearest_embeddings),
    )
