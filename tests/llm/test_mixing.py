from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lendhouse.llm.mixing import (
    MAX_PERIOD,
    PooledSource,
    mix_sources,
    schedule_sources,
    compute_tempered_weights,
)
from tests.llm.corpus import by_id
from tests.support.frames import (
    create_df,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
)

# Ordering by deadline alone would put the heavy source more than four blocks ahead of its target share.
SKEWED_SOURCES = {"heavy": 10, **{f"light{n}": 1 for n in range(10)}}


def create_corpus(spark, sizes):
    return create_df(
        spark, "doc_id bigint, source string", enumerate(Counter(sizes).elements())
    )


@pytest.mark.parametrize(
    ("weights", "block_rows"),
    [
        (SKEWED_SOURCES, 1),
        ({"a": 70, "b": 25, None: 5}, 3),
        ({"a": 13, "b": 7, "c": 3}, 2),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights, block_rows):
    rows = by_id(
        schedule_sources(
            create_corpus(spark, dict.fromkeys(weights, 200)), weights, block_rows
        )
    )
    mixed_rows = sorted(
        (row for row in rows if row["in_mix"]), key=lambda row: row["position"]
    )
    assert len(rows) == 200 * len(weights)
    assert [row["position"] for row in mixed_rows] == list(range(len(mixed_rows)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    block_counts = Counter()
    for num_slots, row in enumerate(mixed_rows[::block_rows], 1):
        block_counts[row["source"]] += 1
        assert all(
            abs(
                block_counts[name]
                - Fraction(num_slots * weights[name], sum(weights.values()))
            )
            < 1
            for name in weights
        )
    assert max(block_counts.values()) == 200 // block_rows


def test_mix_ends_when_a_source_exhausts_its_epochs(spark):
    docs = create_corpus(spark, {"a": 9, "b": 2, "unwanted": 3})
    weights = {"a": 2, "b": 1, "unwanted": 0}
    assert (
        "".join(row.source for row in mix_sources(docs, weights).collect())
        == "aabaabaa"
    )
    two_epoch_rows = mix_sources(docs, weights, epochs=2).collect()
    assert "".join(row.source for row in two_epoch_rows) == "aab" * 4 + "aa"
    assert (
        sorted(Counter(row.doc_id for row in two_epoch_rows).values())
        == [1] * 8 + [2] * 3
    )
    assert (
        collect_sorted_rows(
            schedule_sources(docs, weights).filter("source = 'unwanted'"),
            "slot",
            "in_mix",
        )
        == [(None, False)] * 3
    )
    assert mix_sources(docs, {"a": 2, "missing": 1}).count() == 2


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = create_corpus(spark, {"a": 40, "b": 40})
    weights = {"a": 1, "b": 1}
    baseline = mix_sources(docs, weights).collect()
    assert (
        mix_sources(docs.repartition(7), weights).collect()
        == baseline
        != mix_sources(docs, weights, seed=1).collect()
    )


def test_duplicate_rows_and_null_ids_get_unique_positions(spark):
    docs = create_df(
        spark,
        "doc_id bigint, source string",
        [(1, "a"), (1, "a"), (None, None), (None, None)],
    )
    assert collect_sorted_rows(
        schedule_sources(docs, compute_tempered_weights(docs)), "position"
    ) == [(0,), (1,), (2,), (3,)]


def test_tempering_downweights_only_large_sources(spark):
    sizes = {"a": 900, "b": 60, "c": 38, None: 2}
    assert compute_tempered_weights(create_corpus(spark, sizes)) == sizes | {"a": 474}


def test_many_small_sources_are_pooled_and_all_included(spark):
    docs = create_corpus(
        spark, {"a": 500, None: 1, **{f"site{n}": 1 for n in range(1499)}}
    )
    weights = compute_tempered_weights(docs, exponent=1)
    assert weights == {"a": 500, PooledSource.OTHERS: 1500}
    assert mix_sources(docs, weights).count() == 2000
    assert mix_sources(docs, {"a": 0, PooledSource.OTHERS: 1}).count() == 1500


def test_source_too_small_for_its_own_weight_is_still_scheduled(spark):
    docs = create_corpus(spark, {"a": 15_000, "b": 8_999, "stray": 1})
    weights = compute_tempered_weights(docs, exponent=1)
    assert weights == {"a": 5_000, PooledSource.OTHERS: 3_000}
    assert mix_sources(docs, weights).count() == 24_000


def test_long_tail_is_not_downweighted_as_one_large_source(spark):
    docs = create_corpus(spark, {"hot": 3_300, **{f"site{n}": 8 for n in range(600)}})
    source_counts = Counter(
        row.source
        for row in mix_sources(docs, compute_tempered_weights(docs)).collect()
    )
    # The hot source has weight 210 and also takes the first slot of the second period, before any site is scheduled.
    assert source_counts == {"hot": 211, **{f"site{n}": 8 for n in range(600)}}


@pytest.mark.parametrize("epochs", [1, 2])
def test_pooled_sources_keep_individual_weights_and_interleave_evenly(
    spark, as_if_large, epochs
):
    tail_sizes = {None: 1, "": 1, **{f"site{n}": 1 for n in range(8_998)}}
    docs = create_corpus(spark, tail_sizes | {f"forum{n}": 60 for n in range(20)})
    mixed_rows = (
        schedule_sources(docs, compute_tempered_weights(docs), epochs=epochs)
        .filter("in_mix")
        .orderBy("position")
        .collect()
    )
    expected_counts = dict.fromkeys(tail_sizes, epochs) | {
        f"forum{n}": 8 * epochs for n in range(20)
    }
    assert Counter(row.source for row in mixed_rows) == expected_counts
    running_counts = Counter()
    for position, row in enumerate(mixed_rows):
        running_counts[row.source] += 1
        assert row.position == position and row.target_weight == pytest.approx(
            expected_counts[row.source] / len(mixed_rows)
        )
        assert (
            abs(running_counts[row.source] - (position + 1) * row.target_weight) < 1.25
        )


def test_skewed_source_is_balanced_across_partitions_without_python_udfs(
    spark, in_sixteen_tasks
):
    source = F.when(F.col("doc_id") % 10 > 0, "hot").otherwise(
        F.concat(F.lit("s"), F.col("doc_id") % 30)
    )
    docs = spark.range(60_000).toDF("doc_id").withColumn("source", source)
    weights = compute_tempered_weights(docs)
    scheduled_df = schedule_sources(docs, weights)
    assert sum(weights.values()) <= MAX_PERIOD
    assert max_partition_fraction(scheduled_df) < 0.2
    assert scheduled_df.filter("in_mix AND source <> 'hot'").count() > 5990
    assert not any(
        keyword in get_query_plan(scheduled_df)
        for keyword in ("Python", "Arrow", "UDF", "RDD")
    )


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}, {"a": MAX_PERIOD, "b": 1}])
def test_rejects_fractional_negative_or_oversized_weights(spark, weights):
    with pytest.raises(ValueError, match="[Ww]eights"):
        schedule_sources(create_corpus(spark, {"a": 1}), weights)
