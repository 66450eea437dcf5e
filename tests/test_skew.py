"""Skew handling must rebalance hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from lendhouse.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    set_aside,
    with_membership_flag,
)
from lendhouse.operators.skew import (
    hot_keys,
    is_broadcastable,
    sampled_join,
    deduplicate_if_skewed,
)
from lendhouse.session import run_concurrently
from lendhouse.sources.scratch import materialize
from tests.support.frames import (
    create_df,
    in_order,
    max_partition_fraction,
    get_query_plan,
    settings,
    collect_sorted_rows,
)


@pytest.fixture
def children(spark):
    """Return a skewed DataFrame where a third of the rows have join key 7 and a sixth have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 997 END AS k"
    )


@pytest.fixture
def parents(spark):
    return spark.range(1_600).selectExpr("id div 2 AS k", "id % 2 AS parity")


def test_hot_keys_include_null(children):
    assert set(hot_keys(children, "k")) == {7, None}
    assert hot_keys(children, "id") == hot_keys(children.limit(0), "k") == []


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(children, parents, as_if_large, how):
    condition = F.expr("id % 5 >= 4 * parity AND id % 11 > 0")
    expected_df = children.join(
        parents.withColumnRenamed("k", "pk"), F.expr("k = pk") & condition, how
    ).drop("pk")
    assert collect_sorted_rows(
        lookup_join(children, parents, "k", how, where=condition)
    ) == collect_sorted_rows(expected_df)


def test_lookup_join_distributes_hot_key_across_partitions(
    children, parents, in_sixteen_tasks
):
    assert max_partition_fraction(children.join(parents, "k", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(children, parents, "k")) < 1 / 8


def test_lookup_join_distributes_null_keys_from_upstream_join(
    spark, children, parents, in_sixteen_tasks
):
    unmatched_df = children.withColumn("k", F.nullif("k", F.lit(7)))
    assert (
        max_partition_fraction(
            lookup_join(
                unmatched_df, parents, "k", keys_like=spark.range(1_000).toDF("k")
            )
        )
        < 1 / 8
    )


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_membership_flag_is_independent_of_broadcast_threshold(spark, children, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        flagged_df = with_membership_flag(
            children, spark.range(10, 900).toDF("k"), "k", "known", keys_from=children
        )
        assert collect_sorted_rows(flagged_df) == [
            (row_id, k, k in range(10, 900))
            for row_id, k in collect_sorted_rows(children)
        ]


@pytest.mark.parametrize(
    "known", [range(900), range(10, 900)], ids=["a hot member", "a hot stranger"]
)
def test_membership_flag_distributes_hot_keys_without_counting_rows(
    spark, children, in_sixteen_tasks, monkeypatch, known
):
    monkeypatch.setattr(
        type(children),
        "count",
        lambda df: pytest.fail("The rows were read again to count them"),
    )
    members_df = spark.range(known.start, known.stop).toDF("k")
    flagged_df = with_membership_flag(
        children, members_df.union(members_df), "k", "known", keys_from=children
    )
    assert collect_sorted_rows(flagged_df) == [
        (row_id, k, k in known) for row_id, k in collect_sorted_rows(children)
    ]
    assert max_partition_fraction(flagged_df) < 1 / 8


@pytest.mark.parametrize(("keys", "known"), [([], [1]), ([1, None], []), ([1, 1], [1])])
def test_membership_flag_handles_empty_and_fully_matched_inputs(
    spark, as_if_large, keys, known
):
    df, members_df = (
        materialize(create_df(spark, "k bigint", zip(values)))
        for values in (keys, known)
    )
    flagged_df = with_membership_flag(df, members_df, "k", "known", keys_from=df)
    assert collect_sorted_rows(flagged_df) == in_order((k, k in known) for k in keys)


def test_sampled_join_propagates_skew_to_parent_foreign_key(
    spark, children, as_if_large
):
    parents_df = spark.range(1_000).selectExpr("id AS k", "id + 1000 AS grandparent")
    assert hot_keys(sampled_join(children, parents_df, "k"), "grandparent") == [1_007]


def test_session_broadcast_threshold_applies_in_worker_threads(
    spark, parents, as_if_large
):
    assert run_concurrently(spark, lambda: is_broadcastable(parents)) == [False]


def test_small_lookup_table_is_broadcast_without_salting(children, parents):
    plan = get_query_plan(lookup_join(children, parents, "k"))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_deduplicates_only_when_keys_are_skewed(spark, children, as_if_large):
    assert deduplicate_if_skewed(children.select("k"), "k").filter("k = 7").count() == 1
    assert (
        deduplicate_if_skewed(
            spark.range(2_000).selectExpr("id div 2 AS k"), "k"
        ).count()
        == 2_000
    )


def test_deduplicates_skewed_keys_in_broadcastable_table(spark):
    duplicates_df = materialize(spark.range(200_000).selectExpr("7L AS k"))
    assert (
        is_broadcastable(duplicates_df)
        and deduplicate_if_skewed(duplicates_df, "k").count() == 1
    )


def test_small_batch_prefilters_large_table(spark):
    target_df = spark.range(100_000)
    incoming_df = spark.range(10, 40, 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert collect_sorted_rows(prefilter_by_keys(target_df, incoming_df, "id")) == [
            (10,),
            (20,),
            (30,),
        ]
        assert (
            collect_sorted_rows(
                prefilter_by_keys(target_df, incoming_df.limit(0), "id")
            )
            == []
        )
        assert set_aside(target_df, incoming_df, "id").count() == 100_000 - 3
        assert set_aside(target_df, spark.range(50_000), "id").isEmpty()
        assert prefilter_by_keys(target_df, spark.range(50_000), "id") is target_df
