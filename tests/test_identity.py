"""Test shared-contact graph algorithms and fuzzy name matching against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from lendhouse.operators import graph, near_matches
from lendhouse.operators.graph import find_connected_components, find_nearest_origins
from lendhouse.operators.near_matches import find_pairs_within_one_edit
from lendhouse.sources.scratch import materialize
from tests.support.frames import (
    create_df,
    in_order,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
)

SCHEMA = "node bigint, link string"


@pytest.fixture
def memberships():
    """Return (node, link) pairs with chains, cycles, isolated nodes and a hub shared by a third of the nodes."""
    rng = random.Random(5)
    nodes = rng.sample(range(-(2**61), 2**61), 150)
    return [
        *((node, str(rng.randrange(330))) for node in nodes * 2),
        *((node, "hub") for node in nodes[:50]),
    ]


def shortest_path_lengths(start, memberships):
    nodes_by_link = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            node
            for nodes in nodes_by_link.values()
            if nodes & frontier
            for node in nodes
        } - set(distances)
    return distances


def test_connected_components_match_brute_force(spark, memberships):
    roots = {
        node: min(shortest_path_lengths(node, memberships)) for node, _ in memberships
    }
    expected = in_order((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(
            find_connected_components(create_df(spark, SCHEMA, memberships))
        )
        == expected
    )


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    nodes = random.Random(1).sample(range(1_000), 1_000)
    writes = []
    chain = [
        (node, str(index + offset))
        for index, node in enumerate(nodes)
        for offset in (0, 1)
    ]
    monkeypatch.setattr(
        graph, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    assert collect_sorted_rows(
        find_connected_components(create_df(spark, SCHEMA, chain))
    ) == [(node, 0) for node in range(1, 1_000)]
    assert len(writes) < 16


def test_nearest_origins_match_brute_force(spark, memberships):
    origins = sorted({node for node, _ in memberships})[::15]
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in shortest_path_lengths(origin, memberships).items():
            candidates_by_node[node].append((hops, origin))
    actual_df = find_nearest_origins(
        create_df(spark, SCHEMA, memberships),
        create_df(spark, "node bigint", zip([*origins, 0])),
    )
    assert collect_sorted_rows(actual_df) == in_order(
        [
            (0, 0, 0),
            *(
                (node, *min(candidates))
                for node, candidates in candidates_by_node.items()
            ),
        ]
    )


def test_nearest_origins_converge_quickly_on_long_chain(spark, monkeypatch):
    chain = [(node, str(node + offset)) for node in range(501) for offset in (0, 1)]
    side_branches = [(1_000 + node, str(node)) for node in range(1, 501)]
    cycle = [
        (2_000 + node, f"ring {(node + offset) % 9}")
        for node in range(9)
        for offset in (0, 1)
    ]
    writes = []
    monkeypatch.setattr(
        graph, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    origins_df = create_df(spark, "node bigint", [(0,), (500,)])
    assert collect_sorted_rows(
        find_nearest_origins(
            create_df(spark, SCHEMA, chain + side_branches + cycle), origins_df
        )
    ) == [
        *((node, *min((node, 0), (500 - node, 500))) for node in range(501)),
        *((1_000 + node, *min((node, 0), (501 - node, 500))) for node in range(1, 501)),
    ]
    assert len(writes) < 20


def test_pairs_for_skewed_name_are_spread_across_partitions(spark, in_sixteen_tasks):
    names_df = spark.range(2_100).selectExpr(
        "id", "0 AS born", "if(id % 3 = 0, 'common', md5(string(id))) AS name"
    )
    pairs_df = find_pairs_within_one_edit(names_df, "id", "born", "name")
    actual = pairs_df.toArrow().to_pydict()
    assert sorted(zip(actual["id_a"], actual["id_b"])) == list(
        combinations(range(0, 2_100, 3), 2)
    )
    assert max_partition_fraction(pairs_df) < 1 / 4


@pytest.mark.parametrize("members_per_tile", [2, near_matches.MEMBERS_PER_TILE])
def test_pairs_within_one_edit_match_brute_force(spark, monkeypatch, members_per_tile):
    monkeypatch.setattr(near_matches, "MEMBERS_PER_TILE", members_per_tile)
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aя😀", repeat=length)
    ]
    rows = [(key, key % 2, word) for key, word in enumerate(words * 3)]

    def delete_char(word, index):
        return word[:index] + word[index + 1 :]

    def is_within_one_edit(shorter, longer):
        return any(
            delete_char(longer, index) in (shorter, delete_char(shorter, index))
            for index in range(len(longer))
        )

    expected = [
        (id_a, id_b, block, int(left != right))
        for (id_a, block, left), (id_b, other_block, right) in combinations(rows, 2)
        if block == other_block
        and left
        and right
        and is_within_one_edit(*sorted((left, right), key=len))
    ]
    actual_df = find_pairs_within_one_edit(
        create_df(spark, "id bigint, born int, name string", rows), "id", "born", "name"
    )
    assert collect_sorted_rows(actual_df) == expected


def test_unmatched_names_are_dropped_after_one_shuffle(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(
        near_matches, "materialize", lambda df: writes.append(df) or materialize(df)
    )
    names_df = spark.range(500).selectExpr(
        "id", "id % 2 AS born", "if(id < 4, concat('ann', id), md5(string(id))) AS name"
    )
    assert collect_sorted_rows(
        find_pairs_within_one_edit(names_df, "id", "born", "name")
    ) == [(0, 2, 0, 1), (1, 3, 1, 1)]
    candidates_df = next(df for df in writes if "name" in df.columns)
    assert get_query_plan(candidates_df).count("hashpartitioning") == 1
    assert collect_sorted_rows(candidates_df, "id") == list(zip(range(4)))


@pytest.mark.parametrize(
    "rows_per_task",
    [3, near_matches.ROWS_PER_TASK],
    ids=["a crowded block", "all screened"],
)
def test_fuzzy_matching_handles_duplicate_null_and_empty_values(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(near_matches, "ROWS_PER_TASK", rows_per_task)
    # The names are synthetic test data.
    duplicates = [(1, 0, "anna"), (1, 0, "anna"), (2, 0, "anna"), (3, 0, "ann")]
    with_null_id = [(None, 1, "bob"), (4, 1, "rob"), (5, 1, "bob")]
    unmatched = [
        (6, None, "eve"),
        (7, None, "eve"),
        (8, 0, None),
        (9, 0, None),
        (10, 0, ""),
        (11, 0, ""),
        (12, 0, "x"),
    ]
    names_df = create_df(
        spark, "id bigint, born int, name string", duplicates + with_null_id + unmatched
    )
    expected = [
        *[(1, 2, 0, 0), (1, 3, 0, 1)] * 2,
        (2, 3, 0, 1),
        (4, 4, 1, 1),
        (4, 5, 1, 1),
    ]
    assert collect_sorted_rows(
        find_pairs_within_one_edit(names_df, "id", "born", "name")
    ) == in_order(expected)
    assert (
        collect_sorted_rows(
            find_pairs_within_one_edit(names_df.limit(0), "id", "born", "name")
        )
        == []
    )
