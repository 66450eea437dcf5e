from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhouse.llm import queries, shared_hashes
from lendhouse.llm.jaccard_join import (
    SHINGLES_PER_BLOCK,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from lendhouse.llm.partenum import SimilarityConfig, compute_shingle_sets
from lendhouse.llm.shared_hashes import count_shared_hashes
from lendhouse.plain_sql import load_plain_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    create_documents_df,
    words,
)
from tests.support.frames import create_df, get_query_plan, collect_sorted_rows
from tests.support.second_engine import assert_matches_sql

FOUR_WORD_SIMILARITY = SimilarityConfig(words=4, percent=85)
FRAGMENTS = [*"aAbé  \n\x0b\x00\x08\x0e\x1c\xa0", "a" * 7, "b" * 8]


def get_shingles(text, size=4):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_jaccard_pairs(texts):
    sets = [get_shingles(text) for text in texts]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, intersection, union)
        for a, b, intersection, union in pairs
        if union and 100 * intersection >= 85 * union
    ]


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicate clusters around the threshold, plus chained, templated, short and edge-case texts."""
    rng = Random(7)
    corpus = [*EDGE_CASE_TEXTS, None, "", "ONE", "one two", "One\ttwo", "É a", "é a"]
    for length, num_copies, max_edits in (
        (8, 6, 1),
        (24, 8, 1),
        (60, 15, 3),
        (150, 50, 5),
        (900, 6, 30),
    ):
        original = " ".join(words(rng, length))
        corpus += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    chain = words(rng, 200)
    template = generate_prose(rng)
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 100, 6)]
    corpus += [
        f"{template} {' '.join(words(rng, rng.randint(5, 60)))}" for _ in range(15)
    ]
    # One pair exactly at the similarity threshold, and another one shingle below it.
    boundary_words = [f"w{n}" for n in range(23)]
    corpus += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
    ]
    rng.shuffle(corpus)
    return corpus


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 700),
    st.sampled_from([30, 50, 80, 85, 99, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_minimum_signatures(
    intersection, percent, left_fraction, seed
):
    union = intersection * 100 // percent
    shingles = np.random.default_rng(seed).integers(0, 2**64, union, np.uint64)
    num_left_only = round((union - intersection) * left_fraction)
    left = shingles[: num_left_only + intersection]
    right = shingles[num_left_only:]
    similarity = SimilarityConfig(4, percent)
    band_key = similarity.bands(min(len(left), len(right)))[-1].largest
    left_band, right_band = (
        {band.largest: band for band in similarity.bands(len(side))}[band_key]
        for side in (left, right)
    )
    num_shared = len(np.intersect1d(left_band.sign(left), right_band.sign(right)))
    assert (
        num_shared
        >= max(left_band.least_shared, right_band.least_shared)
        >= min(left_band.least_shared, right_band.least_shared)
        > 0
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hash_sets = [
        set(hashes) for hashes in compute_shingle_sets(pa.array(texts, "string"), size)
    ]
    shingle_sets = [get_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_hot_hash_is_counted_for_every_owner(spark, monkeypatch):
    monkeypatch.setattr(shared_hashes, "HASHES_PER_BUCKET", 20)
    hashes = np.random.default_rng(8).integers(0, 2**64, 300, np.uint64)
    hashes_by_owner = [hashes[[0, 1 + owner // 3, 100 + owner]] for owner in range(100)]
    df = create_df(
        spark,
        "owner bigint, text binary",
        [
            (owner, owner_hashes.tobytes())
            for owner, owner_hashes in enumerate(hashes_by_owner)
        ],
    )
    counts_df = count_shared_hashes(
        df.repartition(3),
        lambda chunk: [np.frombuffer(raw, np.uint64) for raw in chunk],
        300,
    )
    assert "hashpartitioning(bucket" not in get_query_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        (owner, 2 if owner < 99 else 1) for owner in range(100)
    ]


@pytest.mark.parametrize("block_size", [SHINGLES_PER_BLOCK, 2048])
def test_similarity_groups_match_brute_force(spark, as_if_large, texts, block_size):
    sets, group_ids = [get_shingles(text) for text in texts], list(range(len(texts)))
    for a, b, _, _ in brute_force_jaccard_pairs(texts):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    expected = [
        (n, len(shingles), group_ids[n], sets.index(shingles) if shingles else n)
        for n, shingles in enumerate(sets)
    ]
    assert (
        collect_sorted_rows(
            find_similarity_groups(
                documents(spark, texts).repartition(3), FOUR_WORD_SIMILARITY, block_size
            )
        )
        == expected
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, texts):
    sets = [get_shingles(text) for text in texts]
    expected = [
        pair
        for pair in brute_force_jaccard_pairs(texts)
        if all(sets.index(sets[n]) == n for n in pair[:2])
    ]
    assert (17, 20) in {pair[2:] for pair in expected}
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                documents(spark, texts), FOUR_WORD_SIMILARITY, block_size=4096
            )
        )
        == expected
    )


def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rng = Random(9)
    first, second, third, null_id_text = (" ".join(words(rng, 200)) for _ in range(4))
    expected = [
        (1, first),
        (3, second),
        (3, third),
        (None, null_id_text),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (1, first),
        (2, apply_random_edits(rng, first, 1)),
        (None, first),
        (4, third.replace(" ", "\n")),
        (None, null_id_text),
    ]
    assert Counter(
        collect_sorted_rows(
            drop_near_duplicates(create_documents_df(spark, duplicates + expected))
        )
    ) == Counter(expected)


def test_jaccard_groups_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.jaccard_groups(spark, tiny_dir),
        tiny_dir,
        load_plain_sql(queries.jaccard_groups),
    )
