import hashlib
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendhouse.llm import queries
from lendhouse.llm.frames import read_table
from lendhouse.llm.suffix_array import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from lendhouse.llm.suffix_dedup import SHARD_BYTES, remove_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_prose,
    create_documents_df,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abc" * 9]), max_size=80
).map(b"".join)


def naive_substring_dedup(texts, width):
    """Yield the maximal removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        raw[i : i + width] for raw in encoded_texts for i in range(len(raw) - width + 1)
    )
    for raw in encoded_texts:
        removed_mask = np.zeros(len(raw), bool)
        for i in range(len(raw) - width + 1):
            if window_counts[raw[i : i + width]] > 1:
                removed_mask[i : i + width] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield spans.tolist(), np.frombuffer(raw, np.uint8)[~removed_mask].tobytes()


def collect_dedup_results(deduped_df):
    return [
        ([list(span.values()) for span in row["removed"]], row["kept"])
        for row in by_id(deduped_df)
    ]


@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_reference(raw, max_lcp):
    text = np.frombuffer(raw, np.uint8)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    suffixes = [b"", *(raw[i : i + max_lcp] for i in suffix_array)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(text, suffix_array, max_lcp).tolist() == expected_lcp


def test_merge_runs_reports_newly_duplicated_strings():
    left = SortedRun(
        np.array([b"a", b"c", b"e"]),
        np.array([True, True, False]),
        np.array([[1], [2], [3]]),
    )
    right = SortedRun(
        np.array([b"c", b"d", b"e", b"f"]),
        np.ones(4, bool),
        np.array([[4], [5], [6], [7]]),
    )
    merged, duplicate_origins = merge_runs(left, right)
    assert merged.strings.tolist() == [b"a", b"c", b"d", b"e", b"f"]
    assert merged.origins[merged.single].ravel().tolist() == [1, 5, 7]
    assert sorted(duplicate_origins.ravel()) == [2, 4, 6]


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(200, SHARD_BYTES), (200, 900), (11, 60)]
)
def test_dedup_matches_reference_across_shard_sizes(
    spark, as_if_large, width, shard_bytes
):
    rng = Random(width)
    passage = generate_prose(rng, 3)
    original = generate_prose(rng, 6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 1) + passage + generate_prose(rng, 1) for _ in range(25)),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (0, 0, 1, 3, 9)),
        *(original[:period] * (260 // period + 2) for period in (2, 7, 90, 150, 230)),
        *(
            generate_prose(rng, 1) + "z" * length + generate_prose(rng, 1)
            for length in (width - 1, width)
        ),
        "y" * (width + 1),
        "\x00" * width + "\x01",
        "\x00" * (width - 1) + "\x01",
        "xo" * 9000,
    ]
    deduped_df = remove_repeated_strings(
        documents(spark, texts).repartition(3), width, shard_bytes
    )
    assert collect_dedup_results(deduped_df) == list(
        naive_substring_dedup(texts, width)
    )


def test_match_requires_min_length_within_one_document(spark):
    raw = "".join(Random(4).choices("abcdefghij", k=700))
    texts = [
        raw[:200],
        raw[:200],
        raw[200:399],
        raw[200:399],
        raw[400:],
        raw[400:550],
        raw[550:],
    ]
    assert [
        row["n_removed"]
        for row in by_id(remove_repeated_strings(documents(spark, texts)))
    ] == [200, 200, *[0] * 5]


def test_dedup_handles_duplicate_and_null_doc_ids(spark):
    rng = Random(5)
    duplicate_text, unique_text, shared_text, null_id_text = (
        generate_prose(rng) for _ in range(4)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, unique_text),
        (2, shared_text),
        (None, shared_text),
        (None, null_id_text),
    ]
    deduped_rows = by_id(
        remove_repeated_strings(create_documents_df(spark, rows), shard_bytes=500)
    )
    actual = Counter((row["doc_id"], row["kept"].decode()) for row in deduped_rows)
    assert actual == Counter(
        [(1, ""), (1, ""), (2, unique_text), (2, ""), (None, ""), (None, null_id_text)]
    )


def test_repeated_strings_report_matches_reference(spark, tiny_dir):
    docs = by_id(read_table(spark, tiny_dir, "documents"))
    rows = by_id(queries.repeated_strings(spark, tiny_dir))
    expected = naive_substring_dedup([doc["text"] for doc in docs], 200)
    for doc, row, (spans, remaining_bytes) in zip(docs, rows, expected, strict=True):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert list(row.values()) == [
            doc["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            digest,
        ]
