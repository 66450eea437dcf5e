from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lendhouse.llm.token_counts import (
    BoundaryPolicy,
    count_tokens,
    fields,
    paragraphs,
    sentences,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_prose
from tests.support.frames import create_df

SECTION_SELECTORS = {
    BoundaryPolicy.FIRST: min,
    BoundaryPolicy.LAST: max,
    BoundaryPolicy.LARGEST_OVERLAP: lambda sections: Counter(sections).most_common(1)[
        0
    ][0],
}


def count_tokens_bytewise(encoding, sections, select_section):
    text = "".join(sections)
    char_to_section = [i for i, section in enumerate(sections) for _ in section]
    char_indices = iter(
        [i for i, character in enumerate(text) for _ in character.encode()]
    )
    counts, n_crossing = [0] * len(sections), 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        token_sections = [
            char_to_section[i] for i in sorted({next(char_indices) for _ in token})
        ]
        counts[select_section(token_sections)] += 1
        n_crossing += token_sections[0] != token_sections[-1]
    return counts, n_crossing


@pytest.mark.parametrize("rule", BoundaryPolicy)
def test_token_counts_follow_boundary_policy_for_random_splits(
    spark, tokenizer, library_encoding, rule
):
    rng, cases = Random(2), []
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *(generate_prose(rng, 2) + " internationalization 😀" for _ in range(30)),
    ]:
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=40)), len(text)]
        cases.append(
            [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
        )
    docs_df = create_df(spark, "doc_id bigint, parts array<string>", enumerate(cases))
    for sections, row in zip(
        cases,
        by_id(count_tokens(docs_df, tokenizer, F.col("parts"), rule)),
        strict=True,
    ):
        counts, n_crossing = count_tokens_bytewise(
            library_encoding, sections, SECTION_SELECTORS[rule]
        )
        assert [section["n_tokens"] for section in row["sections"]] == counts
        assert (row["n_tokens"], row["n_crossing"]) == (sum(counts), n_crossing)


def test_token_spanning_fields_counts_once_and_null_fields_count_zero(spark, tokenizer):
    docs_df = create_df(
        spark,
        "doc_id bigint, a string, b string, c string",
        [(1, "he", None, "llo"), (2, None, None, None)],
    )
    rows = by_id(count_tokens(docs_df, tokenizer, fields("a", "b", "c", separator="")))
    assert [
        [tuple(section.values()) for section in row["sections"]] for row in rows
    ] == [
        [(0, 2, 0), (2, 2, 0), (2, 5, 1)],
        [(0, 0, 0), (0, 0, 0), (0, 0, 0)],
    ]


@pytest.mark.parametrize(
    ("cut", "ends"), [(paragraphs, [1, 12, 17]), (sentences, [1, 6, 12, 17])]
)
def test_sections_cover_entire_text(spark, tokenizer, library_encoding, cut, ends):
    texts = ["\nOne. Two.\n\nThree", *EDGE_CASE_TEXTS, generate_prose(Random(3), 3000)]
    rows = by_id(count_tokens(documents(spark, texts), tokenizer, cut()))
    assert [section["end"] for section in rows[0]["sections"]] == ends
    assert rows[1]["sections"] == rows[2]["sections"] == []
    assert [row["n_tokens"] for row in rows] == [
        len(library_encoding.encode_ordinary(text or "")) for text in texts
    ]
