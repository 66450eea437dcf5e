import re
from collections import Counter
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendhouse.llm.frames import read_table
from lendhouse.llm.line_quality import LineModel, assess_quality, fit_line_model
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_prose, words
from tests.support.frames import create_df, collect_sorted_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_counts(text):
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(tokens) < 50 or 2 * num_repeated > len(tokens)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels").filter("doc_id % 2 = 0")
    return fit_line_model(read_table(spark, medium_dir, "documents"), labels)


def test_quality_counts_match_python_reference(spark):
    rng = Random(11)
    fragments = [
        "a",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    distinct_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:15] + distinct_words[:45],
        distinct_words[:15] + distinct_words[:44],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)),
    ]
    texts += [
        *map(" ".join, boundary_cases),
        "a b c",
        "a b c",
        generate_prose(rng, 4000),
    ]
    rows = by_id(assess_quality(documents(spark, texts), LineModel()))
    assert [tuple(row[name] for name in COUNTS) for row in rows] == [
        reference_quality_counts(text or "") for text in texts
    ]
    assert not any(row["kept"] for row in rows if row["base_failed"])


def test_handles_batch_with_no_words(spark):
    rows = by_id(assess_quality(documents(spark, [None, "", " \n"]), LineModel()))
    assert [
        (row["content_share"], row["boilerplate_lines"], row["kept"]) for row in rows
    ] == [(0, [], False)] * 3


@given(
    st.lists(st.integers(-5, 5), max_size=7),
    st.tuples(*[st.tuples(st.integers(-3, 3), st.integers(-3, 3))] * 2),
)
def test_decode_matches_best_brute_force_score(scores, transitions):
    def score_labelling(labels):
        transition_score = sum(
            transitions[prev][curr] for prev, curr in zip(labels, labels[1:])
        )
        return transition_score + sum(
            score * label for score, label in zip(scores, labels, strict=True)
        )

    best_score = max(map(score_labelling, product((0, 1), repeat=len(scores))))
    assert (
        score_labelling(LineModel(transitions=transitions).decode(scores)) == best_score
    )


def test_low_confidence_line_takes_label_of_adjacent_lines():
    assert LineModel().decode([5, -1, 5, -5, 1, -5]) == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("is_fitted", [False, True])
def test_content_share_determines_whether_document_is_kept(spark, fitted, is_fitted):
    rng = Random(12)
    menus = [" | ".join(words(rng, 12)).title() for _ in range(30)]
    article = "\n".join(
        [menus[0], "", generate_prose(rng, 5), "Copyright 2020. All rights reserved."]
    )
    mostly_menus = "\n".join([*menus[:6], generate_prose(rng, 4), *menus[6:]])
    rows = by_id(
        assess_quality(
            documents(spark, [article, mostly_menus]),
            fitted if is_fitted else LineModel(),
        )
    )
    assert [row["boilerplate_lines"] for row in rows] == [
        [0, 7],
        [*range(6), *range(10, 34)],
    ]
    assert [(row["base_failed"], row["kept"]) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_predictions_agree_with_held_out_labels(spark, medium_dir, fitted):
    held_out_df = read_table(spark, medium_dir, "labels").filter("doc_id % 2 = 1")
    predictions_df = assess_quality(
        read_table(spark, medium_dir, "documents"), fitted
    ).join(held_out_df, "doc_id")
    confusion_matrix = Counter(
        collect_sorted_rows(predictions_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 1), (1, 0), (1, 1), (2, None), (None, 0)]]
)
def test_fit_falls_back_to_prior_without_both_classes(spark, labels):
    docs = documents(spark, [generate_prose(Random(n)) for n in range(3)])
    assert (
        fit_line_model(docs, create_df(spark, "doc_id bigint, quality int", labels))
        == LineModel()
    )
