import hashlib
import re
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendhouse.llm import queries
from lendhouse.llm.frames import read_table
from lendhouse.llm.pii import find_personal_data, redact_personal_data
from lendhouse.llm.pii_examples import generate_labelled_sentences
from lendhouse.llm.pii_patterns import BASE_KINDS, find_pattern_spans
from lendhouse.llm.pii_tagger import default_tagger
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, generate_prose

# All names, addresses, numbers and credentials in this file are synthetic test data.
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "@",
    "b.c",
    ".",
    "_",
    " ",
    "-",
    "+1",
    "(",
    "0",
    "25",
    "256",
    "1.2",
    "4111 1111",
    "11111111",
    "٣",
]


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize(
    "text", ["a" * 10**6 + "@", "7" * 10**6, "1." * 10**5 + "0" * 10**4, "@b.c" * 10**5]
)
def test_pattern_search_avoids_quadratic_time_on_repetitive_input(text):
    start_time = time.process_time()
    find_pattern_spans(text)
    assert time.process_time() - start_time < 5


def test_tagger_precision_and_recall_on_held_out_sentences():
    n_predicted = n_expected = n_correct = 0
    for text, spans in generate_labelled_sentences(1000, seed=99):
        tagged = set(default_tagger().spans(text))
        n_predicted = n_predicted + len(tagged)
        n_expected = n_expected + len(spans)
        n_correct = n_correct + len(tagged & set(spans))
    assert n_correct / n_predicted > 0.97 and n_correct / n_expected > 0.97


@pytest.mark.parametrize(
    ("text", "entities"),
    [
        ("Please ask Dr. Alma Quill about it.", [("person", "Alma Quill")]),
        (
            "She moved to 42 Linden Grove Road last spring.",
            [("address", "42 Linden Grove Road")],
        ),
        (
            "He was born on 3 May 1984 in town, and left on 9 May 2004 for good.",
            [("birthdate", "3 May 1984")],
        ),
        (
            "Write to quill [at] example [dot] org today.",
            [("mailbox", "quill [at] example [dot] org")],
        ),
        (
            "Ring (202) 555-0147 or quote 900-12-3456 there.",
            [("telephone", "(202) 555-0147"), ("identity", "900-12-3456")],
        ),
        ('Set password = "tulip77" first.', [("secret", "tulip77")]),
        ("Version 2.0 came out in 2019 and cost $120.50, or 15% more.", []),
        ("Licensed under the Apache License, Version 2.0.", []),
        ("The Top 10 Best Movies are the key to Windows 10 Home Edition.", []),
        ("Order 123456789 holds item42 w8271 w33432 w15455 w64937 a123 b456.", []),
    ],
)
def test_tagger_detects_entity_types_and_boundaries(text, entities):
    assert [
        (kind, text[start:end]) for kind, start, end in default_tagger().spans(text)
    ] == entities


@pytest.mark.parametrize(
    ("setting", "kind", "value"),
    [
        ("Please ask Dr. {} about it.", "person", "Alma Rose Quill"),
        ("Please ask Mrs. {} about it.", "person", "Alma-Rose Quill"),
        ('Set password = "{}" first.', "secret", "tulipgarden"),
    ],
)
def test_tagger_detects_full_span_of_long_names_and_alphabetic_secrets(
    setting, kind, value
):
    text = setting.format(value)
    assert [
        (label, text[start:end]) for label, start, end in default_tagger().spans(text)
    ] == [(kind, value)]


def test_tagger_generalizes_to_unseen_entity_shapes():
    assert list(default_tagger().spans("Please ask Dr. Quill-Marsh about it.")) == [
        ("person", 15, 26)
    ]


def test_tagger_detects_all_entities_in_single_long_region():
    assert (
        len(list(default_tagger().spans("so call (202) 555-0147 and then " * 700)))
        == 700
    )


def test_combines_tagger_and_pattern_spans_and_preserves_overlaps(spark):
    text = "😀 +3 7828 2246 3100 05, a@b.example and 1234567812345678 too"
    spans = by_id(find_personal_data(documents(spark, [text]), default_tagger()))[0][
        "pii_spans"
    ]
    assert [
        tuple(span.values()) for span in spans if span["kind"] in BASE_KINDS
    ] == reference_pii_spans(text)
    assert [span["kind"] for span in spans] == ["phone", "card", "email", "account"]


def test_redaction_masks_pii_and_preserves_clean_text(spark):
    clean = [*EDGE_CASE_TEXTS, generate_prose(Random(10), 2000)]
    texts = [
        "Ring +3 7828 2246 3100 05 or mail a@b.example from 10.0.0.7 now",
        f"{clean[-1]} a@b.example",
        *clean,
    ]
    masked = [
        row["text"]
        for row in by_id(
            redact_personal_data(documents(spark, texts), default_tagger())
        )
    ]
    assert masked == [
        "Ring [PHONE] or mail [EMAIL] from [IP] now",
        f"{clean[-1]} [EMAIL]",
        *clean,
    ]


def test_pii_report_matches_reference_without_false_positives(spark, medium_dir):
    docs = by_id(read_table(spark, medium_dir, "documents"))
    for doc, row in zip(
        docs, by_id(queries.personal_data(spark, medium_dir)), strict=True
    ):
        spans = reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == [
            [s[0] for s in spans].count(kind) for kind in BASE_KINDS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            spans or re.search("[0-9a-f]{16}", doc["text"])
        )
