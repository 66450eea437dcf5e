import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendhouse.llm import kneser_ney, queries
from lendhouse.llm.frames import read_table
from lendhouse.llm.kneser_ney import ALPHABET_SIZE, CharacterModel, iter_ngram_blocks
from lendhouse.llm.language_id import fit_identifier, identify_language
from tests.llm.corpus import by_id, documents, words
from tests.support.frames import create_df

LANGUAGES = {
    "aa": ("ba", "ke", "lo", "mi", "ra"),
    "bb": ("ab", "ek", "ol", "im", "ra"),
    "cc": ("ды", "ко", "ру"),
}
SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(rng, language, num_words=60):
    return " ".join(words(rng, num_words, LANGUAGES[language]))


def count_ngrams(texts, order=3):
    return Counter(
        "".join(map(chr, block.grams[n]))
        for block in iter_ngram_blocks(texts, order)
        for n in block.gram
    )


def ngrams_to_array(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(13)
    rows = [
        (n, generate_text(rng, language), language)
        for n, language in enumerate(rng.choices(list(LANGUAGES), k=3000))
    ]
    return create_df(
        spark, SCHEMA, [*rows, (None, "xyz", None), (1, None, "dd"), (2, "1 2 3", "ee")]
    )


def test_probabilities_match_reference_and_sum_to_one():
    counts = count_ngrams([generate_text(Random(14), "aa", 15)])
    model = CharacterModel(ngrams_to_array(counts), np.array(list(counts.values())))
    seen_chars = sorted({ngram[-1] for ngram in counts})
    for context in ("ba", "a ", "\0\0", "zb", "zz"):
        ngrams = [context + character for character in (*seen_chars, "ж")]
        probabilities = model.probabilities(ngrams_to_array(ngrams))
        assert probabilities == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams], rel=1e-9
        )
        assert probabilities[:-1].sum() + probabilities[-1] * (
            ALPHABET_SIZE - len(seen_chars)
        ) == pytest.approx(1)


def test_ngrams_respect_text_boundaries_regardless_of_block_size(monkeypatch):
    texts = ["Ab, 12 c", "", "?", "D"]
    expected = Counter(["\0\0a", "\0ab", "ab ", "b c", " c ", "\0\0d", "\0d "])
    assert count_ngrams(texts) == expected
    monkeypatch.setattr(kneser_ney, "_POSITIONS_AT_ONCE", 2)
    assert count_ngrams(texts) == expected


def test_identifies_known_languages_and_rejects_unknown_ones(spark, training):
    rng = Random(15)
    true_labels = rng.choices(list(LANGUAGES), k=300)
    unknown_language_texts = [
        " ".join(words(rng, 60, syllables))
        for syllables in (("αβ", "γο"), ("bo", "ki", "la", "me"))
    ]
    mixed_language_text = (
        generate_text(rng, "aa", 30_000) + " " + generate_text(rng, "bb", 200_000)
    )
    texts = [
        *(generate_text(rng, language) for language in true_labels),
        *unknown_language_texts,
        mixed_language_text,
        None,
        "",
        "12 ?! ́",
    ]
    rows = by_id(identify_language(documents(spark, texts), fit_identifier(training)))
    assert [row["lang_pred"] for row in rows[:300]] == true_labels
    assert sum(row["rejected"] for row in rows[:300]) < 15
    assert all(
        row["rejected"] and row["score"] < 0.5 and row["lang_pred"] in LANGUAGES
        for row in rows[300:302]
    )
    assert rows[302]["lang_pred"] == "bb"
    assert [(row["lang_pred"], row["score"]) for row in rows[303:]] == [("und", 0)] * 3
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_calibration_deduplicates_texts(training):
    duplicates_df = (
        training.filter("doc_id < 100")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), 15)))
        .drop("copy")
    )
    baseline, with_duplicates = (
        fit_identifier(docs).languages
        for docs in (training, training.union(duplicates_df))
    )
    assert len(with_duplicates.excesses) == len(baseline.excesses) > 0


def test_identifies_languages_when_models_are_too_large_to_broadcast(spark, training):
    docs = documents(
        spark, [generate_text(Random(16), language) for language in LANGUAGES]
    )
    predictions_df = identify_language(docs, fit_identifier(training, max_ngrams=150))
    assert [row["lang_pred"] for row in by_id(predictions_df)] == list(LANGUAGES)


def test_broadcast_threshold_does_not_affect_predictions(spark, training):
    rng = Random(17)
    texts = [
        generate_text(rng, language, length)
        for language in LANGUAGES
        for length in (1, 5, 60)
    ]
    docs = documents(spark, [*texts, texts[0], "bo ki la me αβ 𐐷", None, "", "12 ?!"])
    broadcast_rows, joined_rows = (
        by_id(identify_language(docs, fit_identifier(training, max_ngrams=n)))
        for n in (10**6, 150)
    )
    for actual, expected in zip(joined_rows, broadcast_rows, strict=True):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected.items()
            if isinstance(value, float)
        }
        assert actual == expected | approx_floats


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "same", "zz"), (2, "same", "mm")], "mm")]
)
def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(
    spark, rows, expected
):
    identifier = fit_identifier(create_df(spark, SCHEMA, rows))
    assert (
        by_id(identify_language(documents(spark, ["same"]), identifier))[0]["lang_pred"]
        == expected
    )


def test_language_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = by_id(read_table(spark, medium_dir, "documents"))
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs]
    masked_rows = [
        (doc["doc_id"], doc["text"], "leak" if is_held_out else doc["lang"])
        for doc, is_held_out in zip(docs, held_out)
    ]
    create_df(spark, SCHEMA, masked_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = by_id(queries.document_languages(spark, str(tmp_path)))
    assert [row["held_out"] for row in rows] == held_out
    num_correct = sum(
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs)
        if row["held_out"]
    )
    assert num_correct / sum(held_out) > 0.97 and "leak" not in {
        row["lang_pred"] for row in rows
    }
