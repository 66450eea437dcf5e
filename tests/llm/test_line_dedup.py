from random import Random

from pyspark.sql import functions as F

from lendhouse.llm import frames, queries
from lendhouse.llm.line_dedup import DedupUnit, remove_repeated_units
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_prose,
    generate_sentence,
    create_documents_df,
    words,
)

LINE = "A line that is long enough to be compared."


def collect_kept_texts(deduped_df):
    return [row["kept_text"] for row in by_id(deduped_df)]


def test_keeps_first_occurrences_matching_sequential_reference(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "FEW_ROWS", 20)
    rng = Random(6)
    line_pool = [*[LINE] * 30, *(generate_sentence(rng) for _ in range(60)), "", "Yes."]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(80)]
    first_occurrences, expected = {}, []
    for doc_id, text in enumerate(texts):
        kept_text, removed_spans, start = "", [], 0
        for line in text.splitlines(keepends=True):
            first = first_occurrences.setdefault(line.strip(), (doc_id, start))
            if len(line.strip()) < 30 or first == (doc_id, start):
                kept_text += line
            else:
                removed_spans.append((start, start + len(line), *first))
            start += len(line)
        expected.append(
            (kept_text, removed_spans, len(removed_spans), len(text) - len(kept_text))
        )

    rows = by_id(
        remove_repeated_units(
            documents(spark, texts).repartition(3), passage_words=None
        )
    )
    spans = [[tuple(span.values()) for span in row["removed"]] for row in rows]
    actual = [
        (row["kept_text"], row_spans, row["n_spans"], row["n_removed_chars"])
        for row, row_spans in zip(rows, spans)
    ]
    assert actual == expected


def test_normalizes_case_whitespace_and_width_and_reports_character_offsets(spark):
    unnormalized_line = "  ａ LINE that\tis long enough to be compared. \r"
    first, second = by_id(
        remove_repeated_units(
            documents(spark, [LINE, f"😀é\n{unnormalized_line}\nEnd"])
        )
    )
    assert (first["kept_text"], second["kept_text"]) == (LINE, "😀é\nEnd")
    assert second["removed"] == [
        {
            "start": 3,
            "end": 4 + len(unnormalized_line),
            "first_doc_id": 0,
            "first_start": 0,
        }
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = [f"{LINE}\nSecond line.", f"Intro\n \n{LINE} Second\nline.\n\n\n{LINE}"]
    deduped_df = remove_repeated_units(documents(spark, texts), DedupUnit.PARAGRAPH)
    assert collect_kept_texts(deduped_df) == [texts[0], f"Intro\n \n{LINE}"]


def test_removes_duplicate_passage_within_line_and_preserves_surrounding_text(spark):
    rng, cases = Random(21), []
    for length in [25, 50, 51, 120] * 10:
        passage = words(rng, length)
        for separator in (" ", " \t"):
            prefix = f"😀 {generate_sentence(rng, 40)} a{len(cases)} "
            suffix = f" z{len(cases)} {generate_prose(rng)}"
            cases.append((prefix, separator.join(passage), suffix))
    rows = by_id(remove_repeated_units(documents(spark, map("".join, cases))))
    assert all(row["kept_text"] == row["text"] for row in rows[::2] + rows[1::8])
    for n in (n for n in range(1, len(rows), 2) if n % 8 > 1):
        (prefix, passage, suffix), (span,) = cases[n], rows[n]["removed"]
        removed_words = rows[n]["text"][span["start"] : span["end"]].split()
        assert rows[n]["kept_text"].startswith(prefix) and rows[n][
            "kept_text"
        ].endswith(suffix)
        assert (
            len(removed_words) >= max(26, len(passage.split()) - 48)
            and span["first_doc_id"] == n - 1
        )
        assert (
            rows[n - 1]["text"][span["first_start"] :].split()[: len(removed_words)]
            == removed_words
        )


def test_long_repetitive_text_keeps_only_prefix_and_suffix(spark):
    assert collect_kept_texts(
        remove_repeated_units(documents(spark, ["la " * 20_000]))
    )[0].split() == ["la"] * (26 + 24)


def test_priority_takes_precedence_over_doc_id_with_nulls_last(spark):
    priority = F.get(
        F.array(F.lit(None), F.lit(2), F.lit(1), F.lit(1)), F.col("doc_id").cast("int")
    )
    assert collect_kept_texts(
        remove_repeated_units(documents(spark, [LINE] * 4), priority=priority)
    ) == ["", "", LINE, ""]


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    deduped_df = remove_repeated_units(
        create_documents_df(
            spark, [(None, LINE), (7, LINE), (7, LINE), (8, LINE), (8, LINE)]
        )
    )
    assert collect_kept_texts(deduped_df) == [LINE, LINE, "", "", ""]


def test_edge_case_texts_are_unchanged(spark):
    assert collect_kept_texts(
        remove_repeated_units(documents(spark, EDGE_CASE_TEXTS))
    ) == [text or "" for text in EDGE_CASE_TEXTS]


def test_repeated_lines_query_removes_short_duplicates_and_keeps_blank_lines(
    spark, tmp_path
):
    # The licence lines are synthetic test data.
    texts = [
        "One\n\nAll rights reserved.\n \n*\n",
        "Two\n\nall rights reserved.\n \n*\nEnd\nTwo",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_kept_texts(queries.repeated_lines(spark, str(tmp_path))) == [
        texts[0],
        "Two\n\n \nEnd\n",
    ]
