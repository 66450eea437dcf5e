from collections import Counter
from random import Random

import corpus_pipeline
from lendhouse.llm.frames import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    apply_random_edits,
    generate_prose,
    words,
)
from tests.support.frames import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, slot string"


def write_data_folder(spark, data_dir, rows):
    full_rows = [
        (doc_id, text, None, source, None, "mine", "mine")
        for doc_id, text, source in rows
    ]
    create_df(spark, SCHEMA, full_rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_encoding):
    rng = Random(20)
    clean_rows = [
        (n, generate_prose(rng, 8), "large" if n >= 10 else ["small", None][n % 2])
        for n in range(58)
    ]
    # The email address is synthetic test data.
    pii_row = (
        60,
        f"{generate_prose(rng, 8)} Write to someone@example.org soon.",
        "small",
    )
    null_id_row = (None, generate_prose(rng, 2000), None)
    duplicates = [
        clean_rows[0],
        (70, clean_rows[1][1], "small"),
        (71, apply_random_edits(rng, clean_rows[2][1], 2), "small"),
    ]
    low_quality_rows = [
        (80 + n, text, "small")
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, " | ".join(words(rng, 200)), "la " * 99]
        )
    ]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*low_quality_rows, *duplicates, pii_row, null_id_row, *clean_rows],
    )

    tokenized = by_id(corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")))
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    filtered, deduplicated, redacted, mixed = map(by_id, stage_dfs)
    assert [row["doc_id"] for row in filtered] == [0, *range(58), 60, 70, 71, None]
    assert [row["doc_id"] for row in deduplicated] == [*range(58), 60, None]
    expected_texts = [
        row["text"].replace("someone@example.org", "[EMAIL]") for row in deduplicated
    ]
    assert [row["text"] for row in redacted] == expected_texts
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == row["slot"] == "mine"
        for row in mixed
    )
    # With source weights of 30, 6 and 6, the second period fills three slots before a small source is scheduled.
    assert Counter(row["source"] for row in mixed) == {"large": 33, "small": 6, None: 6}
    assert [library_encoding.decode(row["token_ids"]) for row in tokenized] == [
        row["text"] for row in mixed
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
