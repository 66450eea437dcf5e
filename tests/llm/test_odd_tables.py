"""Edge-case tests shared by all document operators: empty input, duplicate rows and column name collisions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from lendhouse.llm import bpe
from lendhouse.llm.jaccard_join import drop_near_duplicates
from lendhouse.llm.language_id import fit_identifier, identify_language
from lendhouse.llm.line_dedup import remove_repeated_units
from lendhouse.llm.line_quality import LineModel, assess_quality
from lendhouse.llm.mixing import schedule_sources, compute_tempered_weights
from lendhouse.llm.pii import find_personal_data
from lendhouse.llm.pii_tagger import default_tagger
from lendhouse.llm.suffix_dedup import remove_repeated_strings
from lendhouse.llm.token_counts import count_tokens, paragraphs
from tests.llm.corpus import generate_prose
from tests.support.frames import create_df

SCHEMA = "doc_id bigint, text binary, lang string, source string"

# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "sections": lambda docs: count_tokens(
        docs, bpe.Tokenizer.from_file(), paragraphs()
    ),
    "token_ids": lambda docs: bpe.encode(docs, bpe.Tokenizer.from_file()),
    "decoded": lambda docs: bpe.round_trip(docs, bpe.Tokenizer.from_file()),
    "kept_text": remove_repeated_units,
    "removed": remove_repeated_strings,
    "pii_spans": lambda docs: find_personal_data(docs, default_tagger()),
    "kept": lambda docs: assess_quality(docs, LineModel()),
    "score": lambda docs: identify_language(docs, fit_identifier(docs)),
    "slot": lambda docs: schedule_sources(docs, compute_tempered_weights(docs)),
}
INTERNAL_COLUMN_NAMES = (
    "text_hash",
    "start",
    "end",
    "digest",
    "owner",
    "row",
    "rank",
    "count",
    "document",
    "draw",
    "a.b c",
)


def create_edge_case_documents(spark, *extra_columns):
    text = generate_prose(Random(19)).encode()
    rows = [
        (1, text, "aa", "a"),
        (1, text, "aa", "a"),
        (None, None, None, None),
        (2, b"not \xff UTF-8", "aa", "b"),
    ]
    docs = create_df(spark, SCHEMA, rows).withColumn(
        "text", F.col("text").cast("string")
    )
    return docs.withColumns(
        dict.fromkeys(extra_columns, F.create_map(F.lit("mine"), F.lit(1)))
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result(spark, added):
    result_df = OPERATORS[added](create_edge_case_documents(spark).limit(0))
    assert added in result_df.columns and result_df.collect() == []


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_rows_and_passthrough_columns_and_overwrites_output_column(
    spark, added
):
    result_df = OPERATORS[added](
        create_edge_case_documents(spark, *INTERNAL_COLUMN_NAMES, added)
    )
    rows = result_df.drop("text").collect()
    assert len(rows) == 4 and len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == {"mine": 1} != row[added]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
    )


def test_drop_near_duplicates_preserves_passthrough_columns(spark):
    docs = create_edge_case_documents(spark, *INTERNAL_COLUMN_NAMES, "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and deduped_df.count() == 3
