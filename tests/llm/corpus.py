"""Helpers for generating small synthetic text corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import create_df

SYLLABLES = (
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "ra",
    "si",
    "to",
    "ve",
    "zu",
    "an",
    "el",
    "or",
    "ust",
    "ém",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "İß 😀 \x00 \x1c\x85\xa0  日本語 é",
    "a" * 3000,
)


def words(rng: Random, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_sentence(rng: Random, num_words: int = 15) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def generate_prose(rng: Random, num_lines: int = 4) -> str:
    return "\n".join(
        " ".join(generate_sentence(rng) for _ in range(rng.randint(1, 4)))
        for _ in range(num_lines)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(
            rng, rng.randint(len(tokens) == 1, 1)
        )
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def by_id(rows: DataFrame) -> list[dict]:
    """Collect the rows as dicts sorted by `doc_id`, with nulls last."""
    return rows.toArrow().sort_by("doc_id").to_pylist()
