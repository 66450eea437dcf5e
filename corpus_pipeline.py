"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's output. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm import bpe
from lendhouse.llm.frames import read_table
from lendhouse.llm.jaccard_join import drop_near_duplicates
from lendhouse.llm.line_quality import drop_low_quality
from lendhouse.llm.mixing import mix_sources, compute_tempered_weights
from lendhouse.llm.partenum import SimilarityConfig
from lendhouse.llm.pii import redact_personal_data
from lendhouse.llm.pii_tagger import default_tagger
from lendhouse.llm.queries import folder_line_model
from lendhouse.session import build_session
from lendhouse.sources.scratch import resolve_output_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs, folder_line_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars` from the redacted text."""
    return redact_personal_data(docs, default_tagger()).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to their target weights and interleave all sources evenly.

    Each output file is a contiguous slice of the mix, so the weights hold regardless of file read order.
    """
    return mix_sources(docs, compute_tempered_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs. Null text produces no tokens."""
    return bpe.encode(docs, bpe.Tokenizer.from_file()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output to a new table in `output_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(output_root, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with documents.parquet and, if there are any, labels.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    with build_session() as session:
        run(session, arguments.data_dir, arguments.output_dir)
