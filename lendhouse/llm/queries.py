"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.llm import bpe
from lendhouse.llm.frames import read_table
from lendhouse.llm.jaccard_join import find_similarity_groups
from lendhouse.llm.language_id import fit_identifier, identify_language
from lendhouse.llm.line_dedup import remove_repeated_units
from lendhouse.llm.line_quality import LineModel, assess_quality, fit_line_model
from lendhouse.llm.mixing import schedule_sources, compute_tempered_weights
from lendhouse.llm.partenum import SimilarityConfig
from lendhouse.llm.pii import find_personal_data
from lendhouse.llm.pii_patterns import BASE_KINDS
from lendhouse.llm.pii_tagger import default_tagger
from lendhouse.llm.suffix_dedup import remove_repeated_strings
from lendhouse.llm.token_counts import count_tokens, sentences
from lendhouse.llm.top_k import top_inner_products
from lendhouse.sources.files import Folder


def token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document, in total and per sentence."""
    docs = read_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, bpe.Tokenizer.from_file(ranks_file), sentences())
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "sections")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, at a Jaccard threshold of 0.85 on 4-word shingles."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-blank lines and passages, keeping the first occurrence and reporting the removed spans."""
    deduped_df = remove_repeated_units(
        read_table(spark, data_dir, "documents"), min_chars=1
    )
    return deduped_df.select(
        "doc_id", "n_spans", "n_removed_chars", "removed", "kept_text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched PII spans, plus a list of all its PII spans."""
    pii_df = find_personal_data(
        read_table(spark, data_dir, "documents"), default_tagger()
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("pii_spans")).alias("spans"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings, returning per-document removal counts and a digest of the remainder."""
    deduped_df = remove_repeated_strings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_spans = F.size("removed").cast("long")
    digest = F.sha2("kept", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    quality_df = assess_quality(
        read_table(spark, data_dir, "documents"), folder_line_model(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids (as little-endian 32-bit integers) and of the decoded bytes."""
    round_trip_df = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.from_file(ranks_file)
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training for evaluation."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions_df = identify_language(
        docs, fit_identifier(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in an even interleaving of the sources, downweighting the largest ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_tempered_weights(docs)).drop("epoch")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def folder_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    """Fit a line classifier on the `documents` and `labels` tables, or return the default if there are no labels."""
    if not Folder(spark, data_dir).exists("labels.parquet"):
        return LineModel()
    return fit_line_model(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
