"""The `kneser_ney` character n-gram models stored as Spark tables, for models too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.frames import settle, temp_column_name, sanitized_text
from lendhouse.llm.kneser_ney import ALPHABET_SIZE, iter_ngram_blocks
from lendhouse.llm.workers import iter_text_chunks

_CHARACTER_BYTES = 4


class StoredModels:
    """One unpruned model per language, built from a table of `lang`, packed `gram` and count `n`.

    The tables are stored in the shared directory until the enclosing `scratch_scope` or the application ends.
    """

    def __init__(self, counts: DataFrame, languages: Sequence[str], order: int) -> None:
        self._n_languages = len(languages)
        self._order = order
        self._orders: list[tuple[DataFrame, DataFrame]] = []
        lang_idx = (
            F.array_position(F.lit(list(languages)), F.col("lang")).cast("int") - 1
        )
        counts = counts.select(lang_idx.alias("lang"), "gram", "n")
        n = F.col("n")
        discount = F.col("discount")
        n1, n2 = F.count_if(n == 1), F.count_if(n == 2)
        discount_estimate = (
            F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2))
            .otherwise(0.75)
            .alias("discount")
        )
        for length in range(order, 0, -1):
            discounts = F.broadcast(counts.groupBy("lang").agg(discount_estimate))
            ngrams = counts.withColumn("context", _slice_ngram(0, length - 1))
            contexts = ngrams.groupBy("lang", "context").agg(
                F.sum(n).alias("total"), F.count(n).alias("followers")
            )
            contexts = contexts.join(discounts, "lang")
            discounted_df = _build_language_map(
                ngrams.join(contexts, ["lang", "context"]), "gram", "own", n - discount
            )
            self._orders.insert(
                0,
                (
                    discounted_df,
                    _build_language_map(
                        contexts, "context", "left", discount * F.col("followers")
                    ),
                ),
            )
            if length > 1:
                counts = settle(
                    counts.groupBy(
                        "lang", _slice_ngram(1, length - 1).alias("gram")
                    ).agg(F.count(n).alias("n"))
                )

    def with_entropies(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add the struct `output_col` with each text's `entropies` (bits per character) and `length` (at least 1)."""
        digest = F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32))
        join_key = temp_column_name()
        texts = docs.select(
            digest.alias("digest"), sanitized_text().alias("text")
        ).distinct()
        count_ngrams = partial(_count_ngrams_per_text, order=self._order)
        counts_df = settle(
            texts.mapInArrow(count_ngrams, "digest binary, gram binary, n long")
        )
        scored_df = counts_df.join(
            self._probabilities(settle(counts_df.select("gram").distinct())), "gram"
        )
        total_bits = (
            F.sum(-F.log2(F.col("chances")[lang_idx]) * F.col("n"))
            for lang_idx in range(self._n_languages)
        )
        length = F.sum("n").cast("double")
        stats = F.struct(
            F.array(*(bits / length for bits in total_bits)).alias("entropies"),
            length.alias("length"),
        )
        stats_df = settle(
            scored_df.groupBy(F.col("digest").alias(join_key)).agg(
                stats.alias(output_col)
            )
        )
        default = F.struct(
            F.array_repeat(F.lit(0.0), self._n_languages).alias("entropies"),
            F.lit(1.0).alias("length"),
        )
        return (
            docs.join(stats_df, digest == F.col(join_key), "left")
            .withColumn(output_col, F.coalesce(output_col, default))
            .drop(join_key)
        )

    def _probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each `gram` with its per-language probabilities in `chances`.

        Skew is bounded because no join key has more rows than there are distinct characters.
        """

        def interpolate(lower_order_prob: Column, lang_idx: Column) -> Column:
            discounted_prob = F.try_element_at("own", lang_idx)
            backoff_weight = F.try_element_at("left", lang_idx)
            return (
                F.coalesce(discounted_prob, F.lit(0.0))
                + F.coalesce(backoff_weight, F.lit(1.0)) * lower_order_prob
            )

        uniform = F.array_repeat(F.lit(1 / ALPHABET_SIZE), self._n_languages)
        probs_df = ngrams.sparkSession.range(1).select(
            F.lit(b"").alias("gram"), uniform.alias("chances")
        )
        for length, (discounted_df, backoff_df) in enumerate(self._orders, 1):
            suffixes_df = ngrams.select(
                _slice_ngram(self._order - length, length).alias("gram")
            ).distinct()
            probs_df = (
                suffixes_df.withColumns(
                    {
                        "context": _slice_ngram(0, length - 1),
                        "shorter": _slice_ngram(1, length - 1),
                    }
                )
                .join(probs_df.withColumnRenamed("gram", "shorter"), "shorter")
                .join(backoff_df, "context", "left")
                .join(discounted_df, "gram", "left")
                .select("gram", F.transform("chances", interpolate).alias("chances"))
            )
        return settle(probs_df)


def pack_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Pack each row of code points into a single binary value."""
    arrow_type = pa.binary(_CHARACTER_BYTES * ngrams.shape[1])
    return pa.Array.from_buffers(
        arrow_type, len(ngrams), [None, pa.py_buffer(ngrams.tobytes())]
    ).cast(pa.binary())


def _slice_ngram(start: int, n_chars: int) -> Column:
    return F.substring("gram", _CHARACTER_BYTES * start + 1, _CHARACTER_BYTES * n_chars)


def _build_language_map(
    df: DataFrame, key_col: str, output_col: str, numerator: Column
) -> DataFrame:
    """Group by `key_col` and build `output_col`, a map from language to `numerator` over the context's `total`."""
    language_map = F.map_from_entries(
        F.collect_list(F.struct("lang", numerator / F.col("total")))
    )
    return settle(df.groupBy(key_col).agg(language_map.alias(output_col)))


def _count_ngrams_per_text(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for block in iter_ngram_blocks(chunk["text"].to_pylist(), order):
            pairs, counts = np.unique(
                block.text.astype(np.int64) * len(block.grams) + block.gram,
                return_counts=True,
            )
            text_idx, ngram_idx = np.divmod(pairs, len(block.grams))
            digests = chunk["digest"].take(text_idx)
            yield pa.record_batch(
                {
                    "digest": digests,
                    "gram": pack_ngrams(block.grams[ngram_idx]),
                    "n": counts,
                }
            )
