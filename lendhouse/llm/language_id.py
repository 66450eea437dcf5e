"""Language identification: pick the language whose character model gives the lowest cross-entropy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.frames import (
    hash_sample,
    settle,
    temp_column_name,
    sanitized_text,
    with_struct_fields,
)
from lendhouse.llm.kneser_ney import CharacterModel, iter_ngram_blocks
from lendhouse.llm.stored_models import StoredModels, pack_ngrams
from lendhouse.llm.workers import (
    apply_chunked_udf,
    concatenate_texts,
    ship_library,
    iter_text_chunks,
)

UNDETERMINED = "und"

# One in this many training texts is held out for calibration and scored by models trained without it.
_CALIBRATION_SHARE = 10
# Below roughly this many characters, sampling noise affects cross-entropy more than differences between texts do.
_STEADY_LENGTH = 200
# Each distinct n-gram of a chunk is looked up once, so large chunks need fewer lookups per character.
_CHUNK_BYTES = 1 << 20

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)


@dataclass(frozen=True)
class LanguageModels:
    """One character model per language, with calibration statistics from held-out texts in that language.

    `usual` is each model's median held-out cross-entropy, and `excesses` holds each held-out text's deviation
    from that median, in ascending order. `sharpness` is the inverse temperature that scales log-likelihoods
    so their softmax is a calibrated probability. A language's model is None if it is stored in Spark tables.
    """

    models: Mapping[str, CharacterModel | None]
    usual: np.ndarray
    excesses: np.ndarray = field(default_factory=lambda: np.empty(0))
    sharpness: float = 1.0

    def cross_entropies(
        self, texts: Sequence[str], order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count (at least 1)."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts))
        for block in iter_ngram_blocks(texts, order):
            lengths += np.bincount(block.text, minlength=len(texts))
            for column, model in zip(bits.T, self.models.values()):
                column -= np.bincount(
                    block.text,
                    np.log2(model.probabilities(block.grams))[block.gram],
                    len(texts),
                )
        lengths = np.maximum(lengths, 1)
        return bits / lengths[:, None], lengths

    def excess(
        self, entropies: np.ndarray, language_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each cross-entropy's deviation from its language's median, scaled down for short texts."""
        return (entropies - self.usual[language_ids]) / np.sqrt(
            1 + _STEADY_LENGTH / lengths
        )

    def log_chances(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log2 probability of each language, assuming the text is in one of them."""
        logits = -self.sharpness * entropies * lengths[:, None]
        return logits - np.logaddexp2.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Calibrated models over n-grams of `order` characters. `stored` holds models too large to broadcast."""

    languages: LanguageModels
    order: int
    stored: StoredModels | None = None

    def predict(
        self, texts: Sequence[str], reject_rate: float, precomputed: tuple | None = None
    ) -> list[tuple]:
        """Return a _PREDICTION_SCHEMA row per text. Stored models need `precomputed` cross-entropies and lengths."""
        labels = list(self.languages.models)
        undetermined_row = (UNDETERMINED, 0.0, None, True)
        if not labels:
            return [undetermined_row] * len(texts)
        entropies, lengths = precomputed or self.languages.cross_entropies(
            texts, self.order
        )
        predicted_ids = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        calibration_excesses = self.languages.excesses
        p_values = 1 - calibration_excesses.searchsorted(
            self.languages.excess(min_entropies, predicted_ids, lengths)
        ) / (len(calibration_excesses) + 1)
        probabilities = np.exp2(
            self.languages.log_chances(entropies, lengths).max(axis=1)
        )
        scores = np.minimum(probabilities, 1) * np.minimum(p_values / reject_rate, 1)
        rows = zip(
            [labels[i] for i in predicted_ids],
            scores.tolist(),
            min_entropies.tolist(),
            (p_values < reject_rate).tolist(),
        )
        return [
            row if any(map(str.isalpha, text)) else undetermined_row
            for text, row in zip(texts, rows)
        ]


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, reject_rate: float = 0.01
) -> DataFrame:
    """Add `lang_pred`, the language with the lowest `cross_entropy` over the whole text, in bits per character.

    A text is `rejected` as likely out of distribution if it fits worse than all but `reject_rate` of the
    calibration texts, which requires at least 1 / `reject_rate` of them. `score`, from 0 to 1, is the
    predicted language's probability among the trained languages, scaled down for rejected texts.

    Ties are broken by language name. A text that is null or has no letters is UNDETERMINED and rejected with
    a score of 0, as is every text if no languages were trained. Predictions depend only on the text.
    """
    if not 0 < reject_rate < 1:
        raise ValueError("reject_rate must lie between 0 and 1")
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(
        replace(identifier, stored=None)
    )

    def predict(texts: pa.Array) -> list[tuple]:
        return broadcast_identifier.value.predict(texts.to_pylist(), reject_rate)

    def predict_from_entropies(chunk: pa.StructArray) -> list[tuple]:
        precomputed = (
            np.array(chunk.field("entropies").to_pylist()),
            chunk.field("length").to_numpy(),
        )
        return broadcast_identifier.value.predict(
            chunk.field("text").to_pylist(), reject_rate, precomputed
        )

    if identifier.stored:
        temp_col = temp_column_name()
        fields = (F.col(temp_col)[name].alias(name) for name in ("entropies", "length"))
        prediction = apply_chunked_udf(
            docs.sparkSession,
            predict_from_entropies,
            _PREDICTION_SCHEMA,
            F.struct(sanitized_text().alias("text"), *fields),
        )
        return with_struct_fields(
            identifier.stored.with_entropies(docs, temp_col), prediction
        ).drop(temp_col)
    return with_struct_fields(
        docs,
        apply_chunked_udf(
            docs.sparkSession,
            predict,
            _PREDICTION_SCHEMA,
            sanitized_text(),
            _CHUNK_BYTES,
        ),
    )


def fit_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 1_000_000,
    max_calibration_rows: int = 20_000,
) -> LanguageIdentifier:
    """Fit a model for each non-null `lang` whose texts contain a letter, using n-gram counts from all its texts.

    N-grams are never pruned. Models with up to `max_ngrams` highest-order n-grams in total (tens of megabytes)
    are broadcast. Larger ones stay in Spark tables and are joined to the texts' n-grams, which gives the
    same results at a far higher cost. Calibration uses at most `max_calibration_rows` texts, sampled by hash.
    They are deduplicated so that a heavily duplicated text cannot skew the rejection threshold.
    """
    ship_library(docs.sparkSession)
    is_holdout = (F.pmod(F.xxhash64("text"), _CALIBRATION_SHARE) == 0).alias(
        "set_aside"
    )
    labelled = docs.dropna(subset=["lang", "text"])
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitized_text().alias("text"), is_holdout
    )
    partial_counts = labelled.mapInArrow(
        partial(_count, order=order), "lang string, gram binary, n long, aside long"
    )
    counts = settle(
        partial_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.sum("aside").alias("aside")
        )
    )
    if counts.count() <= max_ngrams:
        final_models, provisional_models = _fit_in_memory_models(counts, order)
        stored_final = stored_provisional = None
    else:
        languages, stored_final, stored_provisional = _fit_stored_models(counts, order)
        final_models = provisional_models = dict.fromkeys(languages)

    uncalibrated = LanguageModels(provisional_models, usual=np.zeros(len(final_models)))
    holdout_docs = labelled.filter(
        F.col("set_aside")
        & F.col("lang").isin(list(final_models))
        & F.col("text").rlike(r"\p{L}")
    )
    calibrated = _calibrate_models(
        uncalibrated, stored_provisional, order, holdout_docs, max_calibration_rows
    )
    return LanguageIdentifier(
        replace(calibrated, models=final_models), order, stored_final
    )


def _count(batches: Iterable[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language and chunk, both in total and for held-out texts."""
    for batch in batches:
        indexed_rows = pa.table(
            {
                "lang": batch["lang"],
                "set_aside": batch["set_aside"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            indexed_rows.group_by(["lang", "set_aside"], False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for chunk in iter_text_chunks(
                [batch.take(group["row_list"])], _CHUNK_BYTES
            ):
                for block in iter_ngram_blocks(chunk["text"].to_pylist(), order):
                    counts = np.bincount(block.gram)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(group["lang"], len(counts)),
                            "gram": pack_ngrams(block.grams),
                            "n": counts,
                            "aside": counts * group["set_aside"],
                        }
                    )


def _fit_in_memory_models(
    counts: DataFrame, order: int
) -> tuple[dict[str, CharacterModel], dict[str, CharacterModel]]:
    """Fit final models on all texts, and provisional models that exclude the held-out texts.

    A language with only held-out texts uses its final model for both.
    """
    table = counts.toArrow()
    final_models = {}
    provisional_models = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_counts = table.filter(pc.field("lang") == language)
        ngrams = (
            concatenate_texts(language_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        train_counts = (
            language_counts["n"].to_numpy() - language_counts["aside"].to_numpy()
        )
        final_models[language] = CharacterModel(ngrams, language_counts["n"].to_numpy())
        provisional_models[language] = (
            CharacterModel(ngrams[train_counts > 0], train_counts[train_counts > 0])
            if train_counts.any()
            else final_models[language]
        )
    return final_models, provisional_models


def _fit_stored_models(
    counts: DataFrame, order: int
) -> tuple[list[str], StoredModels, StoredModels]:
    """Return the sorted language names, and the final and provisional models as Spark tables."""
    train_count = F.col("n") - F.col("aside")
    totals = dict(counts.groupBy("lang").agg(F.sum(train_count)).collect())
    languages = sorted(totals)
    is_holdout_only = F.col("lang").isin(
        [language for language, total in totals.items() if not total]
    )
    provisional_counts = counts.withColumn(
        "n", F.when(is_holdout_only, F.col("n")).otherwise(train_count)
    ).filter("n > 0")
    return (
        languages,
        StoredModels(counts, languages, order),
        StoredModels(provisional_counts, languages, order),
    )


def _calibrate_models(
    language_models: LanguageModels,
    stored_models: StoredModels | None,
    order: int,
    holdout_docs: DataFrame,
    max_rows: int,
) -> LanguageModels:
    broadcast_models = holdout_docs.sparkSession.sparkContext.broadcast(language_models)

    def compute_entropies(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    values.tolist()
                    for values in broadcast_models.value.cross_entropies(
                        texts.to_pylist(), order
                    )
                )
            )
        )

    if stored_models:
        scored_docs = stored_models.with_entropies(holdout_docs, "measured").select(
            "lang", "text", "measured.*"
        )
    else:
        return_type = "struct<entropies: array<double>, length: double>"
        scored_docs = with_struct_fields(
            holdout_docs,
            apply_chunked_udf(
                holdout_docs.sparkSession,
                compute_entropies,
                return_type,
                F.col("text"),
                _CHUNK_BYTES,
            ),
        )
    deduplicated = (
        scored_docs.withColumn("draw", F.xxhash64("text", "lang"))
        .drop("text")
        .dropDuplicates(["draw"])
    )
    sample = hash_sample(deduplicated, F.col("draw"), max_rows).toArrow().to_pydict()
    broadcast_models.unpersist()
    if not sample["lang"]:
        return language_models

    entropies = np.array(sample["entropies"])
    lengths = np.array(sample["length"])
    label_ids = np.array(
        [list(language_models.models).index(language) for language in sample["lang"]]
    )
    true_label_index = np.arange(len(label_ids)), label_ids
    label_entropies = entropies[true_label_index]
    median_entropies = [
        np.median(
            label_entropies[label_ids == i] if i in label_ids else label_entropies
        )
        for i in range(len(language_models.models))
    ]
    language_models = replace(language_models, usual=np.array(median_entropies))
    language_models = replace(
        language_models,
        excesses=np.sort(language_models.excess(label_entropies, label_ids, lengths)),
    )
    candidates = (
        replace(language_models, sharpness=sharpness)
        for sharpness in np.geomspace(1, 1e-4, 25)
    )
    return max(
        candidates,
        key=lambda candidate: candidate.log_chances(entropies, lengths)[
            true_label_index
        ].sum(),
    )
