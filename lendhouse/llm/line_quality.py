"""Document quality filtering based on text statistics and a line-level boilerplate classifier.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate. A document's lines
are labelled jointly, so a short heading is content when surrounded by prose and boilerplate within a menu.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm import crf
from lendhouse.llm.frames import hash_sample, sanitized_text, with_struct_fields
from lendhouse.llm.line_features import Lines
from lendhouse.llm.workers import apply_chunked_udf, find_run_starts

BOILERPLATE, CONTENT = 0, 1

# Prior feature weights; positive values favour content. Training starts from these and regularizes towards them.
PRIOR_WEIGHTS = {
    "bias": 0.5,
    "length": 2.5,
    "word_length": -1.0,
    "ends_sentence": 1.0,
    "symbols": -4.0,
    "punctuation": -2.0,
    "digits": -4.0,
    "separators": -4.0,
    "upper_case": -4.0,
    "title_case": -3.0,
    "echoes": -5.0,
    "repeated_windows": -1.0,
    "duplicate": -3.0,
    "notice": -6.0,
}
PRIOR_TRANSITIONS = ((0.5, -0.5), (-0.5, 0.5))

LINES_PER_RUN = 4
_RUNS_PER_SEQUENCE = 4
_PRIOR_REGULARIZATION = 1.0
_TRAINING_STEPS = 100

_QUALITY_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    content_share: double, boilerplate_lines: array<int>
>"""


@dataclass(frozen=True)
class LineModel:
    """CRF line classifier. Positive `weights` favour content; `transitions[a][b]` scores label b following label a."""

    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    transitions: tuple[tuple[float, float], tuple[float, float]] = PRIOR_TRANSITIONS

    def is_content(self, lines: Lines) -> np.ndarray:
        """Return a boolean mask of content lines, using the most likely label sequence for each document."""
        line_scores = sum(
            self.weights[name] * values for name, values in lines.features().items()
        )
        scores_by_doc = np.split(line_scores, find_run_starts(lines.document)[1:])
        return np.array(
            [
                label
                for scores in scores_by_doc
                for label in self.decode(scores.tolist())
            ],
            bool,
        )

    def decode(self, content_scores: list[float]) -> list[int]:
        """Run Viterbi decoding on one document. Boilerplate has an emission score of 0; ties resolve to content."""
        (boiler_to_boiler, boiler_to_content), (
            content_to_boiler,
            content_to_content,
        ) = self.transitions
        boiler = content = next_boiler = next_content = 0.0
        backpointers = []
        for score in content_scores:
            boiler = next_boiler
            content = next_content + score
            backpointers.append(
                (
                    content + content_to_boiler >= boiler + boiler_to_boiler,
                    content + content_to_content >= boiler + boiler_to_content,
                )
            )
            next_boiler = max(boiler + boiler_to_boiler, content + content_to_boiler)
            next_content = max(boiler + boiler_to_content, content + content_to_content)
        labels = [int(content >= boiler)] * len(content_scores)
        for i in reversed(range(len(labels) - 1)):
            labels[i] = int(backpointers[i][labels[i + 1]])
        return labels


def assess_quality(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add full-text statistics, line classification results and a `kept` flag to each document.

    - `n_words` and `word_chars`: number of words, split on ASCII whitespace, and their total character count.
    - `n_symbols`: number of characters in the set #*$%&|<>.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated word trigram.
    - `boilerplate_lines` and `content_share`: 0-based line indices, and the fraction of `word_chars` outside them.
    - `base_failed`: true if there are too few words or too much repetition. These documents are always
      rejected; the rest are kept if `content_share` is at least `min_content_share`.

    Null or blank text yields 0 for all counts and for `content_share`. Rows are scored independently with no
    shuffle, so duplicate rows and null ids do not affect the result.
    """
    metrics_df = with_struct_fields(
        docs,
        apply_chunked_udf(
            docs.sparkSession,
            partial(_assess_texts, model=model),
            _QUALITY_SCHEMA,
            sanitized_text(),
        ),
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("content_share") >= min_content_share),
        }
    )


def drop_low_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return the input rows, unmodified, that pass `assess_quality` with its default thresholds."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    return assess_quality(nested_df, model).filter("kept").select("document.*")


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 4000
) -> LineModel:
    """Train the line classifier on `labels`, which maps a subset of `doc_id` values to a `quality` of 0 or 1.

    Lines inherit their document's label, except that legal and navigation notices are always
    boilerplate. Lines are split into runs of LINES_PER_RUN, and runs from different documents are
    concatenated into sequences so that the training data includes label transitions.

    Labelled documents, and then their runs, are each hash-sampled to at most `max_training_rows`. Null
    and conflicting labels are ignored. Returns the prior model unless the sample contains both classes.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sampled_labels = hash_sample(
        consistent_labels, F.xxhash64("doc_id"), max_training_rows
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    run_features = apply_chunked_udf(
        docs.sparkSession,
        _extract_run_features,
        "array<array<double>>",
        sanitized_text(),
    )
    runs_df = labelled_df.select(
        "doc_id", "quality", F.posexplode(run_features).alias("run", "features")
    )
    sample = (
        runs_df.orderBy(F.xxhash64("doc_id", "run"), "features")
        .limit(max_training_rows)
        .toArrow()
    )
    if len(sample["quality"].unique()) < 2:
        return LineModel()

    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    run_ids = np.repeat(
        np.arange(len(sample)),
        pc.list_value_length(sample["features"]).to_numpy() // len(PRIOR_WEIGHTS),
    )
    is_notice = features[:, list(PRIOR_WEIGHTS).index("notice")] == 1
    is_high_quality = sample["quality"].to_numpy()[run_ids] == 1
    return _fit(
        features,
        np.where(is_high_quality & ~is_notice, CONTENT, BOILERPLATE),
        run_ids // _RUNS_PER_SEQUENCE,
    )


def _fit(
    features: np.ndarray, labels: np.ndarray, sequence_ids: np.ndarray
) -> LineModel:
    """Fit the CRF by maximum likelihood with L2 regularization towards the prior."""
    lengths = np.bincount(sequence_ids)
    positions = (
        np.arange(len(sequence_ids)) - find_run_starts(sequence_ids)[sequence_ids]
    )
    observed_counts = np.zeros((2, 2))
    np.add.at(observed_counts, (labels[:-1], labels[1:]), positions[1:] > 0)
    priors = np.array(list(PRIOR_WEIGHTS.values())), np.array(PRIOR_TRANSITIONS)
    weights, transitions = (prior.copy() for prior in priors)
    optimizer = crf.Adagrad([weights, transitions], rate=0.7)
    scores = np.zeros((len(lengths), lengths.max(), 1, 2))
    for _ in range(_TRAINING_STEPS):
        scores[sequence_ids, positions, 0, CONTENT] = features @ weights
        marginals, expected_counts = crf.compute_marginals(scores, lengths, transitions)
        optimizer.step(
            (labels - marginals[sequence_ids, positions, 0, CONTENT]) @ features
            - _PRIOR_REGULARIZATION * (weights - priors[0]),
            observed_counts
            - expected_counts
            - _PRIOR_REGULARIZATION * (transitions - priors[1]),
        )
    return LineModel(
        dict(zip(PRIOR_WEIGHTS, weights.tolist())),
        tuple(map(tuple, transitions.tolist())),
    )


def _extract_run_features(texts: pa.Array) -> list[list[np.ndarray]]:
    """Split each text into runs of lines and return each run's features, flattened in line order."""
    lines = Lines(texts)
    features = lines.features()
    feature_matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS]).astype(
        float
    )
    features_by_doc = np.split(
        feature_matrix, lines.document.searchsorted(np.arange(1, len(texts)))
    )
    return [
        [
            rows[i : i + LINES_PER_RUN].ravel()
            for i in range(0, len(rows), LINES_PER_RUN)
        ]
        for rows in features_by_doc
    ]


def _assess_texts(texts: pa.Array, model: LineModel) -> pa.StructArray:
    lines = Lines(texts)
    is_content = model.is_content(lines)
    word_chars = lines.per_document(lines.word_chars)
    offsets = pa.array(
        np.append(0, np.cumsum(lines.per_document(~is_content))), pa.int32()
    )
    columns = {
        "n_words": lines.per_document(lines.n_words),
        "word_chars": word_chars,
        "n_symbols": lines.per_document(lines.n_symbols),
        "n_dup_lines": lines.per_document(lines.is_duplicate),
        "n_repeat_words": lines.per_document(lines.n_repeat_words),
        "content_share": lines.per_document(lines.word_chars * is_content)
        / np.maximum(word_chars, 1),
        "boilerplate_lines": pa.ListArray.from_arrays(
            offsets, lines.number[~is_content]
        ),
    }
    return pa.record_batch(columns).to_struct_array()
