"""A semi-Markov conditional random field (CRF) that detects PII that fixed patterns cannot identify.

A candidate segment is up to MAX_ENTITY_TOKENS consecutive tokens on one line, starting with a word or an opening
symbol and ending with a word. It is scored on segment-level features: its exact shape, its coarse shape (such as
number-number-number), its digit and letter counts, its boundary tokens and its context words. Viterbi decoding then
selects all boundaries and entity types jointly, so `born 1 May 1980` yields a birth date but `on 1 May 1980` does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import xxhash

from lendhouse.llm import crf
from lendhouse.llm.pii_examples import (
    SECRET_WORDS,
    STREETS,
    TITLES,
    generate_labelled_sentences,
)
from lendhouse.llm.pii_patterns import Span
from lendhouse.llm.workers import splitmix64

MAX_ENTITY_TOKENS = 16

# Every entity contains or follows a trigger, so only text within _TRIGGER_RADIUS characters of one is searched.
TRIGGER = rf"[0-9@]+|\b(?:{'|'.join(TITLES)}|Dear|dot)\b|[\[(]at[\])]|(?i:name\b|{'|'.join(SECRET_WORDS)})"
_TRIGGER_RADIUS = 64

_TRIGGER = re.compile(TRIGGER, re.ASCII)
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_SPELLED_SYMBOLS = ("at", "dot")
_HEX_GROUP = re.compile(r"[0-9a-f]{4}")
# Words in the same class share feature weights.
_WORD_CLASSES = {
    word: words[0] for words in (TITLES, SECRET_WORDS, STREETS) for word in words
}
_CONTEXT_TOKENS = 4
_TOKENS_PER_CHUNK = 512
_OUTSIDE_LABEL = 0
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Token types. An entity starts with a word or an opening symbol, ends with a word and contains no line break.
_WORD, _OPENER, _SIGN, _BREAK = range(4)


@dataclass(frozen=True)
class Tagger:
    """A trained semi-Markov CRF tagger.

    `weights` has one column for the outside label and one per entity type. It has one row per feature hash
    in the sorted array `known`, plus a final row of zeros for unknown features.
    """

    kinds: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the entity spans of the highest-scoring labelling, in text order."""
        for start, end in _find_trigger_regions(text):
            tokens = _Tokens(text, start, end)
            for first, stop, label in crf.viterbi_decode(
                self._scores(tokens), len(tokens), self.transitions
            ):
                if label != _OUTSIDE_LABEL:
                    yield Span(
                        self.kinds[label - 1],
                        int(tokens.starts[first]),
                        int(tokens.ends[stop - 1]),
                    )

    def _scores(self, tokens: _Tokens) -> Iterator[np.ndarray]:
        for start in range(0, len(tokens), _TOKENS_PER_CHUNK):
            stop = min(start + _TOKENS_PER_CHUNK, len(tokens))
            candidates = tokens.candidates(start, stop)
            raw_scores = self.weights[
                _lookup_feature_indices(self.known, candidates.features)
            ].sum(axis=1)
            scores = np.full(
                (stop - start, MAX_ENTITY_TOKENS, len(self.transitions)),
                crf.FORBIDDEN_SCORE,
            )
            scores[candidates.last - start, candidates.extent] = candidates.restricted(
                raw_scores
            )
            yield from scores


@cache
def default_tagger(n_sentences: int = 3000, seed: int = 0) -> Tagger:
    """Return a tagger trained on synthetic sentences. Training takes a few seconds and is cached per process."""
    return fit_tagger(generate_labelled_sentences(n_sentences, seed))


def fit_tagger(
    examples: Iterable[tuple[str, Sequence[Span]]],
    epochs: int = 4,
    batch_size: int = 40,
) -> Tagger:
    """Train a tagger by maximum likelihood on a few thousand short texts with token-aligned spans.

    The tagger only searches near a TRIGGER match, regardless of the entity types it is trained on.
    """
    labelled = [
        (tokens, spans)
        for text, spans in examples
        if len(tokens := _Tokens(text, 0, len(text)))
    ]
    kinds = tuple(sorted({span.kind for _, spans in labelled for span in spans}))
    labelled.sort(key=lambda example: len(example[0]))
    candidates = [tokens.candidates(0, len(tokens)) for tokens, _ in labelled]
    gold_labels = [
        _build_gold_labels(tokens, spans, kinds) for tokens, spans in labelled
    ]
    batch_slices = [
        slice(offset, offset + batch_size)
        for offset in range(0, len(labelled), batch_size)
    ]
    batches = [
        _TrainingBatch(candidates[s], gold_labels[s], len(kinds) + 1)
        for s in batch_slices
    ]
    # Following standard CRF practice, only features of gold segments get weights.
    vocabulary, counts = np.unique(
        np.concatenate([batch.true_features() for batch in batches]), return_counts=True
    )
    vocabulary = vocabulary[counts > 1]
    weights = np.zeros((len(vocabulary) + 1, len(kinds) + 1))
    transitions = np.zeros((len(kinds) + 1, len(kinds) + 1))
    feature_indices = [
        _lookup_feature_indices(vocabulary, batch.candidates.features)
        for batch in batches
    ]
    optimizer = crf.Adagrad([weights[:-1], transitions], rate=0.5)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(batches)):
            optimizer.step(
                *batches[i].gradients(feature_indices[i], weights, transitions)
            )
    return Tagger(kinds, vocabulary, weights.astype(np.float32), transitions)


class _CandidateSegments(NamedTuple):
    """Segments identified by `last` token index and `extent` (length minus one), each with a row of feature hashes."""

    last: np.ndarray
    extent: np.ndarray
    features: np.ndarray
    may_be_entity: np.ndarray

    def restricted(self, scores: np.ndarray) -> np.ndarray:
        """Mask the scores of invalid labels. The outside label is valid only for single-token segments."""
        masked = np.where(self.may_be_entity[:, None], scores, crf.FORBIDDEN_SCORE)
        masked[:, _OUTSIDE_LABEL] = np.where(
            self.extent == 0, scores[:, _OUTSIDE_LABEL], crf.FORBIDDEN_SCORE
        )
        return masked


class _Tokens:
    """A text region tokenized into alphanumeric runs, individual symbols and line breaks."""

    def __init__(self, text: str, start: int, end: int) -> None:
        offsets = np.fromiter(
            (match.span() for match in _TOKEN.finditer(text, start, end)), (np.int64, 2)
        )
        self.starts, self.ends = offsets.T
        self._text = text

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self, start: int, stop: int) -> _CandidateSegments:
        """Return the candidate segments whose last token index is in [start, stop), with their features."""
        # Take the tokens and their context, padding both ends of the region with line breaks.
        base = start - MAX_ENTITY_TOKENS - _CONTEXT_TOKENS
        window = slice(max(base, 0), stop + 1)
        starts = self.starts[window]
        ends = self.ends[window]
        padding = window.start - base
        texts = [
            *["\n"] * padding,
            *(self._text[a:b] for a, b in zip(starts.tolist(), ends.tolist())),
            "\n",
        ]
        word, shape, coarse_shape, digits, letters, token_type = np.array(
            [_extract_token_features(text) for text in texts], np.uint64
        ).T
        no_space_before = np.zeros(len(texts), np.uint64)
        no_space_before[padding + 1 : -1] = starts[1:] == ends[:-1]

        last, extent = np.divmod(
            np.arange(start * MAX_ENTITY_TOKENS, stop * MAX_ENTITY_TOKENS),
            MAX_ENTITY_TOKENS,
        )
        first = last - extent - base
        line_ids = np.cumsum(token_type == _BREAK)

        def hash_segments(values: np.ndarray) -> np.ndarray:
            """Hash each segment's sequence of values, including whether whitespace separates its tokens."""
            terms = splitmix64(
                values[first]
                + no_space_before[first + 1] * (extent > 0)
                + extent.view(np.uint64) * _HASH_MULTIPLIER
            )
            return np.cumsum(terms.reshape(-1, MAX_ENTITY_TOKENS), axis=1).ravel()

        def sum_segments(values: np.ndarray) -> np.ndarray:
            return np.cumsum(
                values[first].reshape(-1, MAX_ENTITY_TOKENS), axis=1
            ).ravel()

        is_single_line = line_ids[first] == line_ids[last - base]
        may_be_entity = (
            (token_type[first] <= _OPENER)
            & (token_type[last - base] == _WORD)
            & is_single_line
        )
        selected = np.flatnonzero(may_be_entity | (extent == 0))
        segment_shape = hash_segments(shape)[selected]
        segment_coarse_shape = hash_segments(coarse_shape)[selected]
        n_digits = np.minimum(sum_segments(digits), 24)[selected]
        n_letters = np.minimum((sum_segments(letters) + 7) // 8, 4)[selected]
        head = first[selected]
        tail = last[selected] - base
        templates = (
            (np.zeros(len(head), np.uint64),),
            (segment_shape,),
            (segment_coarse_shape,),
            (segment_coarse_shape, n_digits),
            (n_digits, n_letters),
            (extent[selected].view(np.uint64),),
            (word[head],),
            (word[np.minimum(head + 1, tail)],),
            (word[tail],),
            (word[tail], segment_coarse_shape),
            (shape[head], shape[tail]),
            (coarse_shape[head - 1], no_space_before[head]),
            (coarse_shape[tail + 1], no_space_before[tail + 1]),
            (word[head - 2], word[head - 1]),
            *((word[head - distance],) for distance in range(1, _CONTEXT_TOKENS + 1)),
            *((word[head - distance], coarse_shape[head]) for distance in (1, 2)),
        )
        features = np.empty((len(head), len(templates)), np.uint64)
        for template_id, parts in enumerate(templates):
            features[:, template_id] = (
                parts[0] * _HASH_MULTIPLIER + parts[-1] + np.uint64(template_id << 32)
            )
        return _CandidateSegments(
            last[selected], extent[selected], features, may_be_entity[selected]
        )


class _TrainingBatch:
    """The candidate segments and gold labels for a mini-batch of training examples."""

    def __init__(
        self,
        candidates: Sequence[_CandidateSegments],
        gold_labels: Sequence[np.ndarray],
        n_labels: int,
    ) -> None:
        self.candidates = _CandidateSegments(*map(np.concatenate, zip(*candidates)))
        self._lengths = np.array([len(gold) for gold in gold_labels])
        example_ids = np.repeat(
            np.arange(len(candidates)), [len(segments.last) for segments in candidates]
        )
        self._places = example_ids, self.candidates.last, self.candidates.extent
        self._shape = len(candidates), self._lengths.max(), MAX_ENTITY_TOKENS, n_labels
        labels = np.concatenate(
            [
                gold[segments.last, segments.extent]
                for segments, gold in zip(candidates, gold_labels)
            ]
        )
        self._truth = labels[:, None] == np.arange(n_labels)
        self._true_transitions = np.zeros((n_labels, n_labels))
        for sequence in (gold[gold >= _OUTSIDE_LABEL] for gold in gold_labels):
            np.add.at(self._true_transitions, (sequence[:-1], sequence[1:]), 1)

    def true_features(self) -> np.ndarray:
        return self.candidates.features[self._truth.any(axis=1)].ravel()

    def gradients(
        self, feature_indices: np.ndarray, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the log-likelihood gradients (observed minus expected counts) for known features and transitions."""
        scores = np.full(self._shape, crf.FORBIDDEN_SCORE)
        scores[self._places] = self.candidates.restricted(
            weights[feature_indices].sum(axis=1)
        )
        marginals, expected_transitions = crf.compute_marginals(
            scores, self._lengths, transitions
        )
        errors = np.repeat(
            (self._truth - marginals[self._places]).T, feature_indices.shape[1], axis=1
        )
        label_gradients = [
            np.bincount(feature_indices.ravel(), error, len(weights))[:-1]
            for error in errors
        ]
        return (
            np.column_stack(label_gradients),
            self._true_transitions - expected_transitions,
        )


def _build_gold_labels(
    tokens: _Tokens, spans: Sequence[Span], kinds: Sequence[str]
) -> np.ndarray:
    """Return the gold segment labels indexed by last token and extent, with -1 for all other segments."""
    labels = np.full((len(tokens), MAX_ENTITY_TOKENS), -1)
    labels[:, 0] = _OUTSIDE_LABEL
    for span in spans:
        first = tokens.starts.searchsorted(span.start)
        last = tokens.ends.searchsorted(span.end)
        labels[first : last + 1, 0] = -1
        labels[last, last - first] = kinds.index(span.kind) + 1
    return labels


def _lookup_feature_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in the sorted `vocabulary`, or `len(vocabulary)` if it is missing."""
    indices = np.minimum(vocabulary.searchsorted(hashes), len(vocabulary) - 1)
    return np.where(vocabulary[indices] == hashes, indices, len(vocabulary))


@lru_cache(maxsize=50_000)
def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, shape and coarse shape hashes, followed by its digit count, letter count and type."""
    digits = sum(map(str.isdigit, token))
    letters = sum(map(str.isalpha, token))
    if not token.isalnum() or token in _SPELLED_SYMBOLS:
        word = shape = coarse_shape = token
    elif digits == len(token):
        coarse_shape = "9"
        word = shape = (
            f"9×{min(digits, 24)}{'+' if digits == 3 and token > '255' else ''}"
        )
    elif digits:
        coarse_shape = (
            "9" if _HEX_GROUP.fullmatch(token) else "a9" if len(token) < 16 else "a9a9"
        )
        shape = f"a9×{len(token).bit_length()}{'A' if token.isupper() else ''}"
        word = token[:4] if token[:4].isalpha() and token.isupper() else shape
    else:
        shape = coarse_shape = (
            "A" * min(len(token), 2)
            if token.isupper()
            else "Aa" if token[0].isupper() else "a"
        )
        word = _WORD_CLASSES.get(token) or _WORD_CLASSES.get(
            token.lower(), token.lower()
        )
    token_type = (
        _WORD
        if token.isalnum()
        else _OPENER if token in "(+" else _BREAK if token == "\n" else _SIGN
    )
    return (
        *(
            xxhash.xxh3_64_intdigest(feature.encode())
            for feature in (word, shape, coarse_shape)
        ),
        digits,
        letters,
        token_type,
    )


def _find_trigger_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield the merged (start, end) regions around trigger matches. Each region can be labelled independently."""
    start = end = 0
    for trigger in _TRIGGER.finditer(text):
        if trigger.start() - _TRIGGER_RADIUS > end:
            if end:
                yield start, end
            start = trigger.start() - _TRIGGER_RADIUS
        end = trigger.end() + _TRIGGER_RADIUS
    if end:
        yield start, end
