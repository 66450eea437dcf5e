"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# Every code point gets a non-zero probability, including those not seen in training.
ALPHABET_SIZE = sys.maxunicode + 1

_BEFORE_TEXT, _SPACE = 0, ord(" ")
_POSITIONS_AT_ONCE = 1 << 21


class CharacterModel:
    """Estimates the probability of a character given its context, from counts of distinct n-grams.

    `ngrams` has one row of n code points per count. The highest order uses the raw counts. Lower orders
    use continuation counts: the number of distinct characters seen before each n-gram.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._orders: list[tuple[_HashLookup, _HashLookup]] = []
        while ngrams.shape[1] and len(ngrams):
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (
                n_singletons / (n_singletons + 2 * n_doubletons)
                if n_singletons and n_doubletons
                else 0.75
            )
            context_hashes, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hashes = _hash_ngrams(ngrams)
            sort_order = np.argsort(hashes)
            discounted_probs = _HashLookup(
                hashes[sort_order],
                ((counts - discount) / totals[context_ids])[sort_order],
            )
            self._orders.insert(
                0,
                (
                    discounted_probs,
                    _HashLookup(
                        context_hashes, discount * np.bincount(context_ids) / totals
                    ),
                ),
            )
            _, first_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding ones."""
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, (discounted_probs, backoff_weights) in enumerate(self._orders, 1):
            ngram_hashes = _hash_ngrams(ngrams[:, -length:])
            context_hashes = _hash_ngrams(ngrams[:, -length:-1])
            probability = (
                discounted_probs.get(ngram_hashes, 0.0)
                + backoff_weights.get(context_hashes, 1.0) * probability
            )
        return probability


class NgramBlock(NamedTuple):
    """A block of character positions: the distinct `grams`, and each position's `gram` and `text` index."""

    grams: np.ndarray
    gram: np.ndarray
    text: np.ndarray


def iter_ngram_blocks(texts: Sequence[str], order: int) -> Iterator[NgramBlock]:
    """Yield the n-gram ending at each character of each text, in blocks of bounded size.

    Letters and combining marks are lowercased, and the characters following a word collapse to one space.
    N-grams never cross text boundaries.
    """
    symbols = _build_symbol_table()[
        np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    ]
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    raw_sizes = np.array([len(text) + 1 for text in texts])
    sizes = np.add.reduceat(keep_mask, np.cumsum(raw_sizes) - raw_sizes, dtype=np.int64)
    if not sizes.any():
        return
    symbols = np.insert(
        symbols[keep_mask], np.repeat(np.cumsum(sizes) - sizes, order - 1), _BEFORE_TEXT
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), sizes + order - 1)
    for start in range(0, len(symbols) - order + 1, _POSITIONS_AT_ONCE):
        windows = sliding_window_view(
            symbols[start : start + _POSITIONS_AT_ONCE + order - 1], order
        )
        positions = np.flatnonzero(windows[:, -1] != _BEFORE_TEXT)
        encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_positions = np.empty(len(encoded.dictionary), np.int64)
        ngram_positions[ngram_ids] = positions
        yield NgramBlock(
            windows[ngram_positions], ngram_ids, text_indices[start:][positions]
        )


class _HashLookup(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


@cache
def _build_symbol_table() -> np.ndarray:
    def to_symbol(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )

    return np.fromiter(map(to_symbol, map(chr, range(ALPHABET_SIZE))), np.uint32)
