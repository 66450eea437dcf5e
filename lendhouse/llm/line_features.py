"""Per-document counts and per-line features, vectorized over a chunk of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendhouse.llm.workers import concatenate_texts

SYMBOLS = "#*$%&|<>"

# Boilerplate from legal footers, consent banners and site navigation. Only applied to lines up to _MAX_NOTICE_LENGTH bytes.
_NOTICE_PATTERN = (
    r"(?i)all rights reserved|copyright|©|licen[sc]ed under|released under|privacy policy|terms of (use|service)"
    r"|uses? cookies|sign (in|up)\b|log ?in\b|subscribe|click here|read more|enable javascript|skip to"
)
_MAX_NOTICE_LENGTH = 120


class Lines:
    """The non-blank lines in a chunk of non-null texts. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        lines_by_text = pc.split_pattern(texts, "\n")
        tokens = pc.ascii_split_whitespace(lines_by_text.flatten())
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words_per_line = np.bincount(
            pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(tokens)
        )
        has_word = words_per_line > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()

        self._n_texts = len(texts)
        self._lines = lines_by_text.flatten().filter(has_word)
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy().astype(np.int64)
        self.document = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
        self.number = (
            np.flatnonzero(has_word) - lines_by_text.offsets.to_numpy()[self.document]
        )
        self.n_words = words_per_line[has_word]
        self._first_word = np.cumsum(self.n_words) - self.n_words
        self.word_chars = self._sum(
            pc.utf8_length(self._vocabulary).to_numpy()[self._words]
        )
        self.n_symbols = self._sum(self._count(SYMBOLS))
        self.n_repeat_words = self._sum(self._in_repeated_window())
        line_keys = _factorize_pairs(
            self.document, self._lines.dictionary_encode().indices.to_numpy()
        )
        self.is_duplicate = np.ones(len(line_keys), bool)
        self.is_duplicate[np.unique(line_keys, return_index=True)[1]] = False

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each document."""
        return np.bincount(self.document, values, self._n_texts).astype(np.int64)

    def features(self) -> dict[str, np.ndarray]:
        """Return per-line features in the range [0, 1]. Only `notice` is language-dependent."""
        punctuation_counts = self._count(string.punctuation)
        is_punctuation_only = (
            punctuation_counts
            == pc.binary_length(self._vocabulary).to_numpy()[self._words]
        )
        repeats_previous_word = np.diff(self._words, prepend=-1) == 0
        repeats_previous_word[self._first_word] = False
        is_short = pc.binary_length(self._lines).to_numpy() <= _MAX_NOTICE_LENGTH
        last_words = self._vocabulary.take(
            self._words[self._first_word + self.n_words - 1]
        )
        return {
            "bias": np.ones(len(self._lines)),
            "length": np.minimum(np.log(self.word_chars) / 6, 1),
            "word_length": np.minimum(self.word_chars / self.n_words / 20, 1),
            "ends_sentence": _to_numpy_mask(
                pc.match_substring_regex(last_words, r"""[.?!。]["')»”]?$""")
            ),
            "symbols": np.minimum(self.n_symbols / self.n_words, 1),
            "punctuation": np.minimum(
                3 * self._sum(punctuation_counts) / self.word_chars, 1
            ),
            "digits": self._sum(self._count(string.digits)) / self.word_chars,
            "separators": np.minimum(
                2 * self._sum(is_punctuation_only) / self.n_words, 1
            ),
            "upper_case": self._sum(
                _to_numpy_mask(pc.utf8_is_upper(self._vocabulary))[self._words]
            )
            / self.n_words,
            "title_case": self._sum(
                _to_numpy_mask(pc.utf8_is_title(self._vocabulary))[self._words]
            )
            / self.n_words,
            "echoes": self._sum(repeats_previous_word) / self.n_words,
            "repeated_windows": self.n_repeat_words / self.n_words,
            "duplicate": self.is_duplicate,
            "notice": _to_numpy_mask(
                pc.match_substring_regex(
                    pc.if_else(is_short, self._lines, ""), _NOTICE_PATTERN
                )
            ),
        }

    def _sum(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, self._first_word, dtype=np.int64)

    def _count(self, ascii_characters: str) -> np.ndarray:
        """Count occurrences of the given characters in each word."""
        vocabulary_bytes, offsets = concatenate_texts(self._vocabulary)
        is_target_byte = np.zeros(256, bool)
        is_target_byte[list(ascii_characters.encode())] = True
        return np.diff(
            np.flatnonzero(is_target_byte[vocabulary_bytes]).searchsorted(offsets)
        )[self._words]

    def _in_repeated_window(self) -> np.ndarray:
        """Return a mask of the words covered by a trigram that occurs more than once in the same document."""
        doc_indices = np.repeat(self.document, self.n_words)
        words = self._words
        starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
        trigram_ids = doc_indices[starts]
        for offset in range(3):
            trigram_ids = _factorize_pairs(trigram_ids, words[starts + offset])
        is_covered = np.zeros(len(words), bool)
        is_covered[
            starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
        ] = True
        return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a dense integer id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
