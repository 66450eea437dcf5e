"""Word hashing for chunks of text. Words are split on ASCII whitespace, and only A to Z are lowercased."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendhouse.llm.workers import (
    concatenate_texts,
    eight_byte_words,
    concatenate_ranges,
    splitmix64,
)

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word hashes with their `starts` and `ends` offsets in `content`. `bounds[n]` indexes the first word of text n.

    `content` holds the lowercased texts with a space around each, and text n starts at offset `origins[n]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    content: np.ndarray
    origins: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Split texts into words and hash them in eight-byte blocks, vectorized across all words."""
    content, offsets = concatenate_texts(texts)
    content = np.frombuffer(
        np.insert(content, offsets, ord(" ")).tobytes().lower(), np.uint8
    )
    is_space = (content == ord(" ")) | (
        content - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    blocks = eight_byte_words(content)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash blocks, using each word's `remaining` byte count to salt the hash and mask bytes past its end."""
        return splitmix64(
            (blocks[positions] & _BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_extra_blocks)
    block_offsets = 8 * concatenate_ranges(np.ones_like(long_words), num_extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        splitmix64(
            hash_blocks(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
        ),
    )
    text_starts = offsets + np.arange(1, len(offsets) + 1)
    return Words(
        hashes, starts, ends, starts.searchsorted(text_starts), content, text_starts
    )


def hash_shingles(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of `shingle_size` consecutive words. Shorter inputs form a single shingle."""
    shingle_size = min(shingle_size, len(hashes))
    shingle_hashes = hashes[: len(hashes) - shingle_size + 1]
    for offset in range(1, shingle_size):
        shingle_hashes = (
            splitmix64(shingle_hashes) + hashes[offset : offset + len(shingle_hashes)]
        )
    return splitmix64(shingle_hashes)
