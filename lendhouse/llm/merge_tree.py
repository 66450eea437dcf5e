"""Byte-level BPE merging backed by a segment tree.

A piece starts with one token per byte, and the lowest-ranked pair (leftmost on ties) is merged until no
mergeable pair remains. Tokens form a linked list over byte positions. Each leaf stores the rank of the pair
starting at its position, with the position packed into the low bits, and each internal node stores the minimum
of its children, so the root is always the next merge. A merge updates three leaves: the removed token, the
merged token and its predecessor. Encoding a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from lendhouse.llm.workers import concatenate_texts, concatenate_ranges

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _POSITION_BITS


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece and return its token ids."""
    size = len(piece)
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_pair_key(start: int) -> int:
        if next_pos[start] == size:
            return _NO_PAIR
        return (
            ranks.get(piece[start : next_pos[next_pos[start]]], _NO_RANK)
            << _POSITION_BITS
            | start
        )

    tree = [_NO_PAIR] * size + [get_pair_key(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update(position: int, min_key: int) -> None:
        node = size + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node = node >> 1

    while tree[1] < _NO_PAIR:
        start = tree[1] & _POSITION_MASK
        removed_pos = next_pos[start]
        next_pos[start] = next_pos[removed_pos]
        prev_pos[next_pos[start]] = start
        update(removed_pos, _NO_PAIR)
        update(start, get_pair_key(start))
        if start:
            update(prev_pos[start], get_pair_key(prev_pos[start]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class MergeForest:
    """Vectorized BPE merging for a batch of similar-length pieces, with one segment tree per piece."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        pairs = {
            ranks[a] << 32 | ranks[b]: ranks[a + b]
            for a, b in splits
            if a in ranks and b in ranks
        }
        self._pairs = pd.Index(list(pairs), dtype=np.int64)
        # get_indexer returns -1 for unknown pairs, which selects the trailing _NO_RANK sentinel.
        self._pair_ranks = np.array([*pairs.values(), _NO_RANK])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge(self, pieces: pa.Array, height: int) -> pa.ListArray:
        """Return token ids per piece. Pieces must be under 2 ** `height` bytes so that each ends with a padding leaf."""
        byte_values, offsets = concatenate_texts(pieces)
        positions = np.arange(len(pieces) << height)
        ids = np.full(len(positions), _NO_RANK)
        ids[concatenate_ranges(positions[:: 1 << height], np.diff(offsets))] = (
            self._byte_ids[byte_values]
        )
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def get_pair_keys(starts: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                ids[starts] << 32 | ids[next_pos[starts]]
            )
            return self._pair_ranks[pair_indices] << _POSITION_BITS | starts

        # Store one array per level, concatenated across all trees. The last level holds the roots.
        levels = [get_pair_keys(positions)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        while len(roots := levels[-1][levels[-1] < _NO_PAIR]):
            starts = roots & _POSITION_MASK
            removed_pos = next_pos[starts]
            ids[starts], ids[removed_pos] = roots >> _POSITION_BITS, _NO_RANK
            next_pos[starts] = next_pos[removed_pos]
            prev_pos[next_pos[starts]] = starts
            updated_pos = np.concatenate([starts, prev_pos[starts]])
            levels[0][updated_pos], levels[0][removed_pos] = (
                get_pair_keys(updated_pos),
                _NO_PAIR,
            )
            nodes = np.concatenate([updated_pos, removed_pos])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys

        is_token = ids != _NO_RANK
        token_offsets = np.append(
            0, np.cumsum(is_token.reshape(len(pieces), -1).sum(axis=1))
        )
        return pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids[is_token].astype(np.int32)
        )
