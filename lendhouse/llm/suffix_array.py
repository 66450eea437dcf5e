"""Build suffix and LCP arrays for a shard of bytes, and merge sorted runs of strings across shards."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lendhouse.llm.workers import eight_byte_words, find_run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_DEPTH = 4
_POSITIONS_PER_LANE = 128


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `text`, in lexicographic suffix order.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes sharing their first
    `depth` bytes form a group, whose rank is its last position in the array. Sorting a group by the ranks
    `depth` bytes ahead doubles the depth. Singleton groups are already sorted and are skipped in later rounds.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_INITIAL_DEPTH):
        keys = keys << 9 | symbols[offset : offset + size]

    # Ranks are 1-based; 0 is reserved for the empty suffix at the end.
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    positions = np.arange(size)
    suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(positions):
        packed = np.sort(keys << _POSITION_BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        starts = find_run_starts(packed >> _POSITION_BITS)
        sizes = np.diff(starts, append=len(positions))
        group_ranks = np.repeat(positions[starts] + sizes, sizes)
        order[positions], rank[suffixes] = suffixes, group_ranks
        is_unsorted = np.repeat(sizes > 1, sizes)
        positions = positions[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = group_ranks[is_unsorted] << _POSITION_BITS | rank[suffixes + depth]
        depth *= 2
    return order


def build_lcp_array(text: np.ndarray, order: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `order` and its predecessor, up to `max_lcp`.

    Follows Kasai et al. (2001): in text order, the LCP shrinks by at most one byte per suffix, so each comparison
    resumes from there. The text is split into lanes that are processed together with vectorized operations.
    """
    size, words = len(text), eight_byte_words(text)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.concatenate([[size], order[:-1]])[:size]
    lcp = np.zeros(size, np.int64)
    pos = np.arange(0, size, _POSITIONS_PER_LANE)
    stop = np.minimum(pos + _POSITIONS_PER_LANE, size)
    match_len = np.zeros(len(pos), np.int64)
    while len(pos):
        predecessor = predecessors[pos]
        limit = np.minimum(size - np.maximum(pos, predecessor), max_lcp)
        match_len = np.minimum(match_len, limit)
        diff_bits = words[pos + match_len] ^ words[predecessor + match_len]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lcp[pos] = match_len = np.minimum(match_len + equal_bytes, limit)
        is_done = (equal_bytes < 8) | (match_len == limit)
        pos = pos + is_done
        match_len = np.maximum(match_len - is_done, 0)
        if not (is_active := pos < stop).all():
            pos = pos[is_active]
            stop = stop[is_active]
            match_len = match_len[is_active]
    return lcp[order]


class SortedRun(NamedTuple):
    """Distinct, equal-length strings in ascending order.

    `single` flags the strings seen only once so far. The corresponding rows of `origins` give their locations.
    """

    strings: np.ndarray
    single: np.ndarray
    origins: np.ndarray


def merge_runs(left: SortedRun, right: SortedRun) -> tuple[SortedRun, np.ndarray]:
    """Merge two sorted runs by binary search. Also return the origins of `single` strings found in both runs."""
    positions = left.strings.searchsorted(right.strings)
    in_both = (
        left.strings[np.minimum(positions, len(left.strings) - 1)] == right.strings
    )
    left_matched = np.zeros(len(left.strings), bool)
    left_matched[positions[in_both]] = True
    duplicate_origins = np.concatenate(
        [
            left.origins[left_matched & left.single],
            right.origins[in_both & right.single],
        ]
    )
    columns = zip(left._replace(single=left.single & ~left_matched), right)
    return (
        SortedRun(
            *(
                np.insert(left_col, positions[~in_both], right_col[~in_both], axis=0)
                for left_col, right_col in columns
            )
        ),
        duplicate_origins,
    )
