"""Word shingling and PartEnum signatures. Similar shingle sets are guaranteed to share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within a size band, a Jaccard
threshold bounds the Hamming distance (symmetric difference size) between two sets. Shingles are hashed
into partitions, and each partition into three cells. If the partition count exceeds half the distance, some
partition contains at most one difference, so the sets match on two of its cells. Each set gets one signature
per pair of cells in each partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendhouse.llm.words import find_words, hash_shingles
from lendhouse.llm.workers import find_run_starts, splitmix64

_CELLS = 3
_SUBSETS = np.array(list(combinations(range(_CELLS), _CELLS - 1)))

# Wider bands mean fewer sets fall into two bands, but the smallest sets get more partitions than they need.
_BAND_RATIO = 1.5
# Extra partitions make similar sets share many signatures, so each set can drop its most frequent ones.
_SPARE_PARTITIONS = 1.25


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words forms a single shingle. Words are split on ASCII whitespace,
    and only A-Z are lowercased.
    """
    words = find_words(texts)
    shingle_hashes = hash_shingles(words.hashes, shingle_size)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        is_short = stop - start < shingle_size
        doc_hashes = np.sort(
            hash_shingles(words.hashes[start:stop], shingle_size)
            if is_short
            else shingle_hashes[start : stop - shingle_size + 1]
        )
        shingle_sets.append(doc_hashes[find_run_starts(doc_hashes)])
    return shingle_sets


class SizeBand(NamedTuple):
    """Signature parameters for pairs whose smaller set falls in the size band with upper bound `largest`."""

    largest: int
    partitions: int
    least_shared: int

    @property
    def n_signatures(self) -> int:
        return self.partitions * len(_SUBSETS)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Return one signature per cell subset by hashing the band, the subset and the shingles in its cells."""
        cells = np.zeros(self.partitions * _CELLS, np.uint64)
        np.add.at(
            cells,
            ((shingles >> 32) * np.uint64(len(cells)) >> 32).view(np.int64),
            shingles,
        )
        subset_hashes = cells.reshape(-1, _CELLS)[:, _SUBSETS].sum(axis=2).ravel()
        return subset_hashes + splitmix64(
            np.arange(len(subset_hashes), dtype=np.uint64)
            + np.uint64(self.largest << 32)
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if their `words`-word shingle sets have at least `percent`% Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent 1 to 100")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size shares with any near-duplicate."""
        return -(-size * self.percent // 100)

    @lru_cache(maxsize=10_000)
    def bands(self, size: int) -> tuple[SizeBand, ...]:
        """Return the size bands in which a set of this size can match a near-duplicate. The empty set has none."""
        bands, upper_bound = [], 0
        while upper_bound < size:
            upper_bound = max(upper_bound + 1, int(upper_bound * _BAND_RATIO))
            if upper_bound >= self.least_overlap(size):
                band_distance = self._differences(
                    upper_bound, upper_bound * 100 // self.percent
                )
                partitions = math.ceil(_SPARE_PARTITIONS * (band_distance + 1) / 2)
                set_distance = self._differences(
                    size,
                    upper_bound if upper_bound < size else size * 100 // self.percent,
                )
                # The first difference in a partition changes two of its three signatures; a second can change the third.
                bands.append(
                    SizeBand(
                        upper_bound,
                        partitions,
                        len(_SUBSETS) * partitions
                        - set_distance
                        - min(set_distance, partitions),
                    )
                )
        return tuple(bands)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a shingle set's signatures across all of its size bands."""
        return np.concatenate(
            [shingles[:0], *(band.sign(shingles) for band in self.bands(len(shingles)))]
        )

    def _differences(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)
