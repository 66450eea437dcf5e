"""Deterministic random values derived from a seed and row ID, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generate uniform random values keyed by the `row_id` column.

    Each value is a hash of the seed, a label and the row ID. Different labels give independent values.
    Unlike `rand(seed)`, results are stable across task retries and repartitioning.
    """

    seed: int
    row_id: str

    def integer(self, label: str, low: int | Column, high: int | Column) -> Column:
        """Return a random integer between `low` and `high`, inclusive."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{label}"), self.row_id)
        return F.pmod(row_hash, F.lit(high - low + 1)) + low

    def hundredths(
        self, label: str, low: Decimal | Column, high: Decimal | Column
    ) -> Column:
        """Return a random number with two decimal places between `low` and `high`, inclusive."""
        scaled_low = F.ceil(F.lit(low) * 100).cast("long")
        scaled_high = F.floor(F.lit(high) * 100).cast("long")
        return self.integer(label, scaled_low, scaled_high) * F.expr("0.01")

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return F.element_at(
            F.lit(list(values)), self.integer(label, 1, len(values)).cast("int")
        )
