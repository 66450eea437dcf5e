"""Column expression helpers. All use built-in Spark functions and run in the JVM."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def numeric_array_literal(
    numbers: Iterable[int | Decimal], element_type: str
) -> Column:
    """Build a constant array from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
