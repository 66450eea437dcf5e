"""Prepare rows to append while preserving contiguous keys, uniqueness and referential integrity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.errors import EmptyParentTable
from lendhouse.functions.draws import RowRandomGenerator
from lendhouse.operators.ordered import get_max_key, compute_running_totals
from lendhouse.sources.scratch import materialize


@dataclass(frozen=True)
class TopUpResult:
    """The rows to append, their count, and the shortfall against the requested count."""

    rows: DataFrame
    added: int
    shortfall: int


def assign_random_foreign_key(
    df: DataFrame, parents: DataFrame, key: str, rng: RowRandomGenerator
) -> DataFrame:
    """Assign each row a `key` sampled uniformly from `parents`, regardless of gaps in the parent keys."""
    indexed_parents = compute_running_totals(
        parents.select(key), [key], {"_index": F.lit(1)}
    )
    if not indexed_parents.totals["_index"]:
        raise EmptyParentTable(f"There is no {key} to draw from")
    assigned_df = df.withColumn(
        "_index", rng.integer(key, 1, indexed_parents.totals["_index"])
    )
    return assigned_df.join(indexed_parents.rows, "_index").drop("_index")


def top_up_unique(
    existing: DataFrame,
    candidates: DataFrame,
    key: str,
    unique_col: str,
    order_col: str,
    target_count: int | None = None,
) -> TopUpResult:
    """Deduplicate candidates on `unique_col`, keeping the earliest, and exclude values already in `existing`.

    New rows get consecutive keys after the maximum existing key, ordered by `order_col`. If `target_count`
    is given, at most that many are returned and any shortfall is reported.
    """
    first_values = (
        F.min_by(name, order_col).alias(name)
        for name in candidates.columns
        if name != unique_col
    )
    eligible_df = materialize(
        candidates.groupBy(unique_col)
        .agg(*first_values)
        .join(existing.select(unique_col), unique_col, "left_anti")
    )
    numbered = compute_running_totals(eligible_df, [order_col], {"_position": F.lit(1)})
    available = numbered.totals["_position"]
    requested = available if target_count is None else target_count
    new_key = F.col("_position") + get_max_key(existing, key)
    new_rows = numbered.rows.filter(F.col("_position") <= requested).select(
        new_key.alias(key), *candidates.columns
    )
    return TopUpResult(
        new_rows,
        added=min(requested, available),
        shortfall=max(requested - available, 0),
    )
