"""Column expressions for combining conditions and comparing row versions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )


def has_status(status: str) -> Column:
    """Check whether the status column exactly matches `status`."""
    return F.col("status") == status


def status_counts(statuses: Mapping[str, str]) -> list[Column]:
    """Build count aggregates from a mapping of output column name to status value."""
    return [
        F.count_if(has_status(status)).alias(name) for name, status in statuses.items()
    ]


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, treating two nulls as equal."""
    return ~left.eqNullSafe(right)


def changed_columns(before: str, after: str, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between the `before` and `after` structs."""
    changes = (
        F.when(F.expr(f"{before}.{name} IS DISTINCT FROM {after}.{name}"), name)
        for name in field_names
    )
    return F.concat_ws(",", *changes)
