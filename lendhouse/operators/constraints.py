"""Queries that find violations of declared constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.model.spec import Check, Field, ForeignKey, Table


def is_too_long(text: Column, field: Field) -> Column:
    """Return whether `text` exceeds the field's maximum length in code points."""
    return F.char_length(text) > field.max_length


def build_violation_conditions(table: Table) -> dict[str, str]:
    """Map a description of each not-null or maximum length violation to the SQL condition that detects it."""
    violations = {}
    for field in table.fields:
        if field.required:
            violations[f"{field.name} is missing"] = f"{field.name} IS NULL"
        if field.max_length is not None:
            violations[f"{field.name} is too long"] = (
                f"char_length({field.name}) > {field.max_length}"
            )
    return violations


def find_detail_violations(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> list[str]:
    """Return a message for each violated detail store constraint. These are looser than the stage constraints.

    History tables have no unique keys, so only foreign keys between two insert-only tables are checked
    against the parent returned by `read_table`. Those foreign keys are nullable.
    """
    foreign_keys = [
        rule
        for rule in table.foreign_keys
        if not (table.versioned or rule.parent.versioned)
    ]
    exempt = {f"{rule.column} is missing" for rule in foreign_keys}
    conditions = {
        label: sql
        for label, sql in build_violation_conditions(table).items()
        if label not in exempt
    }
    checks = (
        rule for rule in table.rules if isinstance(rule, Check) and rule.in_every_layer
    )
    conditions |= {f"{rule.name} fails": f"NOT ({rule.condition})" for rule in checks}
    counts = (
        df.agg(
            *(F.expr(f"count_if({sql}) `{label}`") for label, sql in conditions.items())
        )
        .first()
        .asDict()
    )
    for rule in foreign_keys:
        orphans = find_missing_parents(df, table, rule, read_table(rule.parent))
        counts[f"{rule.column} is unknown"] = orphans.agg(F.sum("child_rows")).first()[
            0
        ]
    return [f"{label} in {count} rows" for label, count in counts.items() if count]


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Return the duplicated values of a simple or composite key, with their `row_count` and any `extra_aggs`."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .filter("row_count > 1")
    )


def count_nulls(df: DataFrame, table: Table) -> DataFrame:
    """Count nulls per required column, returning `column_name`, `null_rows` and `first_key` (lowest affected key)."""
    null_stats = (
        F.expr(
            f"struct('{field.name}' AS column_name, count_if({field.name} IS NULL) AS null_rows, "
            f"min({table.key}) FILTER (WHERE {field.name} IS NULL) AS first_key)"
        )
        for field in table.fields
        if field.required
    )
    return df.agg(F.array(*null_stats).alias("columns")).select(F.inline("columns"))


def find_missing_parents(
    df: DataFrame, table: Table, foreign_key: ForeignKey, parents: DataFrame
) -> DataFrame:
    """Return the `child_rows` count and lowest key of orphaned rows, per `column_name` and `missing_id`.

    Null foreign keys are ignored. Child rows are aggregated first, so a hot key cannot skew the join.
    """
    fk_counts = (
        df.filter(F.isnotnull(foreign_key.column))
        .groupBy(F.col(foreign_key.column).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"), F.min(table.key).alias("first_key"))
    )
    orphans = fk_counts.join(
        parents.select(F.col(foreign_key.column).alias("missing_id")),
        "missing_id",
        "left_anti",
    )
    return orphans.select(F.lit(foreign_key.column).alias("column_name"), "*")
