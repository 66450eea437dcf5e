"""Exact per-column statistics of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from lendhouse.operators import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, distinct count and the frequency of its most common value.

    String columns also get an empty-string count and a maximum length. Each column is scanned separately
    and grouped by value, so partial aggregation reduces a hot value to one row per task.
    """
    return union_all(_profile_column(df, field) for field in df.schema)


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    is_string = isinstance(field.dataType, StringType)
    value_counts = df.groupBy(F.col(field.name).alias("value")).agg(
        F.count("*").alias("holders")
    )
    return value_counts.selectExpr(
        f"'{field.name}' AS column_name",
        "coalesce(sum(holders), 0) AS row_count",
        "coalesce(sum(holders) FILTER (WHERE value IS NULL), 0) AS null_rows",
        "count(value) AS distinct_values",
        "coalesce(max(holders) FILTER (WHERE value IS NOT NULL), 0) AS top_value_rows",
        (
            "coalesce(sum(holders) FILTER (WHERE value = ''), 0) AS empty_rows"
            if is_string
            else "bigint(NULL) empty_rows"
        ),
        (
            "max(char_length(value)) AS max_length"
            if is_string
            else "int(NULL) AS max_length"
        ),
    )
