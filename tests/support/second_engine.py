"""Query a data directory with DuckDB to independently validate Spark job results."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.frames import in_order, collect_sorted_rows


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return in_order(connection.sql(query).fetchall())


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that columns and rows match the DuckDB result, ignoring row order and rounding floats to 10 decimals."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        assert actual_df.columns == expected.columns
        assert _round_floats(collect_sorted_rows(actual_df)) == _round_floats(
            in_order(expected.fetchall())
        )


def _round_floats(rows: list[tuple]) -> list[tuple]:
    return [
        tuple(round(value, 10) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
