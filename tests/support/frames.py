"""Helpers for converting between tuples, DataFrames and Parquet tables."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhouse.model.tables import (
    ARCHIVED_TABLES,
    EXPORT_NAME,
    EXPORT_SCHEMA,
    LEDGER_NAME,
    LEDGER_SCHEMA,
    TABLES,
)

SCHEMAS = {
    **{table.source_name: table.schema for table in TABLES},
    **{table.archive_name: table.stage_schema for table in ARCHIVED_TABLES},
    LEDGER_NAME: LEDGER_SCHEMA,
    EXPORT_NAME: EXPORT_SCHEMA,
}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, selecting only `columns` if given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_counts = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_counts.values()) / partition_counts.total()


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all tables to `data_dir` and return its path. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
