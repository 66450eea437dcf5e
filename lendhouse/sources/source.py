"""The source system interface used by jobs, with a basic implementation backed by a folder of Parquet tables."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendhouse.model.spec import Table
from lendhouse.model.tables import (
    EXPORT_NAME,
    EXPORT_SCHEMA,
    LEDGER_NAME,
    LEDGER_SCHEMA,
)
from lendhouse.operators import union_all
from lendhouse.operators.batches import get_latest_records_as_of
from lendhouse.sources.files import Folder


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in schema
        )
    )


def as_ddl(schema: StructType | str) -> str:
    """Format a schema as a single-line DDL string."""
    if isinstance(schema, str):
        return " ".join(schema.split())
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `LIMIT 0` lets the optimizer detect that it is empty and eliminate joins with it."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{as_ddl(schema)}>>)) LIMIT 0"
    )


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Convert a small list of log records to a single-partition DataFrame, so it is written as one file."""
    arrow_table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


class Source(ABC):
    """Base class for sources of named tables, which are read with their declared schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def load(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        """Read a full table, projected to `schema`. The integer `partition_column` may be used for parallel reads."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether a table exists."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""

    def read(self, table: Table) -> DataFrame:
        """Read the current state of an entity."""
        return self.load(table.source_name, table.schema, table.key)

    def snapshot(self, table: Table) -> DataFrame:
        """Like `read`, for jobs that need a consistent snapshot across multiple scans."""
        return self.read(table)

    def archive(self, table: Table) -> DataFrame:
        """Read an entity's archived stage batches, including duplicates from retried writes."""
        return self.load(table.archive_name, table.stage_schema, table.key)

    def current(self, table: Table, as_of: datetime) -> DataFrame:
        """Read an entity for reporting: the latest records loaded by `as_of` if versioned, else its current state."""
        return (
            get_latest_records_as_of(self.archive(table), table.key, as_of)
            if table.versioned
            else self.read(table)
        )

    def ledger(self) -> DataFrame:
        """Read the control totals reported by the source per table and day."""
        return self.load(LEDGER_NAME, LEDGER_SCHEMA)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of the text exports."""
        return self.load(EXPORT_NAME, EXPORT_SCHEMA, "lineid")


class FolderSource(Source):
    """A source whose tables are stored as `<folder>/<name>.parquet`, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder)

    def load(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).exists(f"{name}.parquet")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))

    def stream(self, table: Table, files_per_delivery: int | None = None) -> DataFrame:
        """Stream an entity's files, oldest first. By default, a micro-batch includes all available files."""
        return self._stream(table.source_name, table.schema, files_per_delivery)

    def stream_archive(
        self, table: Table, files_per_delivery: int | None = None
    ) -> DataFrame:
        """Stream an entity's stage batches. The files must arrive in load order."""
        return self._stream(table.archive_name, table.stage_schema, files_per_delivery)

    def _stream(
        self, name: str, schema: StructType, files_per_delivery: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if files_per_delivery:
            reader = reader.option("maxFilesPerTrigger", files_per_delivery)
        # Raise maxFileAge so old files are never skipped. A glob, unlike a plain path, can also match a single file.
        return reader.option("maxFileAge", "36500d").parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")


class OverlaySource(Source):
    """The union of a read-only base source and a second source that receives all appends."""

    def __init__(self, base: Source, additions: Source) -> None:
        super().__init__(base.spark)
        self.base = base
        self.additions = additions

    def load(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> DataFrame:
        dfs = (
            layer.load(name, schema, partition_column)
            for layer in (self.base, self.additions)
            if layer.has(name)
        )
        return union_all([create_empty_df(self.spark, schema), *dfs])

    def has(self, name: str) -> bool:
        return self.base.has(name) or self.additions.has(name)

    def append(self, name: str, df: DataFrame) -> None:
        self.additions.append(name, df)


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a data folder and return them in the same order."""
    source = FolderSource(spark, folder)
    return [source.read(table) for table in tables]
