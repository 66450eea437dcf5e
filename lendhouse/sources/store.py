"""Parquet tables that follow the write-audit-publish pattern.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot replace a table that
the same job reads. Here every write goes to a new folder, and a small manifest lists the folders that
make up each table. A job that fails or is killed therefore leaves the last published state intact:

    <path>/manifests/00000007.json    each table's schema and data paths, and metadata about the last load
    <path>/data/<id>/                 immutable Parquet files

A store supports one writer at a time. Published folders are never deleted; see `Store.unused_folders`.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendhouse.sources.files import Folder
from lendhouse.sources.source import as_ddl, create_empty_df

ROWS = "rows"

_MANIFESTS = "manifests"
_DATA = "data"


def rows_per_file(row_count: int) -> int:
    """Return the row limit per file for tables updated via `Revision.take_files`: a clamped fraction of `row_count`."""
    return min(max(row_count // 32, 1_000), 1_000_000)


class Store:
    """A group of tables with declared schemas that are committed atomically. Unwritten tables read as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schemas: Mapping[str, StructType | str]
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schemas = {table: as_ddl(schema) for table, schema in schemas.items()}

    def create(self) -> None:
        """Publish empty tables with their declared schemas, unless the store already exists."""
        if not self._manifest()["number"]:
            self._publish(Revision(self, {}, {}), number=1)

    def read(self, table: str = ROWS, *other_tables: str) -> DataFrame:
        """Read the latest published snapshot of `table`, unioned with any `other_tables` of the same schema.

        The returned DataFrame is unaffected by later revisions.
        """
        return self.scan(table, self.parts(table, *other_tables))

    def parts(self, *tables: str) -> list[str]:
        """Return the relative paths of the tables' currently published folders and files."""
        folders = self._manifest()["folders"]
        return [name for table in tables for name in folders.get(table, [])]

    def location(self, *tables: str) -> str | None:
        """Return a glob of the tables' published paths that any Spark job can read, or None if there are none."""
        paths = self.parts(*tables)
        return self.folder.child(f"{{{','.join(paths)}}}") if paths else None

    def facts(self) -> dict[str, Any]:
        """Return the metadata of the latest published revision."""
        return self._manifest()["facts"]

    @contextmanager
    def revise(self) -> Iterator[Revision]:
        """Open a revision that is committed atomically when the block exits, or rolled back if it raises."""
        manifest = self._manifest()
        revision = Revision(self, manifest["folders"], manifest["facts"])
        try:
            yield revision
        except BaseException:
            revision.discard()
            raise
        self._publish(revision, manifest["number"] + 1)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest manifest, for a retention job to expire."""
        referenced = {
            name.split("/")[1]
            for names in self._manifest()["folders"].values()
            for name in names
        }
        return [
            self.folder.child(f"{_DATA}/{name}")
            for name in self.folder.names(_DATA)
            if name not in referenced
        ]

    def scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given folders or files with the table's declared schema."""
        if not folders:
            return create_empty_df(self.spark, self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(
            *map(self.folder.child, folders)
        )

    def _manifest(self) -> dict[str, Any]:
        name = self.folder.last_name(_MANIFESTS)
        if name is None:
            return {"number": 0, "folders": {}, "facts": {}}
        return json.loads(self.folder.read_text(f"{_MANIFESTS}/{name}"))

    def _publish(self, revision: Revision, number: int) -> None:
        manifest = {
            "number": number,
            "schemas": self.schemas,
            "folders": revision.folders,
            "facts": revision.facts,
        }
        text = json.dumps(manifest, indent=1)
        self.folder.create_text(
            f"{_MANIFESTS}/{number:08d}.json", text, via=f"_{uuid.uuid4().hex}.json"
        )


class Revision:
    """A pending transaction on a store. `facts` holds small JSON metadata values that are published with the data."""

    def __init__(
        self,
        store: Store,
        folders: Mapping[str, Sequence[str]],
        facts: Mapping[str, Any],
    ) -> None:
        self.folders = {
            table: list(folders.get(table, [])) for table in (*folders, *store.schemas)
        }
        self.facts = dict(facts)
        self._store = store
        self._written: list[str] = []

    def read(self, table: str = ROWS, *other_tables: str) -> DataFrame:
        """Like `Store.read`, but including this revision's uncommitted changes."""
        return self._store.scan(
            table,
            [
                folder
                for name in (table, *other_tables)
                for folder in self.folders[name]
            ],
        )

    def clear(self, *tables: str) -> None:
        """Truncate the tables in this revision, without deleting their files."""
        for table in tables:
            self.folders[table] = []

    def take_files(
        self, table: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Drop the files with rows matching `row_filter` from this revision, and return all rows of those files.

        This is a copy-on-write update: the caller writes back the rows to retain. Other files are not rewritten.
        """
        if not self.folders[table]:
            return self.read(table)
        with_file_name_df = self.read(table).withColumn(
            "_file", F.col("_metadata.file_name")
        )
        affected_names = {
            name
            for (name,) in row_filter(with_file_name_df)
            .select("_file")
            .distinct()
            .collect()
        }
        retained_paths, files_to_rewrite = [], []
        for entry in self.folders[table]:
            files = self._files(entry)
            affected_files = {
                file for file in files if posixpath.basename(file) in affected_names
            }
            retained_paths += (
                [file for file in files if file not in affected_files]
                if affected_files
                else [entry]
            )
            files_to_rewrite += sorted(affected_files)
        self.folders[table] = retained_paths
        return self._store.scan(table, files_to_rewrite)

    def append(
        self, rows: DataFrame, table: str = ROWS, file_rows: int = 0
    ) -> DataFrame:
        """Append rows to a table and read them back. If set, `file_rows` limits the number of rows per file."""
        name = self._new_folder()
        rows.write.option("maxRecordsPerFile", file_rows).parquet(
            self._store.folder.child(name)
        )
        self.folders[table].append(name)
        return self._store.scan(table, [name])

    def replace(self, rows: DataFrame, table: str = ROWS) -> DataFrame:
        """Overwrite a table with `rows`, which may be derived from the table itself."""
        self.clear(table)
        return self.append(rows, table)

    def split(
        self,
        rows: DataFrame,
        condition: Column,
        into: str,
        otherwise: str,
        file_rows: int = 0,
        order: Sequence[str] = (),
    ) -> None:
        """Append rows matching `condition` to the `into` table and the rest to `otherwise`, in a single pass."""
        name, flag = self._new_folder(), f"in_{into}"
        flagged = rows.withColumn(
            flag, condition.eqNullSafe(True)
        ).sortWithinPartitions(flag, *order)
        flagged.write.option("maxRecordsPerFile", file_rows).partitionBy(flag).parquet(
            self._store.folder.child(name)
        )
        for table, partition in (
            (into, f"{name}/{flag}=true"),
            (otherwise, f"{name}/{flag}=false"),
        ):
            if self._store.folder.exists(partition):
                self.folders[table].append(partition)

    def added(self, table: str = ROWS) -> DataFrame:
        """Return the rows added to a table in this revision."""
        return self._store.scan(
            table,
            [
                name
                for name in self.folders[table]
                if name.startswith(tuple(self._written))
            ],
        )

    def withdraw_last(self, table: str = ROWS) -> None:
        """Roll back the last `append`. Used when it wrote no rows."""
        name = self._written.pop()
        self.folders[table].remove(name)
        self._store.folder.remove(name)

    def discard(self) -> None:
        """Delete the folders written by this unpublished revision."""
        for name in self._written:
            self._store.folder.remove(name)

    def _files(self, entry: str) -> list[str]:
        if entry.endswith(".parquet"):
            return [entry]
        return [
            f"{entry}/{name}"
            for name in self._store.folder.names(entry)
            if name.endswith(".parquet")
        ]

    def _new_folder(self) -> str:
        name = f"{_DATA}/{uuid.uuid4().hex}"
        self._written.append(name)
        return name


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the single-table store at `path` with `rows` and return the stored table."""
    with Store(rows.sparkSession, path, {ROWS: rows.schema}).revise() as revision:
        return revision.replace(rows)
