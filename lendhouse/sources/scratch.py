"""Working folders under `spark.checkpoint.dir`, which all executors share and whose files outlive them."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lendhouse.sources.files import Folder

_tables_in_scope: ContextVar[list[tuple[Folder, str]]] = ContextVar("tables_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    parent, name = posixpath.split(tempfile.mkdtemp(prefix="lendhouse-"))
    Folder(spark, parent).remove_on_exit(name)
    sc.setCheckpointDir(posixpath.join(parent, name))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path under the shared folder."""
    return output_dir or posixpath.join(
        get_shared_folder(spark), _generate_unique_name(label)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary Parquet table in the shared folder and read it back.

    Unlike caching, this truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    The table is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = df.sparkSession
    folder = Folder(spark, get_shared_folder(spark))
    name = _generate_unique_name("step")
    scoped_tables = _tables_in_scope.get(None)
    if scoped_tables is not None:
        scoped_tables.append((folder, name))
    df.write.parquet(folder.child(name))
    if scoped_tables is None:
        folder.remove_on_exit(name)
    return spark.read.schema(df.schema).parquet(folder.child(name))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that the current thread materialized inside the block."""
    scoped_tables: list[tuple[Folder, str]] = []
    token = _tables_in_scope.set(scoped_tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for folder, name in scoped_tables:
            folder.remove(name)


def _generate_unique_name(label: str) -> str:
    return f"lendhouse-{label}-{uuid.uuid4().hex}"
