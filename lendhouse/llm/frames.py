"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.operators.joins import lookup_join
from lendhouse.operators.skew import FEW_ROWS, get_salt_bucket_count
from lendhouse.sources.scratch import materialize

# Names of the columns returned by `row_key`.
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def sanitized_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> list[Column]:
    """Return a composite key shared only by exact duplicates, even when document IDs are null or not unique."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand `struct` into top-level columns, overwriting any with the same name."""
    temp_name = temp_column_name()
    packed = rows.withColumn(temp_name, struct)
    return packed.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in packed.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def join_on_row_key(docs: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Left-join column `name` from `lookup`, which must be unique on ROW_KEY. Unmatched documents get null."""
    aliases = {column: temp_column_name() for column in (*ROW_KEY, name)}
    lookup = lookup.select(
        *(F.col(column).alias(alias) for column, alias in aliases.items())
    )
    doc_id, text_hash = row_key()
    join_condition = doc_id.eqNullSafe(F.col(aliases["doc_id"])) & (
        text_hash == F.col(aliases["text_hash"])
    )
    return (
        docs.join(lookup, join_condition, "left")
        .withColumn(name, F.col(aliases[name]))
        .drop(*aliases.values())
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and immediately clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    original_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def hash_sample(rows: DataFrame, draw: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by the hash column `draw`.

    A map-side filter drops most unsampled rows, so the input to the final task does not grow with the table.
    """
    modulus = max(rows.count() // (2 * max_rows), 1)
    return (
        rows.filter(F.pmod(F.xxhash64(draw), modulus) == 0)
        .orderBy(draw)
        .limit(max_rows)
    )


def salted_join_by_counts(
    rows: DataFrame, key_counts: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Inner-join `rows` to a materialized table whose `count_column` holds their row count per `key`.

    The counts identify hot keys without scanning `rows`. Hot keys are salted using the first column of `rows`.
    """
    hot_keys = (
        key_counts.filter(F.col(count_column) > FEW_ROWS)
        .orderBy(F.desc(count_column))
        .limit(get_salt_bucket_count(rows.sparkSession))
    )
    return lookup_join(
        rows,
        key_counts,
        key,
        "inner",
        hot=[row[key] for row in hot_keys.select(key).collect()],
    )
