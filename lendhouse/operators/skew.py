"""Table size checks and hot key detection.

These only affect how work is distributed across tasks, never query results.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.session import get_shuffle_partitions

MAX_SALT_BUCKETS = 1024

# A single task can handle this many rows regardless of key distribution.
FEW_ROWS = 100_000

# Samples are sized so that every hot key is expected to have at least this many sampled rows.
HOT_ROWS_IN_SAMPLE = 200

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_few_rows(df: DataFrame) -> bool:
    """Return whether `df` is small enough to ignore skew.

    Size in bytes is not sufficient on its own, since duplicate rows compress to almost nothing.
    """
    return is_broadcastable(df) and _get_row_count(df) <= FEW_ROWS


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets N per hot key. A key is hot if it has more than 1/N of the rows."""
    return min(4 * get_shuffle_partitions(spark), MAX_SALT_BUCKETS)


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of `key`, including null, estimated from a sample.

    The number of values is roughly bounded by `get_salt_bucket_count`.
    """
    sample_df, sample_size = _sample_keys(df, key)
    hot_keys_df = (
        sample_df.groupBy(key)
        .count()
        .filter(
            F.col("count")
            > max(sample_size / get_salt_bucket_count(df.sparkSession), 1)
        )
    )
    return [row[key] for row in hot_keys_df.collect()]


def sampled_join(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Approximate a join for skew detection, since a hot parent row makes its own foreign keys hot.

    Only a sample of the keys is broadcast and joined to `parent_df`, which avoids a shuffle.
    """
    if is_broadcastable(df):
        return parent_df.limit(0)
    sample_df, _ = _sample_keys(df, key)
    return parent_df.join(F.broadcast(sample_df), key)


def deduplicate_if_skewed(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate `df` if `key` is skewed, ahead of a per-key window that must itself ignore duplicates.

    A few duplicates cost the window less than the shuffle needed to remove them. When a key is hot, they
    are dropped, mostly by map-side partial aggregation.
    """
    return df.distinct() if not has_few_rows(df) and hot_keys(df, key) else df


def cache_row_count(df: DataFrame, row_count: int) -> None:
    """Cache a known row count so that skew checks do not need to compute it."""
    _row_count_cache[df] = row_count


def _get_row_count(df: DataFrame) -> int:
    """Return the row count, cached so that checking several keys counts the DataFrame only once."""
    if df not in _row_count_cache:
        _row_count_cache[df] = df.count()
    return _row_count_cache[df]


def _sample_keys(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return a sample of the keys and its expected size, at most MAX_SALT_BUCKETS * HOT_ROWS_IN_SAMPLE."""
    row_count = _get_row_count(df)
    sample_size = min(
        row_count, get_salt_bucket_count(df.sparkSession) * HOT_ROWS_IN_SAMPLE
    )
    return df.select(key).sample(sample_size / max(row_count, 1), seed=0), sample_size
