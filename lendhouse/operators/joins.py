"""Joins optimized for skewed keys and large history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lendhouse.operators.skew import (
    hot_keys,
    is_broadcastable,
    cache_row_count,
    get_salt_bucket_count,
)
from lendhouse.sources.scratch import materialize

_LISTED = "_listed"
_PARENT_KEY = "_parent_key"
_PARENT_SALT = "_parent_salt"
_SALT = "_salt"


def lookup_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str,
    how: str = "left",
    *,
    where: Column | None = None,
    keys_like: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join `rows` to `parents` on `key`, keeping the columns of `rows` first.

    If either side is within the session's broadcast threshold, Spark is left to broadcast it. Otherwise,
    rows with a hot or null key are salted by a hash of their first column, which should be a row
    identifier, and only the parents of hot keys are replicated across the salt buckets.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti', and `where` is an additional join condition. Hot
    keys are detected by sampling `rows`, or `keys_like` if a cheaper table has the same size and hot keys.
    Pass known hot keys as `hot` to skip sampling.
    """
    parents = parents.withColumnRenamed(key, _PARENT_KEY)
    join_condition = F.col(key) == F.col(_PARENT_KEY)
    if where is not None:
        join_condition &= where
    sample_source = rows if keys_like is None else keys_like
    if not (is_broadcastable(parents) or is_broadcastable(sample_source)):
        hot = hot_keys(sample_source, key) if hot is None else hot
        # An upstream outer join may have produced many null keys, which sampling `keys_like` would miss.
        if hot or (sample_source is not rows and how == "left"):
            rows, parents = _add_salt(rows, parents, key, hot)
            join_condition &= F.col(_SALT) == F.col(_PARENT_SALT)
    return rows.join(parents, join_condition, how).drop(
        _PARENT_KEY, _PARENT_SALT, _SALT
    )


def with_membership_flag(
    rows: DataFrame,
    members: DataFrame,
    key: str,
    name: str,
    keys_from: DataFrame,
    unique_keys: bool = False,
) -> DataFrame:
    """Add a boolean column `name` for whether `key` is in `members`, whose keys must be distinct. Nulls get False.

    `keys_from` is a plain table containing every key in `rows`. If both sides are large, only their keys
    are shuffled to find the unmatched ones. If few are unmatched, the full rows are never shuffled.
    `unique_keys` rules out hot keys, so both deduplication before that shuffle and sampling are skipped.
    """
    members = members.select(key)
    has_match = F.isnotnull(_LISTED)
    if is_broadcastable(members) or is_broadcastable(keys_from):
        lookup_keys = prefilter_by_keys(members, keys_from, key)
        is_member = has_match
        hot = None
    else:
        lookup_keys = _find_unmatched_keys(keys_from, members, key, unique_keys)
        if lookup_keys is None:
            return rows.withColumn(name, F.isnotnull(key))
        is_member = F.isnotnull(key) & ~has_match
        hot = [] if unique_keys else None
    joined = lookup_join(
        rows,
        lookup_keys.withColumn(_LISTED, F.lit(True)),
        key,
        keys_like=keys_from,
        hot=hot,
    )
    return joined.select(*rows.columns, is_member.alias(name))


def prefilter_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the `stored` rows whose key is in `incoming`, possibly along with unmatched rows.

    A small incoming batch is broadcast against the stored table, so only matching rows are shuffled later,
    and its key range lets the scan skip most files. Large batches skip the filter, as it would only add a shuffle.
    """
    if not _should_prefilter(stored, incoming):
        return stored
    min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
    return stored.filter(F.col(key).between(min_key, max_key)).join(
        incoming.select(key), key, "left_semi"
    )


def semi_join_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return only the `stored` rows whose key is in `incoming`."""
    if _should_prefilter(stored, incoming):
        return prefilter_by_keys(stored, incoming, key)
    return stored.join(incoming.select(key).distinct(), key, "left_semi")


def set_aside(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the `stored` rows that `prefilter_by_keys` excludes."""
    if not _should_prefilter(stored, incoming):
        return stored.limit(0)
    return stored.join(incoming.select(key), key, "left_anti")


def _find_unmatched_keys(
    rows: DataFrame, members: DataFrame, key: str, unique_keys: bool
) -> DataFrame | None:
    """Return the distinct keys not in `members` and cache the row count of `rows`, or return None if all match."""
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = F.count("*").alias("rows")
    keys = rows.select(key).observe(input_metrics, row_count)
    unmatched_keys = (
        (keys if unique_keys else keys.distinct())
        .join(members, key, "left_anti")
        .distinct()
    )
    materialized = materialize(unmatched_keys.observe(output_metrics, row_count))
    if not output_metrics.get["rows"]:
        return None
    cache_row_count(rows, input_metrics.get["rows"])
    return materialized


def _should_prefilter(stored: DataFrame, incoming: DataFrame) -> bool:
    return not is_broadcastable(stored) and is_broadcastable(incoming)


def _add_salt(
    rows: DataFrame, parents: DataFrame, key: str, hot: list
) -> tuple[DataFrame, DataFrame]:
    num_buckets = get_salt_bucket_count(rows.sparkSession)
    hot_values = [value for value in hot if value is not None]
    is_hot = F.col(key).isNull() | F.col(key).isin(hot_values)
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(rows.columns[0]), num_buckets).cast("int")
    ).otherwise(0)
    max_salt = F.when(F.col(_PARENT_KEY).isin(hot_values), num_buckets - 1).otherwise(0)
    return rows.withColumn(_SALT, salt), parents.withColumn(
        _PARENT_SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
