"""Row-level merge logic for insert-only, SCD Type 2 and upsert strategies. Nothing is written here.

Stage rows may span multiple batches and contain duplicates. A single shuffle by key resolves all of them,
with the same result as merging the batches sequentially, oldest first. The result is flagged in three columns:

    IS_REPEAT      the row duplicates the key and load time of another stage row, which is counted instead
    IS_INSERT      the row is inserted into the table
    IS_CONFLICT    the row differs from another record with the same key and load time
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.conditions import any_of, is_distinct_from
from lendhouse.model.spec import LOAD_DTTM, VALID_FROM, VALID_TO, Table
from lendhouse.operators.batches import Batches
from lendhouse.operators.joins import with_membership_flag
from lendhouse.operators.skew import is_broadcastable
from lendhouse.operators.versions import IS_CHANGE, PREVIOUS, detect_changes

IS_REPEAT = "_is_repeat"
IS_INSERT = "_is_insert"
IS_CONFLICT = "_is_conflict"

FIRST_LOAD = "first_load_dttm"
LAST_LOAD = "last_load_dttm"

# A table with at least this fraction of a snapshot's row count is assumed to contain most of its keys.
MOSTLY_STORED = 0.9


def mark_new_keys(
    target_df: DataFrame, batches: Batches, table: Table, target_row_count: int
) -> DataFrame:
    """Flag stage rows for an insert-only merge: each key's first row is an insert unless the key already exists.

    `target_row_count` is the number of rows in `target_df`, used only to choose the join strategy.
    """
    if batches.unique_keys:
        flagged = batches.rows.selectExpr(
            "*", "true AS _is_first", f"false AS {IS_REPEAT}", f"false AS {IS_CONFLICT}"
        )
    else:
        key_window = Window.partitionBy(table.key).orderBy(LOAD_DTTM)
        previous_load = F.lag(LOAD_DTTM).over(key_window)
        is_duplicate = previous_load.eqNullSafe(F.col(LOAD_DTTM))
        is_change = any_of(
            is_distinct_from(F.col(name), F.lag(name).over(key_window))
            for name in table.attributes
        )
        flags = {
            "_is_first": previous_load.isNull(),
            IS_REPEAT: is_duplicate,
            IS_CONFLICT: is_duplicate & is_change,
        }
        flagged = batches.thinned(table.key).withColumns(flags)
    return _with_is_stored_flag(
        flagged, target_df, batches, table.key, target_row_count
    ).selectExpr(
        *table.stage_schema.names,
        IS_REPEAT,
        f"_is_first AND NOT _is_stored AS {IS_INSERT}",
        IS_CONFLICT,
    )


def mark_new_versions(
    history_df: DataFrame, stage_df: DataFrame, table: Table, keep_unchanged: bool
) -> DataFrame:
    """Flag existing versions (null load time) and stage rows for an SCD Type 2 merge, recomputing VALID_TO.

    A stage row is an insert if it differs from its key's previous state, or if `keep_unchanged` is set.
    Each version is closed by the first later row that differs from it.
    """
    incoming = stage_df.withColumn(VALID_FROM, F.col(LOAD_DTTM))
    combined_df = history_df.drop(VALID_TO).unionByName(
        incoming, allowMissingColumns=True
    )
    same_valid_from = f"{PREVIOUS}.{VALID_FROM} <=> {VALID_FROM}"
    return detect_changes(
        combined_df, table.key, table.attributes, then_by=[LOAD_DTTM]
    ).selectExpr(
        "*",
        f"({PREVIOUS}.{LOAD_DTTM} = {LOAD_DTTM}) IS TRUE AS {IS_REPEAT}",
        f"NOT {same_valid_from} AND ({IS_CHANGE} OR {keep_unchanged}) AS {IS_INSERT}",
        f"{same_valid_from} AND {IS_CHANGE} AS {IS_CONFLICT}",
    )


def kept_versions(flagged: DataFrame, table: Table) -> DataFrame:
    """Select the existing and newly inserted versions from the output of `mark_new_versions`."""
    return flagged.filter(f"{LOAD_DTTM} IS NULL OR {IS_INSERT}").select(
        *table.history_schema.names
    )


def latest_states(target_df: DataFrame, stage_df: DataFrame, table: Table) -> DataFrame:
    """Upsert stage rows, keeping each key's latest record with FIRST_LOAD and LAST_LOAD, in any arrival order."""
    incoming = stage_df.withColumnRenamed(LOAD_DTTM, LAST_LOAD).withColumn(
        FIRST_LOAD, F.col(LAST_LOAD)
    )
    latest_values = (F.max_by(name, LAST_LOAD).alias(name) for name in table.attributes)
    load_times = F.min(FIRST_LOAD).alias(FIRST_LOAD), F.max(LAST_LOAD).alias(LAST_LOAD)
    return (
        target_df.unionByName(incoming)
        .groupBy(table.key)
        .agg(*latest_values, *load_times)
    )


def _with_is_stored_flag(
    df: DataFrame,
    target_df: DataFrame,
    batches: Batches,
    key: str,
    target_row_count: int,
) -> DataFrame:
    """Flag existing keys, shuffling full rows only if many are new. Nightly snapshots mostly hold existing keys."""
    target_keys = target_df.select(key)
    stage_df = batches.rows
    is_snapshot = batches.unique_keys
    can_broadcast = is_broadcastable(target_keys) or is_broadcastable(stage_df)
    if can_broadcast or (
        is_snapshot and target_row_count >= MOSTLY_STORED * batches.row_count()
    ):
        return with_membership_flag(
            df,
            target_keys,
            key,
            "_is_stored",
            keys_from=stage_df,
            unique_keys=is_snapshot,
        )
    return df.join(
        target_keys.withColumn("_is_stored", F.lit(True)), key, "left"
    ).fillna(False, ["_is_stored"])
