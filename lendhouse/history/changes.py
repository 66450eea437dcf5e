"""Change detection between loads, and between the warehouse and the source.

An archive holds staged rows from multiple loads, including duplicates left by retried writes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.clients import score_band
from lendhouse.functions.conditions import (
    changed_columns,
    is_distinct_from,
    first_matching_label,
)
from lendhouse.functions.dates import days_between, instant
from lendhouse.functions.exact import mean, percentage
from lendhouse.model.spec import LOAD_DTTM, Table
from lendhouse.model.tables import APPLICATIONS
from lendhouse.operators.batches import (
    get_earliest_records,
    get_latest_records,
    filter_loaded_as_of,
)
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.skew import deduplicate_if_skewed


def detect_pending_changes(
    source_df: DataFrame, archive: DataFrame, table: Table
) -> DataFrame:
    """Return keys that are 'new' in the source, 'missing' from it, or 'changed' since their last load."""
    attributes = F.struct(*table.attributes)
    loaded = get_latest_records(archive, table.key).select(
        table.key, attributes.alias("loaded"), LOAD_DTTM
    )
    current = source_df.select(table.key, attributes.alias("present"))
    change_type = first_matching_label(
        {
            "new": F.isnull("loaded"),
            "missing": F.isnull("present"),
            "changed": F.lit(True),
        }
    )
    diff_columns = F.when(
        change_type == "changed", changed_columns("loaded", "present", table.attributes)
    )
    return (
        loaded.join(current, table.key, "full")
        .filter(is_distinct_from(F.col("loaded"), F.col("present")))
        .select(
            table.key,
            change_type.alias("change_type"),
            diff_columns.alias("changed_columns"),
            F.col(LOAD_DTTM).alias("last_load_dttm"),
        )
    )


def detect_application_drift(applications: DataFrame, archive: DataFrame) -> DataFrame:
    """Return applications 'changed' or 'deleted' since their first load, the version an insert-only table keeps."""
    attributes = F.struct(*APPLICATIONS.attributes)
    stored = get_earliest_records(archive, "applicationid").select(
        "applicationid", attributes.alias("stored")
    )
    is_in_source = F.isnotnull("present")
    return (
        stored.join(
            applications.select("applicationid", attributes.alias("present")),
            "applicationid",
            "left",
        )
        .filter(is_distinct_from(F.col("stored"), F.col("present")))
        .select(
            "applicationid",
            F.when(is_in_source, "changed").otherwise("deleted").alias("drift"),
            F.when(
                is_in_source,
                changed_columns("stored", "present", APPLICATIONS.attributes),
            ).alias("changed_columns"),
            F.col("stored.status").alias("stored_status"),
            F.col("present.status").alias("source_status"),
            (F.col("present.requestedamount") - F.col("stored.requestedamount")).alias(
                "amount_difference"
            ),
        )
    )


def compute_attribute_churn(archive: DataFrame, table: Table) -> DataFrame:
    """Count, per load and attribute, rows compared with their prior version and those changed, cleared or reverted."""
    load_window = Window.partitionBy(table.key).orderBy(LOAD_DTTM)
    lag_columns = {
        f"{prefix}_{name}": F.lag(name, offset).over(load_window)
        for offset, prefix in ((1, "previous"), (2, "before"))
        for name in (*table.attributes, LOAD_DTTM)
    }

    def build_counts_sql(name: str) -> str:
        changed = f"previous_{LOAD_DTTM} IS NOT NULL AND {name} IS DISTINCT FROM previous_{name}"
        return (
            f"struct('{name}' AS attribute, count(previous_{LOAD_DTTM}) AS compared, count_if({changed}) AS changed, "
            f"count_if({changed} AND {name} IS NULL) AS cleared, "
            f"count_if({changed} AND before_{LOAD_DTTM} IS NOT NULL AND {name} <=> before_{name}) AS reverted)"
        )

    return (
        _deduplicate_loads(archive, table.key)
        .withColumns(lag_columns)
        .groupBy(LOAD_DTTM)
        .agg(
            F.array(
                *(F.expr(build_counts_sql(name)) for name in table.attributes)
            ).alias("attributes")
        )
        .select(LOAD_DTTM, F.inline("attributes"))
    )


def compute_status_transitions(archive: DataFrame) -> DataFrame:
    """Return the transition count, application count and mean days elapsed per status pair in consecutive loads."""
    load_window = Window.partitionBy("applicationid").orderBy(LOAD_DTTM)
    transitions = (
        deduplicate_if_skewed(
            archive.selectExpr("applicationid", LOAD_DTTM, "status AS to_status"),
            "applicationid",
        )
        .withColumns(
            {
                "from_status": F.lag("to_status").over(load_window),
                "since": F.lag(LOAD_DTTM).over(load_window),
            }
        )
        .filter(F.col("since") < F.col(LOAD_DTTM))
    )
    return transitions.groupBy("from_status", "to_status").agg(
        F.count("*").alias("step_count"),
        F.count_distinct("applicationid").alias("application_count"),
        mean(days_between("since", LOAD_DTTM), 12).alias("avg_days"),
    )


def compute_score_band_migration(
    client_archive: DataFrame, scores: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the clients loaded as of `start`, grouped by their score bands at `start` and `end`."""
    score_ids = (
        filter_loaded_as_of(client_archive, end)
        .groupBy("clientid")
        .agg(
            F.max_by(
                "creditscoreid",
                F.when(F.col(LOAD_DTTM) <= instant(start), F.col(LOAD_DTTM)),
            ).alias("from_id"),
            F.max_by("creditscoreid", LOAD_DTTM).alias("to_id"),
        )
        .filter("from_id IS NOT NULL")
    )
    client_scores = score_ids
    for prefix in ("from", "to"):
        score_id = F.col("creditscoreid").alias(f"{prefix}_id")
        score_lookup = scores.select(score_id, F.col("score").alias(f"{prefix}_score"))
        client_scores = lookup_join(
            client_scores,
            score_lookup,
            f"{prefix}_id",
            keys_like=client_archive.select(score_id),
        )
    return (
        client_scores.groupBy(
            score_band("from_score").alias("from_band"),
            score_band("to_score").alias("to_band"),
        )
        .agg(F.count("*").alias("client_count"))
        .withColumn(
            "share",
            percentage(
                "client_count",
                F.sum("client_count").over(Window.partitionBy("from_band")),
            ),
        )
    )


def _deduplicate_loads(archive: DataFrame, key: str) -> DataFrame:
    """Keep one row per key and load, partitioned and sorted so a downstream load window needs no extra shuffle."""
    previous_load = F.lag(LOAD_DTTM).over(Window.partitionBy(key).orderBy(LOAD_DTTM))
    flagged = deduplicate_if_skewed(archive, key).withColumn(
        "is_first_copy", is_distinct_from(previous_load, F.col(LOAD_DTTM))
    )
    return flagged.filter("is_first_copy").drop("is_first_copy")
