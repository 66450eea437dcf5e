"""Entry points that run a warehouse job on a data directory and return its output.

If `warehouse_dir` is omitted, the job uses a new warehouse in the session's shared directory.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.defaults import LOAD_TIME, REPORT_TIME
from lendhouse.errors import SourceNotReady, StageFailed
from lendhouse.functions.dates import instant
from lendhouse.marts.monthly import compute_application_volume, with_month
from lendhouse.model.marts import APPLICATIONS_MART, CLIENTS_MART, LOANS_MART
from lendhouse.model.spec import LOAD_DTTM
from lendhouse.model.tables import (
    APPLICATIONS,
    ARCHIVED_TABLES,
    CLIENTS,
    LEDGER_SCHEMA,
    TABLES,
)
from lendhouse.operators.batches import Batches, filter_by_load_date
from lendhouse.operators.ordered import get_max_key, compute_running_totals
from lendhouse.plans.ledger import get_daily_readiness, record_deliveries
from lendhouse.plans.merging import read_archived_batches, merge_pending
from lendhouse.plans.nightly import run_nightly_load
from lendhouse.plans.refreshing import rebuild_marts, refresh_affected_months
from lendhouse.sources.scratch import materialize, resolve_output_folder
from lendhouse.sources.source import FolderSource
from lendhouse.sources.store import ROWS, Store
from lendhouse.warehouse.layout import Warehouse

logger = logging.getLogger(__name__)

_APPLICATION_SUMMARY_COLUMNS = [
    "month",
    "total_applications",
    "unique_clients",
    "approved",
]


def stage_to_dds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Merge all pending batches into the detail store and return one audit row per table and batch.

    Tables without a batch archive are loaded as a single snapshot at `load_time`.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    unarchived_tables = (table for table in TABLES if table not in ARCHIVED_TABLES)
    snapshots = {
        table: Batches.of_snapshot(source.read(table), load_time, table.source_name)
        for table in unarchived_tables
    }
    last_audit_id = warehouse.audit.last_id()
    merge_pending(warehouse, snapshots | read_archived_batches(source))
    return warehouse.audit.read(after=last_audit_id).select(
        "source_table",
        "load_dttm",
        "num_rows_extracted",
        "num_rows_loaded",
        "num_rows_after",
        "status",
    )


def refresh_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Rebuild the three marts using the tables in `data_dir` as the detail store, and return a monthly summary."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    rebuild_marts(
        warehouse, as_of, partial(source.current, as_of=as_of), source.archive(CLIENTS)
    )
    marts = warehouse.marts
    loans = marts.read(LOANS_MART).select(
        "month", "loans_issued", "total_amount_issued", "overdue_loans"
    )
    clients = marts.read(CLIENTS_MART).selectExpr(
        "month", "new_clients", "total_applications AS profiled_applications"
    )
    applications = marts.read(APPLICATIONS_MART).select(*_APPLICATION_SUMMARY_COLUMNS)
    return applications.join(loans, "month", "left").join(clients, "month", "left")


def nightly_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Backfill earlier batches, run the nightly load and return a monthly summary from the marts.

    The result is empty if the ledger blocks the load or a stage table fails validation.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    merge_pending(
        warehouse,
        {
            table: batches.before(load_time)
            for table, batches in read_archived_batches(source).items()
        },
    )
    try:
        run_nightly_load(source, warehouse, load_time)
    except (SourceNotReady, StageFailed) as error:
        _handle_validation_error(error)
        return _summarize_lending(warehouse).limit(0)
    return _summarize_lending(warehouse)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh a monthly volume mart as batches are merged. `added` counts the latest batch's new applications."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    applications = warehouse.detail(APPLICATIONS)
    mart = Store(
        spark,
        warehouse.folder("dm_volume"),
        {ROWS: _get_monthly_volume_and_delta(applications.with_load_times()).schema},
    )
    batches = Batches.of_archive(FolderSource(spark, data_dir).archive(APPLICATIONS))
    latest_load = max(batches.load_times, default=datetime.min)

    for candidates in (
        [batches]
        if latest_load in applications.merged_loads()
        else [batches.before(latest_load), batches]
    ):
        applications.merge(applications.pending(candidates))
        refresh_affected_months(mart, applications, _get_monthly_volume_and_delta)
    added_count = F.when(
        F.col(LOAD_DTTM) == instant(latest_load), F.col("added")
    ).otherwise(0)
    return mart.read().withColumn("added", added_count).drop(LOAD_DTTM)


def stage_daily_slice(
    spark: SparkSession, data_dir: str, day: date = date(2025, 5, 30)
) -> DataFrame:
    """Return the archived application rows loaded on `day`, including duplicates."""
    return filter_by_load_date(FolderSource(spark, data_dir).archive(APPLICATIONS), day)


def stage_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to applications in key order.

    `stage_id` numbers all applications from 1. `appended_id` numbers those never staged, continuing
    from the maximum staged key.
    """
    source = FolderSource(spark, data_dir)
    staged_df = source.archive(APPLICATIONS).select(
        "applicationid", F.lit(True).alias("staged")
    )
    source_df = source.read(APPLICATIONS).select("applicationid")
    keys_df = materialize(source_df.join(staged_df.distinct(), "applicationid", "left"))
    is_new = F.isnull("staged")
    numbered_df = compute_running_totals(
        keys_df,
        ["applicationid"],
        {"stage_id": F.lit(1), "position": is_new.cast("int")},
    ).rows
    appended_id = F.when(
        is_new, F.col("position") + get_max_key(staged_df, "applicationid")
    )
    return numbered_df.select(
        "applicationid", "stage_id", appended_id.alias("appended_id")
    )


def source_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's load readiness and blocking tables, according to the source ledger."""
    return get_daily_readiness(FolderSource(spark, data_dir).ledger())


def load_status_ledger(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    at: datetime = LOAD_TIME,
) -> DataFrame:
    """Record each source table's row count in a persisted ledger, initialized from the source ledger."""
    source = FolderSource(spark, data_dir)
    ledger = Store(
        spark, resolve_output_folder(spark, ledger_dir, "ledger"), {ROWS: LEDGER_SCHEMA}
    )

    def append_to_ledger(df: DataFrame) -> None:
        with ledger.revise() as revision:
            revision.append(
                df if revision.folders[ROWS] else source.ledger().unionByName(df)
            )

    record_deliveries(source, append_to_ledger, at)
    return ledger.read()


def _get_monthly_volume_and_delta(applications: DataFrame) -> DataFrame:
    """Return each month's application volume, its latest load time and the number of rows that load `added`."""
    load_counts = with_month(applications).groupBy("month", LOAD_DTTM).count()
    deltas = load_counts.groupBy("month").agg(
        F.max(LOAD_DTTM).alias(LOAD_DTTM), F.max_by("count", LOAD_DTTM).alias("added")
    )
    return compute_application_volume(applications).join(deltas, "month")


def _summarize_lending(warehouse: Warehouse) -> DataFrame:
    marts = warehouse.marts
    loan_columns = ["loans_issued", "total_amount_issued"]
    joined_df = marts.read(APPLICATIONS_MART).join(
        marts.read(LOANS_MART), "month", "left"
    )
    return joined_df.select(*_APPLICATION_SUMMARY_COLUMNS, *loan_columns).fillna(
        0, loan_columns
    )


def _handle_validation_error(error: SourceNotReady | StageFailed) -> None:
    """Log readiness and validation failures, which surface as an empty result. Re-raise any other failure."""
    if isinstance(error, StageFailed) and not error.only_refusals():
        raise error
    logger.warning("The load was refused: %s", error)
