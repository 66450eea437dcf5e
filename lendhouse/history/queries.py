"""Incremental merges and history reports over the staging archives in a data directory.

Merges store their table in `table_dir`, which defaults to the session's shared directory, and process only
batches that are new or have gained rows. History end timestamps are returned as strings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendhouse.defaults import LOAD_TIME, REPORT_TIME
from lendhouse.history import changes, point_in_time
from lendhouse.model.tables import APPLICATIONS, CLIENTS, CREDIT_SCORES, JOB_CATEGORIES
from lendhouse.operators.batches import Batches
from lendhouse.operators.validation import make_valid_reader
from lendhouse.operators.versions import with_end_as_text
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.source import FolderSource
from lendhouse.warehouse.detail import (
    DetailTable,
    InsertOnlyTable,
    LatestStateTable,
    VersionedTable,
)


def merge_insert_only(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Insert each batch's new applications without updating existing rows, and return the target table."""
    target = InsertOnlyTable(
        spark, resolve_output_folder(spark, table_dir, "applications"), APPLICATIONS
    )
    return _merge_archive(target, FolderSource(spark, data_dir))


def upsert_latest_applications(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Upsert each application's latest state so the target table reflects decisions and corrections."""
    target = LatestStateTable(
        spark,
        resolve_output_folder(spark, table_dir, "latest-applications"),
        APPLICATIONS,
    )
    target.merge(
        Batches.of_archive(FolderSource(spark, data_dir).archive(APPLICATIONS))
    )
    return target.read()


def scd2_client_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge client batches into an SCD Type 2 table with one version per change, and return the history."""
    history = VersionedTable(
        spark, resolve_output_folder(spark, table_dir, "clients"), CLIENTS
    )
    return with_end_as_text(_merge_archive(history, FolderSource(spark, data_dir)))


def scd2_insert_all(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Build the client history with one version per loaded row, for comparison with legacy histories."""
    history = VersionedTable(
        spark,
        resolve_output_folder(spark, table_dir, "clients"),
        CLIENTS,
        keep_unchanged=True,
    )
    return with_end_as_text(_merge_archive(history, FolderSource(spark, data_dir)))


def scd2_job_history(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Backfill earlier job category batches, merge the current snapshot's valid rows and return the history."""
    source = FolderSource(spark, data_dir)
    history = VersionedTable(
        spark, resolve_output_folder(spark, table_dir, "job-categories"), JOB_CATEGORIES
    )
    prior_batches = Batches.of_archive(source.archive(JOB_CATEGORIES)).before(load_time)
    current_batch = Batches.of_snapshot(
        make_valid_reader(source.read)(JOB_CATEGORIES), load_time
    )
    history.merge(
        history.pending(
            prior_batches.including(current_batch.only(history.merged_loads()))
        )
    )
    history.merge(current_batch)
    return with_end_as_text(history.read())


def scd2_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source clients with their open versions to preview what the next merge would open and close."""
    source = FolderSource(spark, data_dir)
    return changes.detect_pending_changes(
        source.read(CLIENTS), source.archive(CLIENTS), CLIENTS
    )


def frozen_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose insert-only warehouse row no longer matches the source."""
    source = FolderSource(spark, data_dir)
    return changes.detect_application_drift(
        source.read(APPLICATIONS), source.archive(APPLICATIONS)
    )


def clients_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 12, 31, 20, 0, 3),
) -> DataFrame:
    """Return a snapshot of all clients as of `moment`, which defaults to the last load of 2024."""
    read_archive = FolderSource(spark, data_dir).archive
    return point_in_time.get_clients_as_of(
        read_archive(CLIENTS), read_archive(JOB_CATEGORIES), moment
    )


def applications_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the client's job and credit score as of application time."""
    source = FolderSource(spark, data_dir)
    return point_in_time.get_applicants_as_of_application(
        source.read(APPLICATIONS),
        source.archive(CLIENTS),
        source.archive(JOB_CATEGORIES),
        source.read(CREDIT_SCORES),
    )


def client_job_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the client and job category histories into a timeline of each client's job name."""
    read_archive = FolderSource(spark, data_dir).archive
    return with_end_as_text(
        point_in_time.build_job_timeline(
            read_archive(CLIENTS), read_archive(JOB_CATEGORIES)
        )
    )


def client_attribute_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each client attribute was changed, set to null or reverted in each batch."""
    return changes.compute_attribute_churn(
        FolderSource(spark, data_dir).archive(CLIENTS), CLIENTS
    )


def score_band_migration(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 6, 1),
    end: datetime = REPORT_TIME,
) -> DataFrame:
    """Summarize client migration between credit score bands from `start` to `end` (one year by default)."""
    source = FolderSource(spark, data_dir)
    return changes.compute_score_band_migration(
        source.archive(CLIENTS), source.read(CREDIT_SCORES), start, end
    )


def application_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize application status transitions between consecutive loads, including their mean duration."""
    return changes.compute_status_transitions(
        FolderSource(spark, data_dir).archive(APPLICATIONS)
    )


def _merge_archive(target: DetailTable, source: FolderSource) -> DataFrame:
    target.merge(target.pending(Batches.of_archive(source.archive(target.table))))
    return target.read()
