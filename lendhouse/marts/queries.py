"""Mart queries over a data folder. Source tables are read as is, without validation.

Clients and job categories are read from their stage archives as they were known at `as_of`. If
`warehouse_dir` is omitted, the mart is written to a new warehouse in the session's shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendhouse.defaults import REPORT_TIME
from lendhouse.marts.clients import (
    build_clients_mart,
    compute_monthly_activity,
    build_client_profiles,
    reconcile_application_counts,
    with_application_counts,
)
from lendhouse.marts.monthly import build_applications_mart, build_loans_mart
from lendhouse.marts.wide import build_loan_details
from lendhouse.model.marts import APPLICATIONS_MART, CLIENTS_MART, LOANS_MART
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
)
from lendhouse.plans.merging import read_archived_batches, merge_pending
from lendhouse.plans.refreshing import replace_marts
from lendhouse.sources.source import FolderSource
from lendhouse.sources.store import publish
from lendhouse.warehouse.layout import Warehouse


def dm_applications_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the applications mart: monthly volume, outcomes, averages and the most popular product."""
    read = FolderSource(spark, data_dir).read
    return _stored(
        APPLICATIONS_MART,
        build_applications_mart(read(APPLICATIONS), read(LOAN_PRODUCTS)),
        warehouse_dir,
    )


def applications_monthly_adhoc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications mart for ad hoc use: sorted by month, not stored and without the under-review count."""
    read = FolderSource(spark, data_dir).read
    return (
        build_applications_mart(read(APPLICATIONS), read(LOAN_PRODUCTS))
        .drop("analysis")
        .orderBy("month")
    )


def dm_loans_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the loans mart: amounts, states, overdue rate and the most popular product and type."""
    read = FolderSource(spark, data_dir).read
    mart = build_loans_mart(
        read(LOANS), read(APPLICATIONS), read(LOAN_PRODUCTS), read(LOAN_TYPES)
    )
    return _stored(LOANS_MART, mart, warehouse_dir)


def dm_clients_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Overwrite the clients mart: age, job, score and activity of each month's applicants."""
    source = FolderSource(spark, data_dir)
    mart = build_clients_mart(_profiles(source, as_of), source.read(APPLICATIONS))
    return _stored(CLIENTS_MART, mart, warehouse_dir)


def clients_monthly_insert_all(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Overwrite the clients mart, emulating a warehouse that inserts a new version for every loaded row.

    The average number of applications per client grows with every load. Use these figures for reconciliation
    during a migration; all other columns match `dm_clients_monthly`.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir, keep_unchanged=True)
    merge_pending(warehouse, read_archived_batches(source, (JOB_CATEGORIES, CLIENTS)))
    clients, jobs = (
        warehouse.detail(table).current(as_of) for table in (CLIENTS, JOB_CATEGORIES)
    )
    overlapping_profiles = build_client_profiles(
        clients, jobs, source.read(CREDIT_SCORES), as_of
    )
    mart = build_clients_mart(
        overlapping_profiles, source.read(APPLICATIONS), overlapping=True
    )
    return _stored(CLIENTS_MART, mart, warehouse.path)


def client_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return each current client's name, age, job, score and lifetime application count."""
    source = FolderSource(spark, data_dir)
    return with_application_counts(_profiles(source, as_of), source.read(APPLICATIONS))


def client_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts per client and month, with the lifetime total and a first-month flag."""
    return compute_monthly_activity(FolderSource(spark, data_dir).read(APPLICATIONS))


def mart_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report, by month, why the clients mart counts fewer applications than the applications mart."""
    source = FolderSource(spark, data_dir)
    return reconcile_application_counts(
        source.read(APPLICATIONS),
        *_client_tables(source, as_of),
        source.archive(CLIENTS),
    )


def loan_detail_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the denormalized table of loans with their application, product, type and borrower."""
    details = build_loan_details(FolderSource(spark, data_dir).read)
    return publish(details, Warehouse.at(spark, warehouse_dir).folder("dm_loan_detail"))


def _profiles(source: FolderSource, as_of: datetime) -> DataFrame:
    return build_client_profiles(
        *_client_tables(source, as_of), as_of, clients_like=source.archive(CLIENTS)
    )


def _client_tables(source: FolderSource, as_of: datetime) -> list[DataFrame]:
    return [
        source.current(table, as_of)
        for table in (CLIENTS, JOB_CATEGORIES, CREDIT_SCORES)
    ]


def _stored(name: str, mart: DataFrame, warehouse_dir: str | None) -> DataFrame:
    warehouse = Warehouse.at(mart.sparkSession, warehouse_dir)
    replace_marts(warehouse, {name: mart})
    return warehouse.marts.read(name)
