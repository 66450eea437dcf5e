"""Entry points that run the streaming jobs on the table files in a data folder.

Each call processes the available files and returns the stored result. Calling it again with the same
`job_dir` resumes from the checkpoint. Without `job_dir`, a new job starts in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.exact import money_sum
from lendhouse.marts.monthly import with_month
from lendhouse.model.spec import REJECT_REASON
from lendhouse.model.tables import APPLICATIONS, CLIENTS, LOANS
from lendhouse.operators.validation import make_valid_reader
from lendhouse.operators.versions import with_end_as_text
from lendhouse.sources.scratch import resolve_output_folder, scratch_scope
from lendhouse.sources.source import FolderSource
from lendhouse.streaming.bursts import BurstDetector
from lendhouse.streaming.loading import MergeSink, ValidationSink
from lendhouse.streaming.monthly import MonthlyApplications
from lendhouse.streaming.payouts import PayoutMatcher, union_approvals_and_loans
from lendhouse.streaming.status_changes import StatusChangeTracker
from lendhouse.warehouse.detail import InsertOnlyTable, VersionedTable

# Maximum files per micro-batch, which limits reprocessing after a failure. The whole backlog is still processed.
FILES_PER_DELIVERY = 1_000


def stream_applications_monthly(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Incrementally update the monthly application metrics as applications arrive."""
    job = MonthlyApplications(spark, resolve_output_folder(spark, job_dir, "stream"))
    return job.catch_up(
        FolderSource(spark, data_dir).stream(APPLICATIONS, files_per_delivery)
    )


def stream_insert_only_merge(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Insert new applications into a detail table as stage batches arrive, skipping keys that already exist."""
    applications = InsertOnlyTable(
        spark, resolve_output_folder(spark, job_dir, "stream"), APPLICATIONS
    )
    MergeSink(applications).catch_up(
        FolderSource(spark, data_dir).stream_archive(APPLICATIONS, files_per_delivery)
    )
    return applications.with_load_times()


def stream_scd2_clients(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Maintain the SCD Type 2 client history as stage rows arrive."""
    history = VersionedTable(
        spark, resolve_output_folder(spark, job_dir, "stream"), CLIENTS
    )
    stream_df = FolderSource(spark, data_dir).stream_archive(
        CLIENTS, files_per_delivery
    )
    return with_end_as_text(MergeSink(history).catch_up(stream_df))


def stream_validate_applications(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Route incoming applications to stage or quarantine, and return totals per month and validation outcome."""
    source = FolderSource(spark, data_dir)
    with scratch_scope():
        job = ValidationSink(
            spark,
            resolve_output_folder(spark, job_dir, "stream"),
            APPLICATIONS,
            make_valid_reader(source.read),
        )
        outcomes_df = job.catch_up(source.stream(APPLICATIONS, files_per_delivery))
    return (
        with_month(outcomes_df)
        .groupBy("month", F.coalesce(REJECT_REASON, F.lit("valid")).alias("outcome"))
        .agg(
            F.count("*").alias("application_count"),
            money_sum("requestedamount").alias("requested_amount"),
        )
    )


def stream_loans_with_applications(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Join incoming loans to their approvals. Approvals not paid out within 30 days have null loan columns."""
    source = FolderSource(spark, data_dir)
    job = PayoutMatcher(spark, resolve_output_folder(spark, job_dir, "stream"))
    streams = (
        source.stream(table, files_per_delivery) for table in (APPLICATIONS, LOANS)
    )
    return job.catch_up(union_approvals_and_loans(*streams))


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Record a change event whenever an existing application arrives with a different status."""
    job = StatusChangeTracker(spark, resolve_output_folder(spark, job_dir, "stream"))
    return job.catch_up(
        FolderSource(spark, data_dir).stream_archive(APPLICATIONS, files_per_delivery)
    )


def stream_application_bursts(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    files_per_delivery: int = FILES_PER_DELIVERY,
) -> DataFrame:
    """Detect clients who submit three or more applications, each within 30 minutes of the previous one."""
    job = BurstDetector(spark, resolve_output_folder(spark, job_dir, "stream"))
    return job.catch_up(
        FolderSource(spark, data_dir).stream(APPLICATIONS, files_per_delivery)
    )
