"""Streaming jobs must match their batch results regardless of micro-batch boundaries, restarts or replays."""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lendhouse.model.tables import APPLICATIONS, CLIENTS
from lendhouse.operators.batches import Batches
from lendhouse.operators.validation import make_valid_reader
from lendhouse.sources.source import FolderSource
from lendhouse.streaming.bursts import SHORT_RUNS, BurstDetector
from lendhouse.streaming.loading import MergeSink, ValidationSink
from lendhouse.streaming.monthly import MonthlyApplications
from lendhouse.warehouse.detail import InsertOnlyTable, VersionedTable
from tests.support.frames import create_df, append_table_file, collect_sorted_rows
from tests.support.small_bank import JANUARY, NEXT_LOAD_TIME, NIGHT, application, client

NUM_BATCHES = 3
UNORDERED_TABLES = ("applications", "loans")
LOAD_ORDERED_TABLES = ("stage_clients", "stage_applications")


class FailDuringCommit(MonthlyApplications):
    def apply(self, batch_df, revision):
        super().apply(batch_df, revision)
        raise ConnectionError("An outage, made up for the test")


class FailAfterCommit(MonthlyApplications):
    def deliver(self, batch_df, batch_id):
        super().deliver(batch_df, batch_id)
        raise ConnectionError("An outage, made up for the test")


@pytest.mark.parametrize("unlucky_job", [FailDuringCommit, FailAfterCommit])
def test_interrupted_micro_batch_is_applied_exactly_once(spark, tmp_path, unlucky_job):
    for key in (1, 2):
        append_table_file(tmp_path, "applications", [application(key)])
    stream = FolderSource(spark, str(tmp_path)).stream(
        APPLICATIONS, files_per_delivery=1
    )
    with pytest.raises(StreamingQueryException):
        unlucky_job(spark, str(tmp_path / "job")).catch_up(stream)
    monthly_df = MonthlyApplications(spark, str(tmp_path / "job")).catch_up(stream)
    assert collect_sorted_rows(monthly_df, "total_applications", "unique_clients") == [
        (2, 1)
    ]


def test_late_application_merges_two_bursts(spark, tmp_path):
    def at_minute(minute):
        return JANUARY + timedelta(minutes=minute)

    def ingest_and_collect_bursts(*minutes):
        append_table_file(
            tmp_path,
            "applications",
            [
                application(minute, applicationdate=at_minute(minute))
                for minute in minutes
            ],
        )
        stream = FolderSource(spark, str(tmp_path)).stream(APPLICATIONS)
        return collect_sorted_rows(
            BurstDetector(spark, str(tmp_path / "job"))
            .catch_up(stream)
            .drop("clientid")
        )

    separate_bursts = [
        (at_minute(0), at_minute(2), 3, Decimal(3000)),
        (at_minute(62), at_minute(64), 3, Decimal(3000)),
    ]
    assert ingest_and_collect_bursts(0, 1, 2, 62, 63, 64, 95) == separate_bursts
    assert ingest_and_collect_bursts(32) == [
        (at_minute(0), at_minute(64), 7, Decimal(7000))
    ]


def count_rows_written(spark, job, batch_id, batch_df):
    data_dir = Path(job.store.folder.path, "data")
    existing_files = set(data_dir.rglob("*.parquet"))
    job.deliver(batch_df, batch_id)
    return spark.read.parquet(
        *map(str, set(data_dir.rglob("*.parquet")) - existing_files)
    ).count()


def test_single_client_update_rewrites_small_part_of_history(spark, tmp_path):
    job = MergeSink(VersionedTable(spark, str(tmp_path), CLIENTS))
    job.deliver(
        create_df(
            spark,
            CLIENTS.stage_schema,
            [(*client(key), NIGHT) for key in range(20_000)],
        ),
        0,
    )
    update_df = create_df(
        spark, CLIENTS.stage_schema, [(*client(7_777, jobcategoryid=2), NEXT_LOAD_TIME)]
    )
    assert count_rows_written(spark, job, 1, update_df) <= 1_001
    assert job.result().count() == 20_001


def test_single_application_rewrites_few_runs_without_duplicating_them(spark, tmp_path):
    hourly_rows = [
        application(hour, applicationdate=JANUARY + timedelta(hours=hour))
        for hour in range(10_000)
    ]
    job = BurstDetector(spark, str(tmp_path))
    for batch_id in (0, 1):
        job.deliver(create_df(spark, APPLICATIONS.schema, hourly_rows), batch_id)
    assert (
        count_rows_written(
            spark,
            job,
            2,
            create_df(spark, APPLICATIONS.schema, hourly_rows[4_321:4_322]),
        )
        <= 1_000
    )
    assert (job.result().count(), job.store.read(SHORT_RUNS).count()) == (1, 9_999)


def test_validation_sink_archives_each_micro_batch_and_leaves_no_checkpoints(
    spark, tmp_path, source_with, as_if_large
):
    source = source_with()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    append_table_file(
        Path(source.folder),
        "applications",
        [application(6), application(7, clientid=9)],
    )
    job = ValidationSink(
        spark, str(tmp_path / "job"), APPLICATIONS, make_valid_reader(source.read)
    )
    existing_checkpoints = set(checkpoint_dir.iterdir())
    job.catch_up(source.stream(APPLICATIONS, files_per_delivery=1))
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints
    merge_counts = InsertOnlyTable(spark, str(tmp_path / "dds"), APPLICATIONS).merge(
        Batches.of_archive(job.target.read())
    )
    assert sorted(count.inserted for count in merge_counts) == [1, 5]
