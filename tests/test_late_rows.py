"""Tests for late-arriving rows. Incremental jobs must match a full load even when a batch arrives in parts."""

from datetime import datetime

import pytest

from lendhouse.errors import InvalidBatch
from lendhouse.model.statuses import REJECTED, UNDER_REVIEW
from lendhouse.model.tables import ARCHIVED_TABLES, JOB_CATEGORIES
from lendhouse.operators.batches import Batches
from lendhouse.reports import REPORTS
from lendhouse.session import run_concurrently
from lendhouse.warehouse.detail import InsertOnlyTable, VersionedTable
from lendhouse.warehouse.layout import Warehouse
from tests.support.frames import (
    create_df,
    append_table_file,
    collect_sorted_rows,
    write_data_dir,
)
from tests.support.small_bank import FEBRUARY, SMALL_BANK, application, client

T1, T2, T3 = (datetime(2025, 1, day, 20) for day in (1, 2, 3))

ON_TIME_ROWS = {
    "stage_job_categories": [(1, "Doctor", T1), (2, "Analyst", T2), (1, "Doctor", T3)],
    "stage_clients": [(*client(1), T1), (*client(2), T2), (*client(1), T3)],
    "stage_applications": [
        (*application(1), T1),
        (*application(2), T2),
        (*application(3), T3),
    ],
}
LATE_ROWS_LATEST_LOAD = {
    "stage_job_categories": [(2, "Auditor", T3)],
    "stage_clients": [(*client(2, jobcategoryid=2), T3), (*client(3), T3)],
    "stage_applications": [
        (*application(4), T3),
        (*application(9, applicationdate=FEBRUARY), T3),
    ],
}
# These rows turn unchanged rows in the latest batch into updates, or supersede that batch's inserts.
LATE_ROWS_EARLIER_LOAD = {
    "stage_job_categories": [(1, "Nurse", T2)],
    "stage_clients": [(*client(1, creditscoreid=2), T2)],
    "stage_applications": [
        (*application(3, status=UNDER_REVIEW, applicationdate=datetime(2024, 5, 5)), T2)
    ],
}

TABLE_JOBS = (
    "merge_insert_only",
    "upsert_latest_applications",
    "scd2_client_history",
    "incremental_mart_refresh",
)
OTHER_JOBS = ("scd2_insert_all", "scd2_job_history", "nightly_warehouse_run")


def append_table_files(data_dir, tables):
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows)


@pytest.fixture
def data(tmp_path):
    write_data_dir(tmp_path / "data", SMALL_BANK | ON_TIME_ROWS)
    return tmp_path / "data"


@pytest.mark.parametrize("name", [*TABLE_JOBS, *OTHER_JOBS])
def test_incremental_load_with_late_rows_matches_full_load(spark, tmp_path, data, name):
    def run_incremental():
        return collect_sorted_rows(
            REPORTS[name](spark, str(data), str(tmp_path / "kept"))
        )

    results = [run_incremental()]
    for late_rows in (LATE_ROWS_LATEST_LOAD, LATE_ROWS_EARLIER_LOAD):
        append_table_files(data, late_rows)
        result, full_load_result = run_concurrently(
            spark,
            run_incremental,
            lambda: collect_sorted_rows(REPORTS[name](spark, str(data))),
        )
        assert result == full_load_result and result not in results
        results.append(result)

    if name in TABLE_JOBS:
        files_before = set(tmp_path.rglob("*"))
        assert (
            run_incremental() == results[-1]
            and set(tmp_path.rglob("*")) == files_before
        )


def test_audit_log_totals_match_row_counts_after_reprocessing(spark, tmp_path, data):
    warehouse = Warehouse(spark, str(tmp_path / "kept"))
    REPORTS["stage_to_dds"](spark, str(data), warehouse.path)
    append_table_files(data, LATE_ROWS_LATEST_LOAD)
    append_table_files(data, LATE_ROWS_EARLIER_LOAD)
    REPORTS["stage_to_dds"](spark, str(data), warehouse.path)
    audit_counts = dict(
        collect_sorted_rows(
            warehouse.audit.read().groupBy("target_table").sum("num_rows_loaded")
        )
    )
    assert [audit_counts[table.name] for table in ARCHIVED_TABLES] == [5, 6, 5]
    assert [warehouse.detail(table).read().count() for table in ARCHIVED_TABLES] == [
        5,
        6,
        5,
    ]


@pytest.mark.parametrize(
    ("name", "contradiction"),
    [
        ("scd2_client_history", {"stage_clients": [(*client(1, phone="1"), T3)]}),
        ("scd2_client_history", {"stage_clients": [(*client(2, phone="1"), T2)]}),
        (
            "merge_insert_only",
            {"stage_applications": [(*application(2, status=REJECTED), T2)]},
        ),
    ],
)
def test_rejects_late_row_conflicting_with_its_batch(
    spark, tmp_path, data, name, contradiction
):
    REPORTS[name](spark, str(data), str(tmp_path / "kept"))
    append_table_files(data, contradiction)
    with pytest.raises(InvalidBatch):
        REPORTS[name](spark, str(data), str(tmp_path / "kept"))


@pytest.mark.parametrize("strategy", [InsertOnlyTable, VersionedTable])
def test_partial_replay_ignores_duplicates_and_inserts_or_rejects_new_rows(
    spark, tmp_path, strategy
):
    target = strategy(spark, str(tmp_path), JOB_CATEGORIES)

    def merge(*rows):
        return target.merge(
            target.pending(
                Batches.of_archive(create_df(spark, JOB_CATEGORIES.stage_schema, rows))
            )
        )

    merge((1, "A", T1), (1, "B", T2), (3, "D", T2))
    assert merge((1, "A", T1), (1, "A", T1)) == []
    replay_with_new_row = (1, "A", T1), (1, "A", T1), (2, "C", T1), (1, "B", T2)
    if strategy is InsertOnlyTable:
        assert [count.inserted for count in merge(*replay_with_new_row)] == [1, 0]
    else:
        with pytest.raises(InvalidBatch, match="older than the last"):
            merge(*replay_with_new_row)
    assert (3, "D") in collect_sorted_rows(target.current(T3))
