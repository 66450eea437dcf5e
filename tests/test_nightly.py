"""End-to-end tests for the nightly load: consecutive runs, failure recovery and SQL access."""

from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lendhouse.errors import LoadError, MergeFailed, SourceNotReady, StageFailed
from lendhouse.model.marts import APPLICATIONS_MART, CLIENTS_MART, MART_SCHEMAS
from lendhouse.model.spec import VALID_FROM, VALID_TO, Table
from lendhouse.model.statuses import APPROVED, UNDER_REVIEW
from lendhouse.model.tables import APPLICATIONS, CLIENTS, JOB_CATEGORIES, TABLES
from lendhouse.operators.versions import OPEN_END
from lendhouse.plans import refreshing
from lendhouse.plans.merging import merge_all, read_staged_batches
from lendhouse.plans.nightly import resume_nightly_load, run_nightly_load
from lendhouse.plans.queries import nightly_warehouse_run
from lendhouse.plans.refreshing import rebuild_marts
from lendhouse.warehouse.catalog import register_views
from lendhouse.warehouse.detail import InsertOnlyTable
from tests.support.frames import create_df, get_query_plan, collect_sorted_rows
from tests.support.small_bank import (
    APPLICATIONS_MART_ROWS,
    AS_OF,
    CLIENTS_MART_ROWS,
    LOANS_MART_ROWS,
    NEXT_LOAD_TIME,
    NIGHT,
    SMALL_BANK,
    application,
    client,
)


def collect_mart_rows(warehouse):
    return [collect_sorted_rows(warehouse.marts.read(name)) for name in MART_SCHEMAS]


def assert_matches_small_bank(warehouse):
    assert collect_mart_rows(warehouse) == [
        APPLICATIONS_MART_ROWS,
        LOANS_MART_ROWS,
        CLIENTS_MART_ROWS,
    ]
    for table in TABLES:
        validity = (AS_OF, OPEN_END) if table.versioned else ()
        assert collect_sorted_rows(warehouse.detail(table).read()) == [
            (*row, *validity) for row in SMALL_BANK[table.source_name]
        ]


def test_second_load_versions_clients_and_leaves_existing_applications_unchanged(
    source_with, warehouse
):
    run_nightly_load(source_with(), warehouse, NIGHT)
    updated_client = SMALL_BANK["bank_clients"][0]._replace(jobcategoryid=2)
    run_nightly_load(
        source_with(
            bank_clients=[updated_client], applications=map(application, (1, 4, 6))
        ),
        warehouse,
        NEXT_LOAD_TIME,
    )

    assert collect_sorted_rows(
        warehouse.detail(CLIENTS).read(),
        "clientid",
        "jobcategoryid",
        VALID_FROM,
        VALID_TO,
    ) == [
        (1, 1, NIGHT, NEXT_LOAD_TIME),
        (1, 2, NEXT_LOAD_TIME, OPEN_END),
        (2, 2, NIGHT, OPEN_END),
        (3, 1, NIGHT, OPEN_END),
    ]
    statuses = dict(
        collect_sorted_rows(
            warehouse.detail(APPLICATIONS).read(), "applicationid", "status"
        )
    )
    assert (len(statuses), statuses[4], statuses[6]) == (6, UNDER_REVIEW, APPROVED)
    assert collect_sorted_rows(
        warehouse.marts.read(APPLICATIONS_MART), "total_applications"
    ) == [(1,), (5,)]
    assert collect_sorted_rows(
        warehouse.marts.read(CLIENTS_MART), "most_common_job"
    ) == [("Analyst",), ("Analyst",)]

    rebuild_marts(warehouse, as_of=NIGHT)
    assert collect_sorted_rows(
        warehouse.marts.read(CLIENTS_MART), "most_common_job"
    ) == [("Analyst",), ("Doctor",)]


def test_keep_unchanged_inflates_only_applications_per_client(source_with, warehouse):
    legacy_warehouse = replace(warehouse, keep_unchanged=True)
    run_nightly_load(source_with(), legacy_warehouse, NIGHT)
    run_nightly_load(source_with(), legacy_warehouse, AS_OF)
    inflated_rows = [
        (*row[:-1], mean)
        for row, mean in zip(CLIENTS_MART_ROWS, (Decimal(10), Decimal(12)))
    ]
    assert collect_mart_rows(legacy_warehouse) == [
        APPLICATIONS_MART_ROWS,
        LOANS_MART_ROWS,
        inflated_rows,
    ]


def test_load_resumes_after_merge_failure_and_rerun_is_idempotent(
    source_with, warehouse, monkeypatch
):
    source = source_with()
    original_merge_into = InsertOnlyTable.merge_into

    def fail_before_commit(target, revision, batches):
        counts = original_merge_into(target, revision, batches)
        if target.table is APPLICATIONS:
            raise ConnectionError("An outage, made up for the test")
        return counts

    with monkeypatch.context() as patch, pytest.raises(MergeFailed):
        patch.setattr(InsertOnlyTable, "merge_into", fail_before_commit)
        run_nightly_load(source, warehouse, AS_OF)
    assert [warehouse.detail(table).read().count() for table in TABLES] == [
        2,
        2,
        2,
        3,
        2,
        0,
        0,
    ]
    assert collect_mart_rows(warehouse) == [[], [], []]
    assert collect_sorted_rows(
        warehouse.audit.read().filter("status <> 'SUCCESS'"), "target_table", "status"
    ) == [("applications", "FAILED")]

    with pytest.raises(SourceNotReady):
        resume_nightly_load(
            source_with(data_load_status=[("Loans", AS_OF, "RUNNING", None)]), warehouse
        )
    assert (
        resume_nightly_load(source_with(applications=[], loans=[]), warehouse) == AS_OF
    )
    assert_matches_small_bank(warehouse)

    run_nightly_load(source, warehouse, AS_OF)
    assert_matches_small_bank(warehouse)
    audit_counts_df = (
        warehouse.audit.read()
        .filter("target_database = 'dds'")
        .groupBy("target_table")
        .sum("num_rows_loaded")
    )
    assert dict(collect_sorted_rows(audit_counts_df)) == {
        table.name: len(SMALL_BANK[table.source_name]) for table in TABLES
    }


def test_load_backfills_only_earlier_batches(spark, source_with, warehouse):
    source = source_with(
        stage_job_categories=[(1, "Nurse", NIGHT), (1, "Surgeon", AS_OF)]
    )
    assert (
        nightly_warehouse_run(
            spark, source.folder, warehouse.path, NEXT_LOAD_TIME
        ).count()
        == 2
    )
    assert warehouse.detail(JOB_CATEGORIES).merged_loads() == [NIGHT, NEXT_LOAD_TIME]


def test_load_reuses_known_row_counts(
    spark, source_with, warehouse, as_if_large, monkeypatch
):
    source = source_with()
    plans = {}
    original_replace_marts = refreshing.replace_marts
    count_calls, original_count = [], DataFrame.count

    def capture_plans(target, marts):
        plans.update({name: get_query_plan(df) for name, df in marts.items()})
        original_replace_marts(target, marts)

    monkeypatch.setattr(refreshing, "replace_marts", capture_plans)
    monkeypatch.setattr(
        DataFrame,
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    source.append(
        JOB_CATEGORIES.archive_name,
        create_df(spark, JOB_CATEGORIES.stage_schema, [(1, "Doctor", NIGHT)] * 2),
    )
    nightly_warehouse_run(spark, source.folder, warehouse.path, AS_OF)
    assert collect_mart_rows(warehouse) == [
        APPLICATIONS_MART_ROWS,
        LOANS_MART_ROWS,
        CLIENTS_MART_ROWS,
    ]
    scan_counts = [
        plans[name].count("applicationdate:timestamp_ntz")
        for name in (APPLICATIONS_MART, CLIENTS_MART)
    ]
    assert scan_counts == [1, 0]
    # The number of current client versions is not stored, so it still requires a count().
    assert count_calls == [CLIENTS.columns]


def test_nothing_is_merged_until_all_tables_are_staged(source_with, warehouse):
    with pytest.raises(StageFailed):
        run_nightly_load(
            source_with(bank_clients=[client(1, fullname="")]), warehouse, AS_OF
        )
    assert all(warehouse.detail(table).merged_loads() == [] for table in TABLES)
    assert all(Path(store.folder.path).exists() for store in warehouse.stores())

    resume_nightly_load(source_with(), warehouse)
    assert_matches_small_bank(warehouse)


def test_resume_raises_without_previous_load(source_with, warehouse):
    with pytest.raises(LoadError, match="No night has been started"):
        resume_nightly_load(source_with(), warehouse)


def test_every_layer_can_be_queried_with_sql(spark, source_with, warehouse):
    query = """
        SELECT (SELECT count(*) FROM stage.Clients), (SELECT max(reject_reason) FROM quarantine.clients),
            (SELECT sum(loans_issued) FROM dm.dm_loans_monthly), (SELECT max(log_id) FROM tech.etl_logs), count(*)
        FROM dds.Applications JOIN dds.Clients USING (ClientID)
        WHERE valid_to_dttm > current_timestamp"""
    register_views(warehouse)
    assert tuple(spark.sql(query).first()) == (0, None, None, None, 0)

    run_nightly_load(
        source_with(bank_clients=[client(1), client(2), client(3, email="")]),
        warehouse,
        NIGHT,
    )
    register_views(warehouse)
    assert tuple(spark.sql(query).first()) == (2, "client_required", 2, 14, 5)
    for name in MART_SCHEMAS:
        assert spark.table(f"dm.{name}").schema == warehouse.marts.read(name).schema
