"""Tests for source-to-staging loads. All names and emails are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from lendhouse.errors import ConstraintViolation, LayerFailed
from lendhouse.model.tables import CLIENTS
from lendhouse.plans.ledger import record_deliveries, require_ready
from lendhouse.plans.queries import stage_daily_slice
from tests.support.frames import get_query_plan, collect_sorted_rows
from tests.support.small_bank import NIGHT, application, client, loan

MIDNIGHT = datetime(2025, 2, 20)
AUDIT_COLUMNS = ("num_rows_extracted", "num_rows_loaded", "num_rows_after", "status")


@pytest.mark.parametrize(
    "ledger",
    [
        pytest.param([], id="no rows"),
        pytest.param([("clients", NIGHT, "DONE", 1)], id="done"),
        pytest.param(
            [("clients", MIDNIGHT - timedelta(microseconds=1), "FAILED", 0)],
            id="failed the day before",
        ),
        pytest.param(
            [("clients", MIDNIGHT + timedelta(days=1), "FAILED", 0)],
            id="failed the day after",
        ),
    ],
)
def test_source_readiness_check_passes(source_with, ledger):
    require_ready(source_with(data_load_status=ledger).ledger(), NIGHT.date())


def test_unreadable_table_is_recorded_as_failed(source_with):
    source, ledger_dfs = source_with(), []
    # Write a corrupt Parquet file to make the table unreadable.
    Path(source.folder, "loans.parquet", "broken.parquet").write_text(
        "not a Parquet file"
    )
    with pytest.raises(LayerFailed, match="loans"):
        record_deliveries(source, ledger_dfs.append, NIGHT)
    assert {("Loans", NIGHT, "FAILED", 0), ("clients", NIGHT, "DONE", 3)} < set(
        collect_sorted_rows(*ledger_dfs)
    )


@pytest.mark.parametrize(
    ("offender", "message"),
    [
        (client(1, email="other@example.com"), "clientid 1 is held by 2 rows"),
        (client(2, email="c1@example.com"), "email 'c1@example.com' is held by 2 rows"),
        (client(2, clientid=None), "clientid is missing"),
        (client(2, dateofbirth=None), "dateofbirth is missing"),
        (client(2, phone="1" * 21), "phone is too long"),
    ],
)
def test_constraint_violation_in_accepted_row_fails_table_load(
    source_with, warehouse, offender, message
):
    source = source_with(bank_clients=[client(1), offender])
    stage = warehouse.stage(CLIENTS)
    with pytest.raises(ConstraintViolation, match=message):
        stage.refresh(source.read(CLIENTS), source.read, NIGHT)
    assert stage.load_time() is None and stage.store.unused_folders() == []


def test_constraints_count_code_points_and_skip_rejected_rows(source_with, warehouse):
    rejected_row = client(1, fullname="", phone="1" * 21)
    source = source_with(bank_clients=[client(1, fullname="😀" * 100), rejected_row])
    assert (
        warehouse.stage(CLIENTS)
        .refresh(source.read(CLIENTS), source.read, NIGHT)
        .loaded
        == 1
    )


def test_daily_slice_uses_predicate_pushdown(spark, tiny_dir):
    pushed_filters = "GreaterThanOrEqual(load_dttm,2025-05-30T00:00), LessThan(load_dttm,2025-05-31T00:00)"
    assert pushed_filters in get_query_plan(stage_daily_slice(spark, tiny_dir))
