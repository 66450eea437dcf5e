from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from lendhouse.marts.clients import (
    build_clients_mart,
    build_client_profiles,
    reconcile_application_counts,
    with_application_counts,
)
from lendhouse.marts.monthly import (
    compute_application_volume,
    build_applications_mart,
    build_loans_mart,
)
from lendhouse.marts.queries import (
    applications_monthly_adhoc,
    dm_applications_monthly,
    dm_clients_monthly,
)
from lendhouse.model.marts import APPLICATIONS_MART, CLIENTS_MART
from lendhouse.model.statuses import APPLICATION_OUTCOMES
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
)
from lendhouse.operators import joins
from lendhouse.operators.batches import Batches
from lendhouse.plans.refreshing import rebuild_marts, refresh_affected_months
from lendhouse.sources.store import ROWS, Store
from tests.support.frames import create_df, get_query_plan, collect_sorted_rows
from tests.support.small_bank import (
    APPLICATIONS_MART_ROWS,
    AS_OF,
    CLIENTS_MART_ROWS,
    FEBRUARY,
    JANUARY,
    LOANS_MART_ROWS,
    NEXT_LOAD_TIME,
    NIGHT,
    application,
    client,
    loan,
    product,
)


def applications_mart(source, **options):
    return build_applications_mart(
        source.read(APPLICATIONS), source.read(LOAN_PRODUCTS), **options
    )


def loans_mart(source):
    return build_loans_mart(
        *map(source.read, (LOANS, APPLICATIONS, LOAN_PRODUCTS, LOAN_TYPES))
    )


def read_client_tables(source):
    return map(source.read, (CLIENTS, JOB_CATEGORIES, CREDIT_SCORES))


def test_marts_match_expected_rows(source_with):
    source = source_with()
    clients_mart_df = build_clients_mart(
        build_client_profiles(*read_client_tables(source), AS_OF),
        source.read(APPLICATIONS),
    )
    assert collect_sorted_rows(applications_mart(source)) == APPLICATIONS_MART_ROWS
    assert collect_sorted_rows(loans_mart(source)) == LOANS_MART_ROWS
    assert collect_sorted_rows(clients_mart_df) == CLIENTS_MART_ROWS


@pytest.mark.parametrize(
    ("names", "requested", "winner"),
    [
        pytest.param(
            ["Same", "Same", "Other"], [1, 1, 2, 3, 3], "Same", id="equal names pool"
        ),
        pytest.param(["a", "B"], [1, 2], "B", id="a tie goes by code point"),
        pytest.param(["", "A"], [1, 2], "", id="the empty name counts"),
        pytest.param(
            ["A"], [1, None, None, 9, 9], "A", id="unknown products cast no vote"
        ),
        pytest.param(["A"], [None, 9], None, id="no votes"),
    ],
)
def test_most_popular_product(source_with, names, requested, winner):
    source = source_with(
        loan_products=[
            product(key, productname=name) for key, name in enumerate(names, 1)
        ],
        applications=[
            application(key, loanproductid=product_id)
            for key, product_id in enumerate(requested)
        ],
    )
    assert collect_sorted_rows(
        applications_mart(source), "total_applications", "most_popular_product"
    ) == [(len(requested), winner)]


def test_statuses_match_exactly_and_can_be_overridden(source_with):
    source = source_with(
        applications=[
            application(1),
            application(2, status="yes"),
            application(3, status="yes"),
        ]
    )
    columns = "total_applications", "approved", "rejected", "approval_rate"
    remapped_df = applications_mart(
        source, outcomes=APPLICATION_OUTCOMES | {"approved": "yes"}
    )
    assert collect_sorted_rows(applications_mart(source), *columns) == [
        (3, 1, 0, Decimal("33.33"))
    ]
    assert collect_sorted_rows(remapped_df, *columns) == [(3, 2, 0, Decimal("66.67"))]


def test_loans_mart_requires_application_but_not_product(source_with):
    source = source_with(
        applications=[application(1, loanproductid=None)],
        loans=[loan(1), loan(2), loan(3, applicationid=None), loan(4, applicationid=9)],
    )
    columns = (
        "loans_issued",
        "unique_clients_with_loans",
        "most_popular_type",
        "avg_interest_rate",
    )
    assert collect_sorted_rows(loans_mart(source), *columns) == [(2, 1, None, None)]


def test_profiles_include_clients_without_applications(source_with):
    source = source_with()
    profiles_df = with_application_counts(
        build_client_profiles(*read_client_tables(source), AS_OF),
        source.read(APPLICATIONS),
    )
    assert collect_sorted_rows(
        profiles_df, "clientid", "client_age", "applications_count"
    ) == [(1, 24, 3), (2, 35, 2), (3, 44, 0)]


def test_reconciliation_counts_each_application_under_first_exclusion_reason(
    source_with,
):
    source = source_with(
        bank_clients=[
            client(1),
            client(2, jobcategoryid=9, creditscoreid=9),
            client(3, creditscoreid=9),
        ],
        applications=[
            application(key, clientid=client_id)
            for key, client_id in enumerate([1, 1, 2, 3, 4])
        ],
    )
    assert collect_sorted_rows(
        reconcile_application_counts(
            source.read(APPLICATIONS), *read_client_tables(source)
        )
    ) == [(JANUARY, 5, 1, 1, 1, 2)]


def test_stored_mart_is_fully_overwritten_and_sorted_by_month(
    spark, source_with, tiny_dir, warehouse
):
    months = [
        row.month
        for row in dm_applications_monthly(spark, tiny_dir, warehouse.path).collect()
    ]
    assert len(months) > 2 and months == sorted(months)
    assert (
        collect_sorted_rows(
            dm_applications_monthly(spark, source_with().folder, warehouse.path)
        )
        == APPLICATIONS_MART_ROWS
    )


@pytest.mark.parametrize(("overlapping", "profiled"), [(False, 4), (True, 2)])
def test_rebuilt_marts_count_applicants_with_multiple_or_missing_profiles(
    source_with, warehouse, overlapping, profiled
):
    old_month = datetime(2022, 12, 1)
    client_dates = [
        (1, JANUARY),
        (1, JANUARY),
        (9, JANUARY),
        (None, JANUARY),
        (9, FEBRUARY),
        (None, old_month),
        (1, None),
    ]
    source = source_with(
        bank_clients=[client(1), client(1, jobcategoryid=2), client(None)] * 2,
        applications=[
            application(1, clientid=client_id, applicationdate=ts)
            for client_id, ts in client_dates
        ],
    )
    rebuild_marts(replace(warehouse, keep_unchanged=overlapping), AS_OF, source.read)
    stored_df = warehouse.marts.read(APPLICATIONS_MART)
    assert collect_sorted_rows(stored_df, "month", "unique_clients") == [
        (None, 1),
        (old_month, 0),
        (JANUARY, 2),
        (FEBRUARY, 1),
    ]
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        applications_mart(source)
    )
    assert collect_sorted_rows(
        warehouse.marts.read(CLIENTS_MART), "month", "new_clients"
    ) == [(JANUARY, profiled)]


def test_distinct_client_count_prunes_scan_to_two_columns(spark, tiny_dir):
    plan = get_query_plan(applications_monthly_adhoc(spark, tiny_dir))
    assert "ReadSchema: struct<clientid:bigint,applicationdate:timestamp_ntz>" in plan


def test_clients_mart_detects_hot_keys_without_shuffle(
    spark, tiny_dir, as_if_large, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        joins, "hot_keys", lambda df, key: plans.append(get_query_plan(df)) or []
    )
    dm_clients_monthly(spark, tiny_dir)
    assert plans and not any("Exchange" in plan for plan in plans)


def test_incremental_refresh_rebuilds_only_months_with_new_rows(spark, warehouse):
    detail_table = warehouse.detail(APPLICATIONS)
    mart = Store(
        spark,
        warehouse.folder("volume"),
        {ROWS: compute_application_volume(detail_table.read()).schema},
    )
    old_month, rebuilt_ids = datetime(2022, 12, 1), []

    def build_mart(applications_df):
        rebuilt_ids.append(
            [key for (key,) in collect_sorted_rows(applications_df, "applicationid")]
        )
        return compute_application_volume(applications_df)

    def merge_and_refresh(load_time, dates_by_id):
        rows = [application(key, applicationdate=ts) for key, ts in dates_by_id.items()]
        detail_table.merge(
            Batches.of_snapshot(create_df(spark, APPLICATIONS.schema, rows), load_time)
        )
        return refresh_affected_months(mart, detail_table, build_mart)

    assert merge_and_refresh(NIGHT, {1: JANUARY, 2: FEBRUARY}) == {
        JANUARY: 1,
        FEBRUARY: 1,
    }
    assert merge_and_refresh(
        NEXT_LOAD_TIME, {1: JANUARY, 3: FEBRUARY, 4: old_month}
    ) == {FEBRUARY: 1, old_month: 1}
    assert refresh_affected_months(mart, detail_table, build_mart) == {}
    assert rebuilt_ids == [[1, 2], [2, 3, 4]]
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        compute_application_volume(detail_table.read())
    )
