"""Edge case tests for the reports, with hand-calculated results. All names, emails and amounts are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lendhouse.model.statuses import APPROVED, CLOSED, OVERDUE, REJECTED, UNDER_REVIEW
from lendhouse.reports import REPORTS
from lendhouse.session import submit
from tests.support.frames import in_order, collect_sorted_rows, write_data_dir
from tests.support.small_bank import (
    FEBRUARY,
    JANUARY,
    SMALL_BANK,
    application,
    client,
    loan,
    product,
)

MARCH = datetime(2025, 3, 1)
APRIL = datetime(2025, 4, 1)
T1, T2, T3, T4 = (datetime(2024, 3, day, 20) for day in (1, 2, 3, 4))
LAST_LOAD_OF_2024 = datetime(2024, 12, 31, 20, 0, 3)
ONE_MICROSECOND = timedelta(microseconds=1)
OPEN_END_STR = "9999-12-31 23:59:59"

CASES = {}


def register_case(name, expected, columns="*", where="true", **tables):
    """Register a report's expected rows for the SMALL_BANK dataset with the given tables overridden."""
    CASES[name] = expected, columns.split(), where, tables


def line(key, table, **fields):
    return (
        key,
        table,
        T1,
        "\t".join(fields.get(f"field{number}", "1") for number in range(1, 9)),
    )


register_case(
    "check_primary_keys",
    [
        ("stage_job_categories", 1, T1.date(), 2, 1),
        ("stage_job_categories", 2, T1.date(), 2, 2),
    ],
    stage_job_categories=[
        (1, "A", T1),
        (1, "A", T1),
        (2, "B", T1),
        (2, "B", T1 + ONE_MICROSECOND),
        (3, "C", T1),
        (3, "C", T2),
    ],
)
register_case(
    "check_unique_emails",
    [("bank_clients", "", 2, 1, 2), ("stage_clients", "b", 2, 1, 3)],
    bank_clients=[
        client(key, email=email)
        for key, email in enumerate(["", "", "a@x", "A@x", "a@x "], 1)
    ],
    stage_clients=[
        (*client(key, email=email), load_time)
        for key, email, load_time in [
            (1, "a", T1),
            (1, "b", T2),
            (2, "a", T2),
            (2, "a", T2),
            (3, "b", T1),
        ]
    ],
)
register_case(
    "check_not_null",
    [
        ("bank_clients", "fullname", 0, None, True),
        ("loans", "applicationid", 2, 4, False),
    ],
    where="NOT passed OR column_name IN ('phone', 'fullname')",
    bank_clients=[client(1, fullname="")],
    loans=[loan(3), loan(5, applicationid=None), loan(4, applicationid=None)],
)
register_case(
    "check_foreign_keys",
    [("loans", "applicationid", 9, 2, 2)],
    credit_scores=[(1, 0), (2, 850)],
    loans=[
        loan(1, applicationid=None),
        loan(3, applicationid=9),
        loan(2, applicationid=9),
    ],
)
register_case(
    "check_score_range",
    [(2, 851, 2, 2), (4, 299, 0, 0), (5, 299, 0, 0)],
    credit_scores=[(1, 300), (2, 851), (3, 850), (4, 299), (5, 299)],
)
register_case(
    "check_type_bounds",
    [(2, "phone", "too_long", 21), (4, "paymentratio", "overflow", 8)],
    export_lines=[
        line(1, "clients", field2="😀" * 100),
        line(2, "clients", field5=" " * 21),
        line(3, "applications", field8="999.994"),
        line(4, "applications", field8="-999.995"),
        line(5, "applications", field8="1e9"),
        line(6, "applications", field8="9999\textra"),
    ],
)
register_case(
    "applicant_cohorts",
    [
        (JANUARY, 0, 3, 3, 3, 100),
        (JANUARY, 1, 3, 1, 2, Decimal("33.33")),
        (FEBRUARY, 0, 1, 1, 1, 100),
    ],
    applications=[
        *(
            application(key, clientid=key, applicationdate=FEBRUARY - ONE_MICROSECOND)
            for key in (1, 2, 9)
        ),
        *(
            application(key, clientid=client_id, applicationdate=FEBRUARY)
            for key, client_id in [(3, 1), (4, 1), (5, 3)]
        ),
    ],
)
register_case(
    "product_funnel",
    [
        (1, "Standard", 3, 2, 1, 1000, 1800, Decimal("66.67"), 50),
        (2, "Express", 0, 0, 0, 0, 0, None, None),
    ],
    applications=[
        application(1),
        application(2),
        application(3, status=REJECTED),
        application(4, loanproductid=None),
    ],
    loans=[loan(1), loan(2), loan(3, applicationid=3), loan(4, applicationid=4)],
)
register_case(
    "approval_by_segment",
    [
        (1, "under_25", 300, 1, 1, 1, 100),
        (1, "25_34", 300, 2, 1, 1, 50),
        (1, "under_25", -1, 1, 1, 1, 100),
    ],
    bank_clients=[
        client(1, dateofbirth=date(2000, 2, 29)),
        client(2, dateofbirth=date(2030, 1, 1), creditscoreid=9),
    ],
    applications=[
        application(1, applicationdate=MARCH - ONE_MICROSECOND),
        application(2, applicationdate=MARCH),
        application(3, applicationdate=MARCH, status=f"{APPROVED} "),
        application(4, clientid=2),
        application(5, clientid=9),
    ],
)
register_case(
    "top_products_monthly",
    [
        *(
            (JANUARY, rank, name, 1, Decimal("16.67"), None)
            for rank, name in enumerate(["", "B", "a", "b", "c"], 1)
        ),
        (FEBRUARY, 1, "z", 2, 100, 6),
        (APRIL, 1, "z", 1, 100, None),
    ],
    loan_products=[
        product(key, productname=name)
        for key, name in enumerate(["z", "z", "c", "b", "a", "B", ""])
    ],
    applications=[
        *(application(key, loanproductid=key) for key in range(1, 9)),
        *(
            application(10 + key, loanproductid=key, applicationdate=FEBRUARY)
            for key in (0, 1)
        ),
        application(20, applicationdate=APRIL),
    ],
)
register_case(
    "monthly_trend",
    [
        (1, FEBRUARY, 0, 0, 0, None),
        (2, datetime(2024, 3, 1), 0, 3, 3, None),
        (2, datetime(2024, 4, 1), 0, 0, 3, None),
        (2, JANUARY, 1, 1, 4, Decimal("-66.67")),
        (2, FEBRUARY, 0, 1, 4, None),
    ],
    where="month > '2025-01-01' OR loantypeid = 2 AND date(month) IN ('2024-03-01', '2024-04-01', '2025-01-01')",
    applications=[
        *(application(key, applicationdate=datetime(2024, 1, 9)) for key in (1, 2, 3)),
        application(4),
        application(5, applicationdate=FEBRUARY, loanproductid=None),
    ],
)
register_case(
    "processing_time_percentiles",
    [(JANUARY, APPROVED, 10, 3, 7, 8, 8), (JANUARY, "", 1, 10, 10, 10, 10)],
    applications=[
        *(application(key, processingtime=key - 1) for key in range(10)),
        application(10, status=""),
    ],
)
register_case(
    "portfolio_rollup",
    [
        ("all", None, None, None, 2, 1, 1200, 300, Decimal("10.01")),
        ("type", None, None, None, 1, 1, 300, 300, Decimal("10.02")),
        ("type", 2, None, None, 1, 1, 900, 0, 10),
        ("product", None, 2, None, 1, 1, 300, 300, Decimal("10.02")),
        ("product", 2, 1, None, 1, 1, 900, 0, 10),
        ("month", None, 2, JANUARY, 1, 1, 300, 300, Decimal("10.02")),
        ("month", 2, 1, JANUARY, 1, 1, 900, 0, 10),
    ],
    loan_products=[
        product(1),
        product(2, loantypeid=None, interestrate=Decimal("10.02")),
    ],
    applications=[application(key, loanproductid=key) for key in (1, 2, 3)],
    loans=[
        loan(1),
        loan(2, applicationid=2, amount=Decimal(300), status=OVERDUE),
        loan(3, applicationid=3),
        loan(4, amount=Decimal(0)),
    ],
)
register_case(
    "vintage_overdue_by_score",
    [(JANUARY, 850, 2, 1200, 1, 300, 50, 25), (APRIL, -1, 1, 900, 0, 0, 0, 0)],
    loans=[
        loan(1, applicationid=3, startdate=APRIL - ONE_MICROSECOND),
        loan(2, applicationid=3, amount=Decimal(300), status=OVERDUE),
        loan(3, applicationid=None, startdate=APRIL),
        loan(4, amount=Decimal(0)),
    ],
)
register_case(
    "loans_in_force_monthly",
    [(JANUARY, 2, 1, 1, 900, 1), (FEBRUARY, 0, 1, 0, 0, 0), (MARCH, 1, 0, 1, 900, 0)],
    loans=[
        loan(1, startdate=JANUARY, enddate=FEBRUARY),
        loan(2, startdate=JANUARY, enddate=FEBRUARY - ONE_MICROSECOND),
        loan(3, startdate=MARCH, applicationid=9),
        loan(4, startdate=APRIL, enddate=APRIL),
    ],
)
register_case(
    "concurrent_loans",
    [(1, 4, 2, T2, 5000)],
    loans=[
        loan(1, startdate=T1, enddate=T2, amount=Decimal(5000)),
        loan(2, startdate=T2, enddate=T4),
        loan(3, startdate=T2, enddate=T3),
        loan(4, startdate=T3, enddate=T4),
        loan(5, startdate=T3, enddate=T3),
    ],
)
register_case(
    "exposure_concentration",
    [(1, 900, 0, 1, 900, 0.5), (2, 900, 900, 2, 1800, 1.0)],
    loans=[
        loan(1, applicationid=3, status=OVERDUE),
        loan(2),
        loan(3, status=CLOSED),
        loan(4, amount=Decimal(-1)),
        loan(5, applicationid=9),
    ],
)
register_case(
    "scd2_pending_changes",
    [
        (2, "changed", "fullname,phone", T1),
        (3, "new", None, None),
        (4, "missing", None, T2),
    ],
    bank_clients=[client(1), client(2, fullname="client 2", phone=""), client(3)],
    stage_clients=[
        (*client(1, phone="1"), T1),
        (*client(1), T2),
        (*client(2), T1),
        (*client(2), T1),
        (*client(4), T2),
    ],
)
register_case(
    "frozen_fact_drift",
    [
        (1, "changed", "requestedamount,status", UNDER_REVIEW, APPROVED, -1),
        (9, "deleted", None, APPROVED, None, None),
    ],
    applications=[application(1), application(2, loanproductid=None), application(3)],
    stage_applications=[
        (*application(1, status=UNDER_REVIEW, requestedamount=Decimal(1001)), T1),
        (*application(1), T2),
        (*application(2, loanproductid=None), T1),
        (*application(9), T2),
    ],
)
register_case(
    "client_attribute_churn",
    [(T1, "phone", 0, 0, 0, 0), (T2, "phone", 1, 1, 1, 0), (T3, "phone", 2, 1, 0, 1)],
    where="attribute = 'phone'",
    stage_clients=[
        (*client(key, phone=phone), load_time)
        for key, phone, load_time in [
            (1, "1", T1),
            *[(1, None, T2)] * 2,
            (1, "1", T3),
            (2, None, T2),
            (2, None, T3),
        ]
    ],
)
register_case(
    "score_band_migration",
    [
        (300, 850, 1, Decimal("33.33")),
        (300, 300, 1, Decimal("33.33")),
        (300, -1, 1, Decimal("33.33")),
    ],
    stage_clients=[
        *((*client(key), datetime(2024, 6, 1)) for key in (1, 2, 3)),
        (*client(4), datetime(2024, 6, 1) + ONE_MICROSECOND),
        (*client(1, creditscoreid=2), datetime(2025, 6, 1)),
        (*client(2, creditscoreid=2), datetime(2025, 6, 1) + ONE_MICROSECOND),
        (*client(3, creditscoreid=9), JANUARY),
    ],
)
register_case(
    "application_status_transitions",
    [(UNDER_REVIEW, APPROVED, 1, 1, 1), (APPROVED, APPROVED, 2, 1, 14)],
    stage_applications=[
        (*application(1, status=UNDER_REVIEW), FEBRUARY - ONE_MICROSECOND),
        *(
            (*application(1), load_time)
            for load_time in (FEBRUARY, FEBRUARY, FEBRUARY + ONE_MICROSECOND, MARCH)
        ),
        (*application(2), T1),
    ],
)
register_case(
    "clients_as_of",
    [(1, None, T3, "Nurse"), (2, "2", LAST_LOAD_OF_2024, None)],
    columns="clientid phone valid_from_dttm categoryname",
    stage_clients=[
        *(
            (*client(1, phone=phone), load_time)
            for phone, load_time in [(None, T1), ("1", T2), (None, T3), (None, T4)]
        ),
        (*client(2), T1),
        (*client(2, phone="2", jobcategoryid=2), LAST_LOAD_OF_2024),
        (*client(3), LAST_LOAD_OF_2024 + ONE_MICROSECOND),
    ],
    stage_job_categories=[
        (1, "Doctor", T1),
        (1, "Nurse", LAST_LOAD_OF_2024),
        (2, "Analyst", JANUARY),
    ],
)
register_case(
    "applications_point_in_time",
    [
        (1, 1, None, None, None, None),
        (2, 1, 1, None, 1, 0),
        (3, 1, 1, "Doctor", 1, 0),
        (4, 1, 1, "Doctor", 9, None),
    ],
    applications=[
        application(key, applicationdate=ts)
        for key, ts in enumerate(
            [T1 - ONE_MICROSECOND, T1, T3 - ONE_MICROSECOND, T3], 1
        )
    ],
    stage_clients=[
        (*client(1), T1),
        (*client(1), T1),
        (*client(1, creditscoreid=9), T3),
    ],
    stage_job_categories=[(1, "Doctor", T2), (1, "Nurse", T4)],
    credit_scores=[(1, 0)],
)
register_case(
    "client_job_timeline",
    [
        (1, T1, str(T2), None),
        (1, T2, str(T4), "Doctor"),
        (1, T4, OPEN_END_STR, "doctor"),
    ],
    stage_clients=[(*client(1), T1), (*client(1, jobcategoryid=2), T3)],
    stage_job_categories=[
        (1, "Doctor", T2),
        (1, "Nurse", T3),
        (2, "Doctor", T1),
        (2, "doctor", T4),
    ],
)
register_case(
    "loan_application_mismatches",
    [
        (1, "several_loans", 2, 1800),
        (1, "over_request", 2, 1800),
        (2, "approved_without_loan", 0, 0),
        (3, "loan_without_approval", 1, 900),
        (3, "starts_before_application", 1, 900),
    ],
    applications=[
        *map(application, (1, 2)),
        application(3, status="", applicationdate=MARCH),
        application(4, applicationdate=MARCH),
        application(5, status=REJECTED, requestedamount=Decimal(-1)),
    ],
    loans=[
        *map(loan, (1, 2)),
        loan(3, applicationid=3, startdate=MARCH - ONE_MICROSECOND),
        loan(4, applicationid=4, startdate=MARCH, amount=Decimal(1000)),
    ],
)
register_case(
    "double_submissions",
    [(2, 1, 1, 3), (3, 1, 1, 3)],
    applications=[
        *(
            application(key, loanproductid=None, processingtime=key)
            for key in (3, 1, 2)
        ),
        application(4, applicationdate=T1),
        application(5, applicationdate=T1 + ONE_MICROSECOND),
    ],
)
register_case(
    "source_column_profile",
    [
        ("bank_clients", "fullname", 4, 0, 3, 2, 2, 2),
        ("bank_clients", "phone", 4, 4, 0, 0, 0, None),
        ("bank_clients", "creditscoreid", 4, 0, 1, 4, None, None),
    ],
    where="column_name IN ('fullname', 'phone', 'creditscoreid')",
    bank_clients=[
        client(key, fullname=name) for key, name in enumerate(["", "", "a😀", "A😀"])
    ],
)
register_case(
    "validation_scorecard",
    [
        ("loan_application_fk", 3, 1, 1, 0),
        ("loan_amount", 3, 2, 1, 1),
        ("loan_dates", 3, 0, 0, 0),
    ],
    columns="rule checked_rows failing_rows rejected_rows recoverable_rows",
    where="source_table = 'loans'",
    loans=[
        loan(1),
        loan(2, amount=Decimal(0)),
        loan(3, amount=Decimal(0), applicationid=None),
    ],
)
register_case(
    "loan_detail_wide",
    [
        (1, JANUARY, "Standard", None, "Doctor", 300),
        (2, JANUARY, None, None, None, None),
    ],
    columns="loanid month productname typename categoryname score",
    loan_products=[product(1, loantypeid=9)],
    applications=[application(1), application(2, clientid=9, loanproductid=None)],
    loans=[loan(key, applicationid=key) for key in (1, 2, 3)],
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return a future per case. Cases run concurrently because each one leaves most cores idle."""

    def run_case(name, data_dir):
        _, columns, where, tables = CASES[name]
        return collect_sorted_rows(
            REPORTS[name](spark, write_data_dir(data_dir, SMALL_BANK | tables)).filter(
                where
            ),
            *columns,
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: submit(spark, pool, run_case, name, tmp_path_factory.mktemp("case"))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(outcomes, name):
    assert outcomes[name].result() == in_order(CASES[name][0])
