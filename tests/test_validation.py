"""Tests for row-level validation rules and rejection reports. All names and email addresses are fictional."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import IntegerType

from lendhouse.model.spec import REJECT_REASON, Field, Table
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    KEY,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
    TABLES,
    TEXT,
)
from lendhouse.operators.validation import is_valid, make_valid_reader, validate
from lendhouse.quality.queries import reject_notes, validate_clients
from lendhouse.quality.rejects import summarize_root_causes
from lendhouse.sources.source import FolderSource
from lendhouse.warehouse.stage import ValidatedTable
from tests.support.frames import create_df, collect_sorted_rows
from tests.support.small_bank import application, client, loan, product

NAME_CASES = {(1, " "): None, (2, ""): "non_empty_row", (3, None): "non_empty_row"}

# For each table, rows on both sides of every rule's boundary, mapped to their expected reject reasons.
# Rows that fail multiple rules verify rule precedence.
BOUNDARY_CASES = {
    LOAN_TYPES: NAME_CASES,
    JOB_CATEGORIES: NAME_CASES,
    CREDIT_SCORES: {(1, 300): None, (2, 850): None}
    | dict.fromkeys([(3, 299), (4, 851), (5, None)], "score_range"),
    CLIENTS: {
        client(1, fullname=" ", email="@"): None,
        client(2, fullname="", email="a.example.com"): "client_required",
        client(3, email=""): "client_required",
        client(4, fullname=None): "client_required",
        client(5, email="a＠example.com", jobcategoryid=9): "client_email",
        client(6, jobcategoryid=None, creditscoreid=9): "client_job_fk",
        client(7, creditscoreid=9): "client_score_fk",
    },
    LOAN_PRODUCTS: {
        product(1, productname=" ", interestrate=Decimal(0)): None,
        product(2, interestrate=Decimal(100)): None,
        product(3, productname="", loantypeid=9): "product_name",
        product(4, loantypeid=None, interestrate=Decimal(-1)): "product_type_fk",
        product(5, interestrate=Decimal("-0.01")): "product_rate",
        product(6, interestrate=Decimal("100.01")): "product_rate",
    },
    APPLICATIONS: {
        application(
            1, requestedamount=Decimal("0.01"), paymentratio=Decimal(0), status=""
        ): None,
        application(2, paymentratio=Decimal(1), processingtime=-1): None,
        application(3, clientid=9, loanproductid=9): "application_client_fk",
        application(
            4, loanproductid=None, requestedamount=Decimal(0)
        ): "application_product_fk",
        application(
            5, requestedamount=Decimal(0), paymentratio=Decimal(2)
        ): "application_amount",
        application(6, paymentratio=Decimal("1.01")): "application_ratio",
        application(7, paymentratio=Decimal("-0.01")): "application_ratio",
    },
    LOANS: {
        loan(1, applicationid=2, enddate=datetime(2025, 2, 10, microsecond=1)): None,
        loan(2, applicationid=None, amount=Decimal(0)): "loan_application_fk",
        loan(3, amount=Decimal(0), enddate=datetime(2020, 1, 1)): "loan_amount",
        loan(4, enddate=datetime(2025, 2, 10)): "loan_dates",
        loan(5, enddate=None): "loan_dates",
    },
}


@pytest.mark.parametrize("table", TABLES, ids=repr)
def test_reject_reason_is_first_failed_rule(source_with, table):
    source = source_with(**{table.source_name: list(BOUNDARY_CASES[table])})
    validated_df = validate(source.read, table)
    assert collect_sorted_rows(validated_df, table.key, REJECT_REASON) == [
        (row[0], reason) for row, reason in BOUNDARY_CASES[table].items()
    ]
    assert collect_sorted_rows(
        make_valid_reader(source.read)(table)
    ) == collect_sorted_rows(validated_df.filter(is_valid()), *table.columns)


def test_credit_score_rejection_cascades_to_clients_applications_and_loans(source_with):
    read_table = source_with(credit_scores=[(1, 299), (2, 850)]).read
    assert collect_sorted_rows(
        make_valid_reader(read_table)(APPLICATIONS), "applicationid"
    ) == [(3,), (4,)]
    assert collect_sorted_rows(
        validate(read_table, LOANS), "loanid", REJECT_REASON
    ) == [(1, "loan_application_fk"), (2, None)]
    assert collect_sorted_rows(summarize_root_causes(read_table)) == [
        ("credit_scores", 1, 3, Decimal("3500.00"), 1)
    ]


def test_table_without_rules_rejects_only_empty_rows(spark):
    branches = Table(
        "branches",
        (Field("branchid", KEY), Field("city", TEXT), Field("desks", IntegerType())),
    )
    branches_df = create_df(
        spark,
        branches.schema,
        [(1, "", 2), (2, "x", None), (3, "", 0), (4, None, None)],
    )
    assert collect_sorted_rows(
        make_valid_reader({branches: branches_df}.get)(branches), "branchid"
    ) == [(1,), (2,)]


def test_valid_and_rejected_rows_are_stored_separately(spark, source_with, tmp_path):
    valid_row = client(1)
    invalid_row = client(2, email="nobody")
    validate_clients(
        spark, source_with(bank_clients=[valid_row, invalid_row]).folder, str(tmp_path)
    )
    validated_table = ValidatedTable(spark, str(tmp_path / "clients"), CLIENTS.schema)
    assert collect_sorted_rows(validated_table.read()) == [valid_row]
    assert collect_sorted_rows(validated_table.quarantine()) == [
        (*invalid_row, "client_email")
    ]


def test_reject_notes_describe_ten_lowest_rejected_keys_per_table(spark, messy_dir):
    summary_by_table = {
        row.source_table: row for row in reject_notes(spark, messy_dir).collect()
    }
    for table in TABLES:
        validated_df = validate(FolderSource(spark, messy_dir).read, table)
        rejects, row = (
            collect_sorted_rows(
                validated_df.filter(~is_valid()), table.key, REJECT_REASON
            ),
            summary_by_table[table.source_name],
        )
        assert row.rejected_rows == len(rejects)
        assert row.first_keys == (",".join(str(key) for key, _ in rejects[:10]) or None)
        note_prefixes = [line.split(" {")[0] for line in (row.notes or "").splitlines()]
        assert note_prefixes == [
            f"{table.key} {key} fails {reason}" for key, reason in rejects[:10]
        ]


def test_reject_note_quotes_invalid_value_on_one_line(spark, source_with):
    source = source_with(
        bank_clients=[client(1), client(2), client(3, email="two\nlines")]
    )
    notes = dict(
        collect_sorted_rows(reject_notes(spark, source.folder), "source_table", "notes")
    )
    assert (
        notes["bank_clients"] == r'clientid 3 fails client_email {"email":"two\nlines"}'
    )
    assert notes["loans"] is None
