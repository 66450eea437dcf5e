"""Tests for synthetic source data: value ranges, keys and determinism across partitioning settings."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendhouse.defaults import LOAD_TIME
from lendhouse.errors import EmptyParentTable, LayerFailed, SourceNotReady
from lendhouse.functions.dates import age_years, instant
from lendhouse.model.statuses import APPLICATION_OUTCOMES, APPROVED, LOAN_STATES
from lendhouse.model.tables import CLIENTS, LOAN_TYPES, LOANS, TABLES
from lendhouse.operators.validation import make_valid_reader
from lendhouse.plans.ledger import require_ready
from lendhouse.sources.source import FolderSource, OverlaySource
from lendhouse.synthesis.generation import Sizes, generate_source_data
from lendhouse.synthesis.queries import (
    build_source,
    derive_loans,
    synthesize_applications,
)
from lendhouse.synthesis.register import ClientRegister
from lendhouse.synthesis.rows import NAME_NUMBERS, TYPE_WORDS, RowGenerator
from tests.support.frames import create_df, settings, collect_sorted_rows
from tests.support.second_engine import fetch
from tests.support.small_bank import NIGHT, SMALL_BANK, client

ALTERNATE_PARTITIONING_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_synthetic_applications_cover_value_ranges_and_are_deterministic(
    spark, medium_dir
):
    generated_rows = collect_sorted_rows(synthesize_applications(spark, medium_dir))
    (
        keys,
        client_ids,
        dates,
        amounts,
        statuses,
        processing_times,
        product_ids,
        ratios,
    ) = zip(*generated_rows)
    ((count, max_key),) = fetch(
        medium_dir, "SELECT count(*), max(applicationid) FROM applications"
    )

    assert keys == tuple(range(max_key + 1, max_key + count + 1))
    assert set(zip(product_ids)) == set(
        fetch(medium_dir, "SELECT loanproductid FROM loan_products")
    )
    known_clients = set(fetch(medium_dir, "SELECT clientid FROM bank_clients"))
    assert set(zip(client_ids)) <= known_clients and len(set(client_ids)) > 0.99 * len(
        known_clients
    )
    assert set(dates) == {LOAD_TIME - timedelta(days=days) for days in range(1, 1_001)}
    assert 1_000 <= min(amounts) < 1_500 and 499_500 < max(amounts) <= 500_000
    assert set(processing_times) == set(range(1, 31)) and set(ratios) == {
        Decimal(n) / 100 for n in range(10, 51)
    }
    assert Counter(statuses) == dict.fromkeys(
        APPLICATION_OUTCOMES.values(), pytest.approx(count / 4, rel=0.08)
    )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert (
            collect_sorted_rows(synthesize_applications(spark, medium_dir))
            == generated_rows
        )


def test_synthesize_applications_raises_on_empty_parent_table(spark, source_with):
    with pytest.raises(EmptyParentTable, match="loanproductid"):
        synthesize_applications(spark, source_with(loan_products=[]).folder)


def test_derives_one_loan_per_unfunded_approved_application(spark, messy_dir):
    unfunded_approvals = fetch(
        messy_dir,
        f"""SELECT (SELECT max(loanid) FROM loans) + row_number() OVER (ORDER BY applicationid), applicationid,
            requestedamount
        FROM applications ANTI JOIN loans USING (applicationid) WHERE status = '{APPROVED}' AND requestedamount > 0""",
    )
    derived_loans = collect_sorted_rows(derive_loans(spark, messy_dir))
    assert [loan[:2] for loan in derived_loans] == [
        row[:2] for row in unfunded_approvals
    ]
    assert {loan[-1] for loan in derived_loans} == set(LOAN_STATES.values())
    valid_terms = {timedelta(days=days) for days in range(30, 1_096)}
    for (_, _, amount, start, end, _), (_, _, requested) in zip(
        derived_loans, unfunded_approvals
    ):
        assert (
            Decimal("0.7") * requested <= amount <= requested
            and start == LOAD_TIME
            and end - start in valid_terms
        )
    with settings(spark, ALTERNATE_PARTITIONING_CONF):
        assert collect_sorted_rows(derive_loans(spark, messy_dir)) == derived_loans


def test_client_register_deduplicates_by_email_and_reports_shortfall(spark, tmp_path):
    # The email addresses are fictional.
    candidate_rows = [
        (9, "Late", "a@x"),
        (4, "First", "a@x"),
        (1, "Taken", "c5@example.com"),
        (6, "Other", "A@x"),
    ]
    candidates_df = create_df(
        spark, "lineid bigint, fullname string, email string", candidate_rows
    )
    register = ClientRegister(spark, str(tmp_path))
    register.start_with(create_df(spark, CLIENTS.schema, [client(5)]))
    results = [register.top_up(candidates_df, target) for target in (1, 3, None)]
    assert [
        (collect_sorted_rows(result.rows), result.shortfall) for result in results
    ] == [
        ([(6, 4, "First", "a@x")], 0),
        ([(7, 6, "Other", "A@x")], 2),
        ([], 0),
    ]
    assert register.read().count() == 3


def test_loan_type_names_stay_unique_beyond_initial_name_pool(spark):
    existing_name = f"{TYPE_WORDS[0]}_1"
    generated_df = RowGenerator(spark, 0, NIGHT).loan_types(
        create_df(spark, LOAN_TYPES.schema, [(1, existing_name)]), 1_000
    )
    assert (
        len(
            {name for (name,) in collect_sorted_rows(generated_df, "typename")}
            - {existing_name}
        )
        == 1_000
        > len(TYPE_WORDS) * NAME_NUMBERS
    )


def test_client_generation_retries_on_email_collisions(spark, source_with):
    generator = RowGenerator(spark, 0, NIGHT)
    parent_dfs = [source_with().read(table) for table in CLIENTS.parents]
    existing_df = create_df(spark, CLIENTS.schema, [client(100)])
    # These clients have exactly the emails the generator tries first. Lower their keys to keep the max key unchanged.
    colliding_df = generator.clients(existing_df, 40, *parent_dfs).withColumn(
        "clientid", F.col("clientid") - 100
    )
    generated_df = generator.clients(existing_df.union(colliding_df), 40, *parent_dfs)
    assert collect_sorted_rows(generated_df, "clientid") == list(zip(range(101, 141)))
    assert not set(collect_sorted_rows(generated_df, "email")) & set(
        collect_sorted_rows(colliding_df, "email")
    )


def test_rows_added_to_dirty_source_are_all_valid(spark, medium_dir, tmp_path):
    build_source(spark, medium_dir, str(tmp_path))
    generated_source = FolderSource(spark, str(tmp_path))
    read_valid = make_valid_reader(
        OverlaySource(FolderSource(spark, medium_dir), generated_source).read
    )
    for table in TABLES:
        generated_df = generated_source.read(table)
        assert (
            not generated_df.isEmpty()
            and generated_df.join(read_valid(table), table.key, "left_anti").isEmpty()
        )


def test_build_source_continues_key_sequences_without_modifying_input(
    spark, source_with, tmp_path
):
    source = source_with()
    ledger_df = build_source(spark, source.folder, str(tmp_path), growth=4)
    reported_counts = dict(collect_sorted_rows(ledger_df, "tablename", "recordcount"))
    for table in TABLES:
        initial_count = len(SMALL_BANK[table.source_name])
        combined_df = OverlaySource(source, FolderSource(spark, str(tmp_path))).read(
            table
        )
        assert table is LOANS or reported_counts[table.ledger_name] == 4 * initial_count
        assert collect_sorted_rows(combined_df, table.key) == list(
            zip(range(1, initial_count + reported_counts[table.ledger_name] + 1))
        )
        assert source.read(table).count() == initial_count


def test_table_generation_failure_fails_readiness_check(spark, tmp_path):
    source = FolderSource(spark, str(tmp_path))
    with pytest.raises(LayerFailed):
        generate_source_data(
            source, Sizes(loan_types=0, job_categories=0), seed=1, now=NIGHT
        )
    with pytest.raises(SourceNotReady, match="clients, loan_products$"):
        require_ready(source.ledger(), NIGHT.date())
