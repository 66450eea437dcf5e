"""Tests for the three merge strategies and for version history repair and compaction."""

from dataclasses import astuple, replace
from datetime import datetime

import pytest

from lendhouse.errors import InvalidBatch, MergeFailed
from lendhouse.model.spec import VALID_FROM
from lendhouse.model.tables import APPLICATIONS, CLIENTS, CREDIT_SCORES, JOB_CATEGORIES
from lendhouse.operators.batches import Batches
from lendhouse.operators.versions import MERGED_VERSION_COUNT, OPEN_END
from lendhouse.plans.merging import (
    read_archived_batches,
    merge_batch,
    merge_pending,
    read_staged_batches,
)
from lendhouse.sources.source import FolderSource
from lendhouse.sources.store import Revision
from lendhouse.warehouse import detail
from lendhouse.warehouse.detail import InsertOnlyTable, LatestStateTable, VersionedTable
from tests.support.frames import (
    create_df,
    in_order,
    get_query_plan,
    collect_sorted_rows,
)
from tests.support.messy_bank import LOAD_TIMESTAMPS
from tests.support.small_bank import application

T1, T2, T3 = (datetime(2025, 1, day, 20) for day in (1, 2, 3))

# Keys in the second batch: 1 unchanged, 2 updated, 3 missing, 4 new, 5 updated from null, 6 still null.
FIRST = [(1, "A", T1), (2, "B", T1), (3, "C", T1), (5, None, T1), (6, None, T1)]
SECOND_BATCH = [(1, "A", T2), (2, "B2", T2), (4, "D", T2), (5, "E", T2), (6, None, T2)]

HISTORY = [
    (1, "A", T1, OPEN_END),
    (2, "B", T1, T2),
    (2, "B2", T2, OPEN_END),
    (3, "C", T1, OPEN_END),
    (4, "D", T2, OPEN_END),
    (5, None, T1, T2),
    (5, "E", T2, OPEN_END),
    (6, None, T1, OPEN_END),
]


def every_row_versioned(spark, path, table):
    return VersionedTable(spark, path, table, keep_unchanged=True)


STRATEGIES = [InsertOnlyTable, VersionedTable, every_row_versioned]


@pytest.fixture
def batches(spark):
    return lambda rows: Batches.of_archive(
        create_df(spark, JOB_CATEGORIES.stage_schema, rows)
    )


@pytest.fixture
def staged_scores(spark, warehouse):
    """Return a function that stages credit scores as a batch, allowing null and duplicate keys."""

    def stage_scores(keys, load_time):
        scores_df = create_df(spark, CREDIT_SCORES.schema, [(key, 500) for key in keys])
        warehouse.stage(CREDIT_SCORES).refresh(
            scores_df, warehouse.staged, load_time, enforce=False
        )
        return read_staged_batches(
            replace(warehouse, tables=(CREDIT_SCORES,)), load_time
        )[CREDIT_SCORES]

    return stage_scores


@pytest.fixture
def history(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), JOB_CATEGORIES)


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (
            InsertOnlyTable,
            [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, None), (6, None)],
        ),
        (VersionedTable, HISTORY),
        (
            every_row_versioned,
            in_order([*HISTORY, (1, "A", T2, OPEN_END), (6, None, T2, OPEN_END)]),
        ),
    ],
)
def test_merges_two_batches_and_replay_is_idempotent(
    spark, tmp_path, batches, strategy, expected
):
    target = strategy(spark, str(tmp_path), JOB_CATEGORIES)
    counts = [
        astuple(*target.merge(batches(rows)))
        for rows in (FIRST, SECOND_BATCH * 2, SECOND_BATCH)
    ]
    assert counts == [
        (T1, 5, 5, 5),
        (T2, 5, len(expected) - 5, len(expected)),
        (T2, 5, 0, len(expected)),
    ]
    assert collect_sorted_rows(target.read()) == expected


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_bulk_merge_matches_incremental_rows_and_counts(
    spark, tmp_path, messy_dir, monkeypatch, strategy
):
    monkeypatch.setattr(detail, "BATCHES_PER_PASS", 4)
    archive = Batches.of_archive(FolderSource(spark, messy_dir).archive(CLIENTS))
    bulk, incremental = (
        strategy(spark, str(tmp_path / name), CLIENTS)
        for name in ("together", "singly")
    )
    assert bulk.merge(archive) == [
        count for batch in archive.in_order() for count in incremental.merge(batch)
    ]
    assert collect_sorted_rows(bulk.read()) == collect_sorted_rows(incremental.read())


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize(
    "rows",
    [[(7, "X", T2), (7, None, T2)], [(None, "X", T2)]],
    ids=["differing", "no key"],
)
def test_rejects_batch_with_conflicting_or_null_keys(
    spark, tmp_path, batches, strategy, rows
):
    target = strategy(spark, str(tmp_path), JOB_CATEGORIES)
    with pytest.raises(InvalidBatch):
        target.merge(batches(FIRST + rows))
    assert collect_sorted_rows(target.read()) == [] and target.merged_loads() == []


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(FIRST, id="an older batch"),
        pytest.param([(2, "B3", T2)], id="another value for a version's start"),
        pytest.param(
            [(1, "A2", T2)], id="another value for a row that changed nothing"
        ),
    ],
)
def test_versioned_table_rejects_history_rewrites(history, batches, rows):
    history.merge(batches(FIRST + SECOND_BATCH))
    with pytest.raises(InvalidBatch):
        history.merge(batches(rows))
    assert collect_sorted_rows(history.read()) == HISTORY


def test_insert_only_table_accepts_replay_of_older_batch(spark, tmp_path, batches):
    target = InsertOnlyTable(spark, str(tmp_path), JOB_CATEGORIES)
    target.merge(batches(FIRST + SECOND_BATCH))
    assert astuple(*target.merge(batches(FIRST))) == (T1, 5, 0, 6)


def test_large_snapshot_inserts_only_new_keys(spark, tmp_path, as_if_large):
    def make_snapshot(keys, name, load_time):
        return Batches.of_snapshot(
            create_df(spark, JOB_CATEGORIES.schema, [(key, name) for key in keys]),
            load_time,
        )

    target = InsertOnlyTable(spark, str(tmp_path), JOB_CATEGORIES)
    target.merge(make_snapshot(range(50), "old", T1))
    assert astuple(*target.merge(make_snapshot(range(1, 52), "new", T2))) == (
        T2,
        51,
        2,
        52,
    )
    assert collect_sorted_rows(target.read()) == [
        (key, "old" if key < 50 else "new") for key in range(52)
    ]


def test_replayed_snapshot_skips_count_and_full_scan(
    warehouse, staged_scores, as_if_large, monkeypatch
):
    target = warehouse.detail(CREDIT_SCORES)
    batch = staged_scores(range(50), T1)
    target.merge(batch)
    plans, original_append = [], Revision.append
    monkeypatch.setattr(
        Revision,
        "append",
        lambda revision, df: plans.append(get_query_plan(df))
        or original_append(revision, df),
    )
    monkeypatch.setattr(
        type(batch.rows),
        "count",
        lambda df: pytest.fail("A table of known size was counted"),
    )
    assert astuple(*target.merge(batch)) == (T1, 50, 0, 50)
    (plan,) = plans
    assert "PushedFilters: [IsNull(creditscoreid)]" in plan and "Join" not in plan


def test_large_staged_merge_handles_duplicate_keys_null_keys_and_empty_input(
    warehouse, staged_scores, as_if_large
):
    target = warehouse.detail(CREDIT_SCORES)
    target.merge(staged_scores(range(50), T1))
    with pytest.raises(InvalidBatch, match="2 rows for credit_scores lack a key"):
        target.merge(staged_scores([*range(50), None, None], T2))
    assert astuple(*target.merge(staged_scores([*range(50), 0, 50, 50], T2))) == (
        T2,
        53,
        2,
        52,
    )
    assert astuple(*target.merge(staged_scores([], T3))) == (T3, 0, 0, 52)
    assert collect_sorted_rows(target.read(), "creditscoreid") == list(
        zip([*range(50), 50, 50])
    )


def test_reverted_value_creates_new_version_without_rewriting_closed_files(
    history, batches
):
    history.merge(batches([(1, "A", T1), (1, "a", T2)]))
    closed_files = set(history.read().inputFiles()) - set(
        history.open_versions().inputFiles()
    )
    history.merge(batches([(1, "A", T3)]))
    assert collect_sorted_rows(history.read()) == [
        (1, "A", T1, T2),
        (1, "A", T3, OPEN_END),
        (1, "a", T2, T3),
    ]
    assert closed_files and closed_files < set(history.read().inputFiles())
    assert [
        collect_sorted_rows(history.current(as_of)) for as_of in (datetime.min, T2, T3)
    ] == [[], [(1, "a")], [(1, "A")]]


@pytest.mark.parametrize("missed", [LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[3]])
@pytest.mark.parametrize("strategy", [VersionedTable, every_row_versioned])
def test_repaired_history_matches_in_order_merge(
    spark, tmp_path, messy_dir, strategy, missed
):
    archive = Batches.of_archive(FolderSource(spark, messy_dir).archive(CLIENTS))
    repaired, ordered = (
        strategy(spark, str(tmp_path / name), CLIENTS)
        for name in ("repaired", "ordered")
    )
    ordered.merge(archive)
    repaired.merge(archive.without([missed]))
    repaired.repair(archive, missed)
    assert collect_sorted_rows(repaired.read()) == collect_sorted_rows(ordered.read())
    assert repaired.store.facts() == ordered.store.facts()


def test_repair_requires_subsequent_batches(history, batches):
    history.merge(batches(SECOND_BATCH))
    with pytest.raises(InvalidBatch, match=f"needs the batch of {T2}"):
        history.repair(batches(FIRST), T1)


def test_compaction_merges_only_adjacent_versions_and_is_idempotent(
    spark, tmp_path, batches
):
    target = every_row_versioned(spark, str(tmp_path), JOB_CATEGORIES)
    target.merge(
        batches(
            [
                (1, "A", T1),
                (1, "A", T2),
                (1, "B", T3),
                (2, "A", T1),
                (2, None, T2),
                (2, "A", T3),
            ]
        )
    )
    compacted_versions = collect_sorted_rows(
        target.compact(), "jobcategoryid", VALID_FROM, MERGED_VERSION_COUNT
    )
    assert compacted_versions == [
        (1, T1, 2),
        (1, T3, 1),
        (2, T1, 1),
        (2, T2, 1),
        (2, T3, 1),
    ]
    first_pass_rows = collect_sorted_rows(target.read())
    assert collect_sorted_rows(target.compact()) == [
        (*version, 1) for version in first_pass_rows
    ]


def test_latest_state_is_independent_of_batch_order(spark, tmp_path, messy_dir):
    archive = Batches.of_archive(FolderSource(spark, messy_dir).archive(APPLICATIONS))
    bulk, out_of_order = (
        LatestStateTable(spark, str(tmp_path / name), APPLICATIONS)
        for name in ("a", "b")
    )
    bulk.merge(archive)
    for load_times in (
        LOAD_TIMESTAMPS[3::2],
        LOAD_TIMESTAMPS[::2],
        LOAD_TIMESTAMPS[1:2],
        LOAD_TIMESTAMPS[:1],
    ):
        out_of_order.merge(archive.only(load_times))
    assert collect_sorted_rows(out_of_order.read()) == collect_sorted_rows(bulk.read())


def test_merges_are_audited_per_batch_and_failures_log_zero_counts(
    source_with, warehouse
):
    archive = read_archived_batches(
        source_with(stage_job_categories=FIRST + SECOND_BATCH)
    )
    merge_batch(warehouse, archive, T1)
    merge_pending(warehouse, archive)
    merge_pending(warehouse, archive)
    with pytest.raises(MergeFailed):
        merge_batch(warehouse, archive, T1)

    assert collect_sorted_rows(warehouse.detail(JOB_CATEGORIES).read()) == HISTORY
    columns = (
        "log_id",
        "process_name",
        "load_dttm",
        "num_rows_extracted",
        "num_rows_loaded",
        "num_rows_after",
        "status",
    )
    assert collect_sorted_rows(warehouse.audit.read(), *columns) == [
        (1, "load_Job_Categories", T1, 5, 5, 5, "SUCCESS"),
        (2, "load_Job_Categories", T2, 5, 3, 8, "SUCCESS"),
        (3, "load_Job_Categories", T1, 0, 0, 0, "FAILED"),
    ]
    assert "older than the last" in warehouse.audit.read(after=2).first().error_message


def test_merge_without_inserts_creates_no_data_folder(spark, tmp_path, batches):
    target = InsertOnlyTable(spark, str(tmp_path), JOB_CATEGORIES)
    target.merge(batches(FIRST))
    target.merge(batches([(1, "A", T2)]))
    assert len(list((tmp_path / "data").iterdir())) == 1 and target.merged_loads() == [
        T1,
        T2,
    ]


def test_detail_constraints_are_enforced_when_enabled(spark, warehouse):
    def make_batches(product_key, score):
        rows_by_table = {
            APPLICATIONS: [application(1, clientid=9, loanproductid=product_key)],
            CREDIT_SCORES: [(1, score)],
        }
        return {
            table: Batches.of_snapshot(
                create_df(spark, table.schema, rows_by_table[table]), T1
            )
            for table in rows_by_table
        }

    with pytest.raises(MergeFailed, match="score_range fails in 1 rows"):
        merge_pending(
            warehouse, make_batches(product_key=None, score=851), enforce=True
        )
    with pytest.raises(MergeFailed, match="loanproductid is unknown in 1 rows"):
        merge_pending(warehouse, make_batches(product_key=9, score=850), enforce=True)
    merge_pending(warehouse, make_batches(product_key=None, score=850), enforce=True)
    assert collect_sorted_rows(
        warehouse.detail(APPLICATIONS).read(), "loanproductid"
    ) == [(None,)]
