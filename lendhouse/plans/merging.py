"""Stage to detail store: merge each table using its own strategy, in dependency order, and audit every batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from lendhouse.errors import InvalidBatch, MergeFailed, ParentTableFailed
from lendhouse.model.spec import Table
from lendhouse.model.tables import ARCHIVED_TABLES
from lendhouse.operators.batches import Batches
from lendhouse.operators.constraints import find_detail_violations
from lendhouse.plans.ordering import AwaitParents, run_in_dependency_order
from lendhouse.session import run_concurrently
from lendhouse.sources.source import Source
from lendhouse.warehouse.audit import MERGE_FAILURE, SUCCESS, AuditEntry, Recorder
from lendhouse.warehouse.detail import DetailTable, MergeCount
from lendhouse.warehouse.layout import Warehouse

# Metadata key for merge counts, committed with the data in case the run is killed before writing the audit log.
_PENDING_AUDIT_KEY = "audit_counts"


def read_staged_batches(
    warehouse: Warehouse, load_time: datetime
) -> dict[Table, Batches]:
    """Return each stage table's batch. All must be from `load_time` to keep parents and children consistent."""
    if stale_tables := [
        table.name
        for table in warehouse.tables
        if warehouse.stage(table).load_time() != load_time
    ]:
        raise InvalidBatch(
            f"Stage does not hold the load of {load_time} for: {', '.join(stale_tables)}"
        )
    return {
        table: Batches.of_snapshot(
            warehouse.staged(table),
            load_time,
            table.name,
            warehouse.stage(table).row_count(),
        )
        for table in warehouse.tables
    }


def read_archived_batches(
    source: Source, tables: tuple[Table, ...] = ARCHIVED_TABLES
) -> dict[Table, Batches]:
    """Return the archived batches for each of `tables`."""

    def read_archive(table: Table) -> Batches:
        return Batches.of_archive(source.archive(table), table.archive_name)

    return dict(
        zip(
            tables,
            run_concurrently(
                source.spark, *(partial(read_archive, table) for table in tables)
            ),
        )
    )


def merge_batch(
    warehouse: Warehouse,
    batches: Mapping[Table, Batches],
    load_time: datetime,
    enforce: bool = False,
) -> None:
    """Merge the batch for `load_time` into each table that has one. Replaying the latest batch is idempotent."""
    merge_all(
        warehouse,
        _select_batches(
            batches, lambda candidates: candidates.only([load_time]), load_time
        ),
        enforce,
    )


def merge_date(
    warehouse: Warehouse,
    batches: Mapping[Table, Batches],
    load_date: date,
    enforce: bool = False,
) -> None:
    """Merge the pending batches for one calendar date."""
    merge_pending(
        warehouse,
        _select_batches(
            batches, lambda candidates: candidates.on(load_date), load_date
        ),
        enforce,
    )


def merge_pending(
    warehouse: Warehouse, batches: Mapping[Table, Batches], enforce: bool = False
) -> None:
    """Merge the batches that are new to each table or have gained rows since they were merged.

    If late-arriving rows require replaying the latest nightly merge, its batch is read from stage.
    """

    def get_pending_batches(table: Table) -> Batches:
        target = warehouse.detail(table)
        candidates = batches[table]
        staged_at = warehouse.stage(table).load_time()
        if staged_at in target.merged_loads():
            candidates = candidates.including(
                Batches.of_snapshot(warehouse.staged(table), staged_at)
            )
        return target.pending(candidates)

    merge_all(
        warehouse, {table: get_pending_batches(table) for table in batches}, enforce
    )


def merge_all(
    warehouse: Warehouse, batches: Mapping[Table, Batches], enforce: bool = False
) -> None:
    """Merge the batches oldest first. Tables are computed concurrently and committed in dependency order.

    With `enforce`, batches are rejected if `find_detail_violations` reports any violations. A failed table
    and its dependents are left unchanged, and MergeFailed is raised.
    """
    if unknown_tables := set(batches) - set(warehouse.tables):
        raise ValueError(f"The warehouse was not declared with {unknown_tables}")

    def check_before_commit(table: Table, await_parents: AwaitParents) -> None:
        await_parents()
        if enforce and (
            violations := find_detail_violations(
                batches[table].rows, table, lambda t: warehouse.detail(t).read()
            )
        ):
            raise InvalidBatch(f"In {table.name}, {'; '.join(violations)}")

    with warehouse.audit.recording() as record_audit:

        def merge(table: Table, await_parents: AwaitParents) -> None:
            if table in batches and batches[table].load_times:
                _merge_table(
                    warehouse.detail(table),
                    batches[table],
                    partial(check_before_commit, table, await_parents),
                    record_audit,
                )
            else:
                await_parents()

        failures = run_in_dependency_order(warehouse.spark, warehouse.tables, merge)
        if failures:
            raise MergeFailed(failures) from next(iter(failures.values()))


def log_unrecorded_merges(warehouse: Warehouse, load_time: datetime) -> None:
    """Backfill audit rows for detail table merges that an interrupted run committed but did not log."""
    logged_tables = warehouse.audit.succeeded("dds", load_time)
    for table in warehouse.tables:
        counts = (
            warehouse.detail(table)
            .store.facts()
            .get(_PENDING_AUDIT_KEY, {})
            .get(load_time.isoformat())
        )
        if counts and table.name not in logged_tables:
            warehouse.audit.append(
                [
                    _build_audit_entry(
                        table,
                        table.name,
                        datetime.now(),
                        MergeCount(load_time, *counts),
                    )
                ]
            )


def _select_batches(
    batches: Mapping[Table, Batches],
    selector: Callable[[Batches], Batches],
    batch_date: date,
) -> dict[Table, Batches]:
    selected = {table: selector(candidates) for table, candidates in batches.items()}
    if not any(table_batches.load_times for table_batches in selected.values()):
        raise InvalidBatch(f"No table has a batch of {batch_date}")
    return selected


def _merge_table(
    target: DetailTable,
    batches: Batches,
    check_before_commit: Callable[[], None],
    record_audit: Recorder,
) -> None:
    """Merge batches into one table and commit unless `check_before_commit` raises.

    Each batch is audited on success or failure, unless the merge is aborted because a parent table failed.
    """
    build_entry = partial(
        _build_audit_entry, target.table, batches.origin, datetime.now()
    )
    try:
        with target.store.revise() as revision:
            counts = target.merge_into(revision, batches)
            revision.facts[_PENDING_AUDIT_KEY] = {
                count.load_time.isoformat(): [
                    count.extracted,
                    count.inserted,
                    count.rows_after,
                ]
                for count in counts
            }
            check_before_commit()
    except ParentTableFailed:
        raise
    except Exception as error:
        record_audit(
            [
                build_entry(MergeCount(load_time, 0, 0, 0), error)
                for load_time in batches.load_times
            ]
        )
        raise
    record_audit([build_entry(count) for count in counts])


def _build_audit_entry(
    table: Table,
    origin: str,
    started: datetime,
    count: MergeCount,
    error: Exception | None = None,
) -> AuditEntry:
    return AuditEntry(
        process_name=f"load_{table.name.title()}",
        source_database="stage",
        source_table=origin,
        target_database="dds",
        target_table=table.name,
        load_dttm=count.load_time,
        load_timestamp=started,
        status=MERGE_FAILURE if error else SUCCESS,
        num_rows_extracted=count.extracted,
        num_rows_loaded=count.inserted,
        num_rows_after=count.rows_after,
        error_message=error and str(error),
    )
