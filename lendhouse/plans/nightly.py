"""The end-to-end nightly load, and recovery after an interrupted run."""

from __future__ import annotations

from datetime import datetime

from lendhouse.plans.merging import (
    log_unrecorded_merges,
    merge_all,
    merge_pending,
    read_staged_batches,
)
from lendhouse.plans.refreshing import rebuild_marts
from lendhouse.plans.staging import load_stage, log_unrecorded_loads
from lendhouse.sources.source import Source
from lendhouse.warehouse.layout import Warehouse


def run_nightly_load(source: Source, warehouse: Warehouse, load_time: datetime) -> None:
    """Stage the source, merge it and rebuild the marts, all under one load time.

    Each layer starts only after the previous one has succeeded for all tables. Rerunning the same
    load is idempotent, apart from the audit log.
    """
    warehouse.create_tables()
    warehouse.audit.begin_night(load_time)
    load_stage(source, warehouse, load_time)
    merge_all(warehouse, read_staged_batches(warehouse, load_time))
    rebuild_marts(warehouse, as_of=load_time)


def resume_nightly_load(source: Source, warehouse: Warehouse) -> datetime:
    """Resume the most recently started nightly load and return its load time.

    The load time and remaining work are read from the warehouse. Tables are not staged or merged again
    if the interrupted run already did so, but the ledger is rechecked.
    """
    load_time = warehouse.last_night()
    log_unrecorded_loads(warehouse, load_time)
    unstaged_tables = [
        table
        for table in warehouse.tables
        if warehouse.stage(table).load_time() != load_time
    ]
    load_stage(source, warehouse, load_time, unstaged_tables)
    log_unrecorded_merges(warehouse, load_time)
    merge_pending(warehouse, read_staged_batches(warehouse, load_time))
    rebuild_marts(warehouse, as_of=load_time)
    return load_time
