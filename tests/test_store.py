"""Tests for table storage, the shared checkpoint directory and the audit log writer."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendhouse.sources.scratch import materialize, get_shared_folder
from lendhouse.sources.store import ROWS, Store
from lendhouse.warehouse import audit
from lendhouse.warehouse.audit import SUCCESS, AuditEntry
from tests.support.frames import create_df, collect_sorted_rows
from tests.support.small_bank import NIGHT

AUDIT_ENTRY = AuditEntry("load", "source", "a", "stage", "a", NIGHT, NIGHT, SUCCESS)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path), {ROWS: "id bigint", "others": "id bigint"})
    with store.revise() as revision:
        revision.append(spark.range(2))
    return store


def test_revision_commits_atomically_on_exit(spark, store):
    snapshot_df = store.read()
    with store.revise() as revision:
        revision.replace(revision.read().selectExpr("id + 10 AS id"))
        revision.split(
            create_df(spark, "id bigint", [(5,), (-5,), (None,)]),
            F.col("id") > 0,
            ROWS,
            "others",
        )
        assert collect_sorted_rows(revision.added("others")) == [(None,), (-5,)]
        assert collect_sorted_rows(store.read(ROWS, "others")) == [(0,), (1,)]
    assert collect_sorted_rows(store.read()) == [(5,), (10,), (11,)]
    assert collect_sorted_rows(spark.read.parquet(store.location(ROWS, "others"))) == [
        (None,),
        (-5,),
        (5,),
        (10,),
        (11,),
    ]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(*store.unused_folders())) == [
        (0,),
        (1,),
    ]


def test_failed_revision_removes_only_its_own_files(spark, store, tmp_path):
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.revise() as revision:
        revision.replace(spark.range(5))
        revision.facts["share"] = 1 / 0
    assert set(tmp_path.rglob("*")) == original_files
    assert collect_sorted_rows(store.read()) == [(0,), (1,)]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.revise() as stale_revision:
        stale_revision.replace(spark.range(7, 8))
        with store.revise() as concurrent_revision:
            concurrent_revision.replace(spark.range(8, 9))
    assert collect_sorted_rows(store.read()) == [(8,)]


def test_create_is_noop_for_existing_store(store):
    store.create()
    assert collect_sorted_rows(store.read()) == [(0,), (1,)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(
        Path(uri.removeprefix("file:")).is_relative_to(checkpoint_dir) for uri in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)


def test_audit_log_compaction_preserves_all_entries(warehouse, monkeypatch):
    monkeypatch.setattr(audit, "MAX_FOLDERS", 2)
    for _ in range(4):
        warehouse.audit.append([AUDIT_ENTRY])
    assert collect_sorted_rows(warehouse.audit.read(), "log_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len(warehouse.audit.read().inputFiles()) == 2


def test_audit_error_is_raised_without_masking_load_error(warehouse):
    invalid_entries = [replace(AUDIT_ENTRY, num_rows_loaded="many")]
    with pytest.raises(ValueError, match="many"), warehouse.audit.recording() as record:
        record(invalid_entries)
    with pytest.raises(ConnectionError), warehouse.audit.recording() as record:
        record(invalid_entries)
        raise ConnectionError
