"""Retrying a partially completed task (e.g. after executor loss) must not change output rows or counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lendhouse.model.tables import CREDIT_SCORES
from lendhouse.operators.batches import Batches
from lendhouse.operators.ordered import number_rows
from lendhouse.warehouse.detail import MergeCount
from tests.support.frames import collect_sorted_rows
from tests.support.small_bank import NIGHT

NUM_ROWS = 2_000


@pytest.fixture
def scores(spark, tmp_path):
    """Yield a DataFrame of scores from 0 to 999 where each task fails near the end of its first attempt."""

    @F.udf("bigint", useArrow=False)
    def fail_on_first_attempt(key):
        if key % 1_000 == 900 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise ConnectionError("An outage, made up for the test")
        return key

    keys_df = spark.range(NUM_ROWS, numPartitions=2).select(
        fail_on_first_attempt("id").alias("creditscoreid")
    )
    yield keys_df.withColumn("score", F.expr("int(creditscoreid % 1000)"))
    assert (tmp_path / "failed").exists()


def test_stage_load_is_retry_safe(warehouse, scores):
    stage = warehouse.stage(CREDIT_SCORES)
    counts = stage.refresh(scores, warehouse.staged, NIGHT)
    assert (counts.extracted, counts.loaded) == (NUM_ROWS, 2 * 551)
    assert collect_sorted_rows(stage.outcomes(), "creditscoreid") == list(
        zip(range(NUM_ROWS))
    )


def test_merge_is_retry_safe(warehouse, scores):
    target = warehouse.detail(CREDIT_SCORES)
    assert target.merge(Batches.of_snapshot(scores, NIGHT)) == [
        MergeCount(NIGHT, NUM_ROWS, NUM_ROWS, NUM_ROWS)
    ]
    assert collect_sorted_rows(target.read(), "creditscoreid") == list(
        zip(range(NUM_ROWS))
    )


def test_row_numbering_is_retry_safe(scores):
    numbered_df = number_rows(scores, ["creditscoreid"], "number")
    assert collect_sorted_rows(numbered_df, "creditscoreid", "number") == [
        (key, key + 1) for key in range(NUM_ROWS)
    ]
