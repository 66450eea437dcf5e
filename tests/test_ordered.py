"""Compare range-sliced window operators with brute-force results on data skewed by both key and timestamp."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lendhouse.operators.ordered import (
    with_next_non_null,
    number_rows,
    with_running_sums,
    compute_running_totals,
    with_trailing_sums,
)
from lendhouse.operators.slices import RangeSlices
from tests.support.frames import (
    create_df,
    in_order,
    max_partition_fraction,
    collect_sorted_rows,
)

SCHEMA = "client bigint, time bigint, id bigint, value int"


@pytest.fixture(
    params=[0, 2**60], ids=["small times", "times that doubles cannot tell apart"]
)
def events(request):
    rng = random.Random(3)
    return [
        (
            rng.choice((1, 1, 2, None, rng.randrange(300))),
            request.param
            + rng.choice(
                (500, rng.randrange(-1_000, 1_000), rng.randrange(-1_000, 1_000))
            ),
            key,
            rng.choice((None, None, None, rng.randrange(-9, 99))),
        )
        for key in rng.sample(range(-(10**12), 10**12), 2_500)
    ]


def group_events(events):
    groups = defaultdict(list)
    for event in in_order(events):
        groups[event[0]].append(event)
    return groups.values()


def test_running_sums(spark, as_if_large, events):
    result_df = with_running_sums(
        create_df(spark, SCHEMA, events),
        ["client"],
        ["time", "id"],
        {"total": F.col("value")},
    )
    assert collect_sorted_rows(result_df) == [
        (*event, total)
        for group in group_events(events)
        for event, total in zip(group, accumulate(value or 0 for *_, value in group))
    ]


def test_next_non_null_crosses_slice_boundaries(spark, as_if_large, events):
    sparse_col = F.when(F.col("value") > 95, F.col("id"))
    result_df = with_next_non_null(
        create_df(spark, SCHEMA, events),
        ["client"],
        ["time", "id"],
        {"rare": sparse_col},
    )
    assert collect_sorted_rows(result_df) == [
        (
            *event,
            next(
                (
                    key
                    for _, _, key, value in group[next_index:]
                    if value and value > 95
                ),
                None,
            ),
        )
        for group in group_events(events)
        for next_index, event in enumerate(group, 1)
    ]


def test_trailing_sums(spark, as_if_large, events):
    windows = {"short": ("value", 1), "long": ("value", 400)}
    result_df = with_trailing_sums(
        create_df(spark, SCHEMA, events), ["client"], "time", "id", windows
    )

    def sum_window(group, end, window_size):
        return sum(
            value or 0 for _, time, _, value in group if end - window_size <= time < end
        )

    assert collect_sorted_rows(result_df) == [
        (
            *event,
            *(
                sum_window(group, event[1], window_size)
                for _, window_size in windows.values()
            ),
        )
        for group in group_events(events)
        for event in group
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    keys = [-(2**63), -1, *range(0, 3_000, 3), *range(2**63 - 500, 2**63)]
    df = create_df(spark, "id bigint", zip(reversed(keys))).repartition(
        partitions, "id"
    )
    assert collect_sorted_rows(number_rows(df, ["id"], "n", after=10)) == [
        (key, n) for n, key in enumerate(keys, 11)
    ]


def test_decimal_running_totals_are_exact_and_time_ordered(spark):
    max_amount = Decimal("9999999999999.99")
    intraday_timestamps = (
        datetime(2024, 3, 31) + timedelta(minutes=n, microseconds=n) for n in range(998)
    )
    timestamps = [datetime.min, *intraday_timestamps, datetime.max]
    df = create_df(
        spark,
        "at timestamp_ntz, amount decimal(15,2)",
        [(ts, max_amount) for ts in timestamps],
    )
    result = compute_running_totals(df, ["at"], {"total": F.col("amount")})
    assert collect_sorted_rows(result.rows, "at", "total") == [
        (ts, n * max_amount) for n, ts in enumerate(timestamps, 1)
    ]
    assert result.totals == {"total": 1_000 * max_amount}


@pytest.mark.parametrize(
    "time", ["id", "0L"], ids=["spread over time", "all at one instant"]
)
def test_skewed_group_is_split_across_partitions(spark, in_sixteen_tasks, time):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id div 10) AS client", f"{time} AS time", "id"
    )
    assert (
        max_partition_fraction(
            with_running_sums(df, ["client"], ["time", "id"], {"n": F.lit(1)})
        )
        < 1 / 7
    )
    assert max_partition_fraction(number_rows(df, ["time", "id"], "n")) < 1 / 7


def test_trailing_sums_distribute_same_timestamp_rows_across_slices(
    spark, in_sixteen_tasks, monkeypatch
):
    sliced_dfs = []
    original_locate = RangeSlices.locate
    monkeypatch.setattr(
        RangeSlices,
        "locate",
        lambda *args: sliced_dfs.append(original_locate(*args)) or sliced_dfs[-1],
    )
    same_timestamp_df = spark.range(20_000).selectExpr(
        "1 AS client", "0L AS time", "id"
    )
    with_trailing_sums(
        same_timestamp_df, ["client"], "time", "id", {"total": ("id", 5)}
    )
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                sliced_dfs[-1].groupBy(sliced_dfs[-1].columns[-1]).count()
            )
        )
        < 2_000
    )
