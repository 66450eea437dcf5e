import math
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from lendhouse.functions import clients, dates, exact
from lendhouse.functions.draws import RowRandomGenerator
from lendhouse.functions.parsing import parse
from lendhouse.model.tables import TIMESTAMP, KEY, RATE
from tests.support.frames import create_df, collect_sorted_rows

DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30, 0, 123_456)


def evaluate(spark, schema, rows, expression):
    return (
        create_df(spark, schema, rows)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def round_to_cents(value: Fraction) -> Decimal:
    cents = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value > 0 else -cents) / 100


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**14), 10**14), st.integers(1, 10**9), st.integers(-1, 1)
        ),
        min_size=20,
    )
)
def test_ratio_avoids_double_rounding_near_half_cent(spark, cases):
    rows = [
        (Decimal(cents * 2 * half_n + half_n + offset) / 100, 2 * half_n)
        for cents, half_n, offset in cases
    ]
    actual = evaluate(
        spark, "total decimal(27,2), n bigint", rows, exact.ratio("total", "n", 15)
    )
    assert actual == [round_to_cents(Fraction(total) / n) for total, n in rows]


def test_mean_just_below_half_a_cent_rounds_down(spark):
    amounts_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(15,2)) AS amount"
    )
    assert collect_sorted_rows(amounts_df.agg(exact.mean("amount", 15))) == [
        (Decimal("0.00"),)
    ]


def test_percentage_is_null_for_zero_denominator(spark):
    actual = evaluate(
        spark,
        "part int, whole int",
        [(1, 0), (1, 800), (-1, 800)],
        exact.percentage("part", "whole"),
    )
    assert actual == [None, Decimal("0.13"), Decimal("-0.13")]


def test_age_counts_completed_years_toward_zero(spark):
    ages = {
        (date(2000, 2, 29), date(2025, 2, 28)): 24,
        (date(2000, 2, 29), date(2025, 3, 1)): 25,
        (date(2000, 2, 29), date(2024, 2, 29)): 24,
        (date(1990, 6, 1), date(2025, 6, 1)): 35,
        (date(2026, 5, 31), date(2025, 6, 1)): 0,
        (date(2027, 6, 1), date(2025, 6, 1)): -2,
    }
    assert evaluate(
        spark, "born date, day date", ages, dates.age_years("born", "day")
    ) == list(ages.values())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.month_start, datetime(2024, 3, 1)),
        (dates.calendar_date, date(2024, 3, 31)),
        (dates.timestamp_text, "2024-03-31 02:30:00"),
        (dates.epoch_micros, 1_711_852_200_123_456),
        (
            lambda ts: dates.month_from_number(dates.month_number(ts) + 10),
            datetime(2025, 1, 1),
        ),
        (
            lambda ts: dates.add_days(ts, F.lit(1)),
            datetime(2024, 4, 1, 2, 30, 0, 123_456),
        ),
    ],
)
def test_date_functions_ignore_time_zone(spark, function, expected):
    assert evaluate(
        spark, "at timestamp_ntz", [(DST_GAP_TIMESTAMP,)], function("at")
    ) == [expected]


def test_instant_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        dates.instant(datetime(2025, 1, 1, tzinfo=UTC))


def test_score_bands(spark):
    bands = {None: -1, 299: -1, 300: 300, 349: 300, 850: 850, 851: -1}
    assert evaluate(
        spark, "score int", zip(bands), clients.score_band("score")
    ) == list(bands.values())


# The contact details and malformed values below are synthetic test data.
@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            clients.plain_email,
            {" A.Я@X.test ": "a.Я@x.test", "\ta@x": "\ta@x", "a.x.test": None},
        ),
        (
            clients.plain_phone,
            {
                "+1 (23) 45-67": "1234567",
                "123456٧": None,
                "+99 000-00-00": None,
                None: None,
            },
        ),
        (
            lambda text: parse(text, KEY),
            {
                "-007": -7,
                "+7": None,
                "7 ": None,
                "7\n": None,
                "٧": None,
                "9" * 19: None,
            },
        ),
        (
            lambda text: parse(text, IntegerType()),
            {"2147483647": 2**31 - 1, "2147483648": None, "1.0": None},
        ),
        (
            lambda text: parse(text, RATE),
            {
                "-0.005": Decimal("-0.01"),
                "999.994": Decimal("999.99"),
                "999.995": None,
                "1e1": None,
                ".5": None,
            },
        ),
        (
            lambda text: parse(text, RATE),
            {
                "0" * 60 + "1.5": Decimal("1.50"),
                "0.004" + "9" * 60: Decimal("0.00"),
                "1" * 60: None,
            },
        ),
        (
            lambda text: parse(text, DateType()),
            {
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
                "0000-01-01": None,
                "2025-02-29": None,
            },
        ),
        (
            lambda text: parse(text, TIMESTAMP),
            {
                "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
                "2024-03-31 24:00:00": None,
                "2024-03-31 23:59:60": None,
                "2024-03-31T02:30:00": None,
            },
        ),
    ],
)
def test_text_is_parsed_strictly(spark, function, expected):
    assert evaluate(
        spark, "text string", zip(expected), function(F.col("text"))
    ) == list(expected.values())


def test_random_values_are_uniform_independent_and_deterministic_per_row(spark):
    def generate_rows(seed, num_partitions):
        rng = RowRandomGenerator(seed, "id")
        ids_df = spark.range(9_000, numPartitions=num_partitions)
        return collect_sorted_rows(
            ids_df.select("id", rng.integer("a", 1, 3), rng.choice("b", "xyz"))
        )

    pair_counts = Counter(row[1:] for row in generate_rows(1, 1))
    assert set(pair_counts) == {
        (number, letter) for number in (1, 2, 3) for letter in "xyz"
    }
    assert all(880 < count < 1_120 for count in pair_counts.values())
    assert generate_rows(1, 1) == generate_rows(1, 7) != generate_rows(2, 7)
