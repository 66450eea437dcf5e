"""Test that sketches and samples match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lendhouse.analytics import queries
from lendhouse.operators.sampling import stratified_sample
from tests.support.frames import collect_sorted_rows
from tests.support.second_engine import fetch


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_clients_per_period_within_tolerance(spark, data_dir):
    exact_rows = fetch(
        data_dir,
        """
        SELECT grain, date_trunc(grain, applicationdate)::TIMESTAMP, count(*), count(DISTINCT clientid)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM applications) GROUP BY ALL
        UNION ALL
        SELECT 'all', date_trunc('month', min(applicationdate)), count(*), count(DISTINCT clientid)
        FROM applications""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert (
        collect_sorted_rows(queries.approx_unique_clients(spark, data_dir)) == expected
    )


def test_approx_amount_quantiles_within_rank_tolerance(spark, data_dir):
    query = "SELECT loanproductid, list_sort(list(requestedamount)) FROM applications GROUP BY ALL"
    amounts = {
        product: values
        for product, values in fetch(data_dir, query)
        if product is not None
    }
    actual = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (key, p, len(amounts[key])) for key in amounts for p in (25, 50, 75, 95, 99)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for product, percentile, count, amount in actual:
        min_rank = bisect_left(amounts[product], amount) + 1
        max_rank = bisect_right(amounts[product], amount)
        tolerance = 0.01 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
        )


def test_frequent_values_within_error_bounds(spark, data_dir):
    applications = fetch(
        data_dir,
        "SELECT year(applicationdate), clientid, loanproductid FROM applications",
    )
    rows_per_year = Counter(year for year, _, _ in applications)
    exact_counts = Counter(
        (year, dimension, value)
        for year, *values in applications
        for dimension, value in zip(("clientid", "loanproductid"), values)
        if value is not None
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            queries.frequent_clients_and_products(spark, data_dir)
        )
    }

    def get_frequent_keys(min_support):
        return {
            key
            for key, count in exact_counts.items()
            if count >= min_support * rows_per_year[key[0]]
        }

    assert get_frequent_keys(0.01) <= set(actual) <= get_frequent_keys(0.005)
    for key, (estimate, year_rows) in actual.items():
        assert (
            year_rows == rows_per_year[key[0]]
            and abs(estimate - exact_counts[key]) <= 0.005 * year_rows
        )


def test_audit_sample_is_proportional_per_stratum(spark, data_dir, as_if_large):
    loans = fetch(
        data_dir,
        "SELECT loanid, date_trunc('month', startdate)::TIMESTAMP, status, amount FROM loans",
    )
    sizes = Counter(loan[1:3] for loan in loans)
    sample = set(collect_sorted_rows(queries.loan_audit_sample(spark, data_dir)))
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 100) for stratum, size in sizes.items()
    }
    assert sample <= {(*loan, sizes[loan[1:3]]) for loan in loans}


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    def sample_ids(seed, num_partitions):
        df = spark.range(40_000, numPartitions=num_partitions).selectExpr(
            "id", "nullif(id % 2, 0) AS stratum"
        )
        return [
            key
            for (key,) in collect_sorted_rows(
                stratified_sample(df, ["stratum"], "id", 20, seed), "id"
            )
        ]

    sample = sample_ids(1, 1)
    assert len(sample) == 2_000 and 920 < sum(key < 20_000 for key in sample) < 1_080
    assert sample == sample_ids(1, 7) != sample_ids(2, 7)
