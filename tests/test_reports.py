"""Compare each job and report that reads a data folder with its reference SQL run on a second engine."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from lendhouse.plain_sql import load_plain_sql
from lendhouse.reports import REPORTS
from lendhouse.session import submit
from tests.support.frames import get_query_plan, settings
from tests.support.second_engine import assert_matches_sql

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if load_plain_sql(report)]
REPORTS_REQUIRING_PARENT_ROWS = ("synthesize_applications", "build_source")

# Disable broadcast joins for the messy dataset to exercise the large-table code paths.
BROADCAST_THRESHOLDS = {"tiny_dir": "10MB", "messy_dir": "-1", "empty_dir": "10MB"}

# Physical operators that compare all row pairs or run Python on the executors.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable_plan(df):
    plan = get_query_plan(df)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def checked_write(writer, *args, write=DataFrameWriter.parquet):
    """Check the query plan before writing, since many jobs return only a scan of their stored output."""
    assert_scalable_plan(writer._df)
    write(writer, *args)


def check(spark, data_dir, name):
    result_df = REPORTS[name](spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, data_dir, load_plain_sql(REPORTS[name]))


@pytest.fixture(scope="module", params=BROADCAST_THRESHOLDS)
def outcomes(request, spark):
    """Run the selected checks on one data folder concurrently, since each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_sql
    ]
    report_names = [
        case["name"] for case in selected_cases if case["outcomes"] == request.param
    ]
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": BROADCAST_THRESHOLDS[request.param]
    }
    with settings(
        spark, broadcast_conf
    ), pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        return {
            name: submit(spark, pool, check, spark, data_dir, name)
            for name in report_names
        }


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql(outcomes, name):
    outcomes[name].result()
