"""The source status ledger: delivery tracking and the readiness check that runs before a load."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.errors import LayerFailed, SourceNotReady
from lendhouse.functions.dates import calendar_date, is_on_date
from lendhouse.model.spec import Table
from lendhouse.model.statuses import DELIVERY_DONE, DELIVERY_FAILED
from lendhouse.model.tables import LEDGER_SCHEMA, TABLES
from lendhouse.session import run_concurrently
from lendhouse.sources.source import Source, records_to_df


def require_ready(ledger_df: DataFrame, load_date: date) -> None:
    """Raise SourceNotReady, listing the blocking tables, if any ledger row for `load_date` is not 'DONE'.

    A date with no rows counts as ready, and a later 'DONE' does not clear an earlier failure.
    """
    blocking_tables = (
        ledger_df.filter(is_on_date("loaddate", load_date))
        .agg(_blocking_tables())
        .first()[0]
    )
    if blocking_tables is not None:
        raise SourceNotReady(
            f"Source tables not ready on {load_date}: {blocking_tables}"
        )


def get_daily_readiness(ledger_df: DataFrame) -> DataFrame:
    """Return readiness, as defined by `require_ready`, for every date in the ledger's date range."""
    daily_df = ledger_df.groupBy(calendar_date("loaddate").alias("load_date")).agg(
        F.count("*").alias("ledger_rows"),
        F.count_if(_is_blocking()).alias("blocking_rows"),
        _blocking_tables().alias("blocking_tables"),
    )
    date_range = F.sequence(
        calendar_date(F.min("loaddate")), calendar_date(F.max("loaddate"))
    )
    return (
        ledger_df.agg(date_range.alias("span"))
        .select(F.explode("span").alias("load_date"))
        .join(daily_df, "load_date", "left")
        .fillna(0, ["ledger_rows", "blocking_rows"])
        .withColumn("ready", F.col("blocking_rows") == 0)
    )


def build_ledger_rows(
    spark: SparkSession,
    row_counts: Iterable[tuple[Table, int | None]],
    load_time: datetime,
) -> DataFrame:
    """Build one ledger row per (table, row count) pair. A count of None marks a failed delivery."""
    records = [
        {
            "tablename": table.ledger_name,
            "loaddate": load_time,
            "status": DELIVERY_FAILED if count is None else DELIVERY_DONE,
            "recordcount": count or 0,
        }
        for table, count in row_counts
    ]
    return records_to_df(spark, records, LEDGER_SCHEMA)


def record_deliveries(
    source: Source, append: Callable[[DataFrame], object], load_time: datetime
) -> None:
    """Count the rows in the seven source tables and pass the resulting ledger rows to `append`.

    An unreadable table is recorded as failed, which blocks that day's load, and LayerFailed is then raised.
    """
    failures = {}

    def count_rows(table: Table) -> int | None:
        try:
            return source.read(table).count()
        except Exception as error:
            failures[table.name] = error
            return None

    row_counts = run_concurrently(
        source.spark, *(partial(count_rows, table) for table in TABLES)
    )
    append(build_ledger_rows(source.spark, zip(TABLES, row_counts), load_time))
    if failures:
        raise LayerFailed(failures) from next(iter(failures.values()))


def _is_blocking() -> Column:
    return F.col("status") != DELIVERY_DONE


def _blocking_tables() -> Column:
    table_names = F.sort_array(
        F.collect_set(F.when(_is_blocking(), F.col("tablename")))
    )
    return F.when(F.size(table_names) > 0, F.array_join(table_names, ", "))
