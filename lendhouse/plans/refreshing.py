"""Build marts from the detail store, either in full or incrementally for months with new applications."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.conditions import any_of
from lendhouse.functions.dates import instant
from lendhouse.marts.clients import (
    aggregate_applicants,
    build_clients_mart,
    build_client_profiles,
)
from lendhouse.marts.monthly import (
    build_applications_mart,
    build_loans_mart,
    with_month,
)
from lendhouse.model.marts import (
    APPLICATIONS_MART,
    CLIENTS_MART,
    LOANS_MART,
    MART_SCHEMAS,
)
from lendhouse.model.tables import TABLES
from lendhouse.operators.validation import Reader
from lendhouse.session import run_concurrently
from lendhouse.sources.jdbc import JdbcSource
from lendhouse.sources.scratch import materialize, scratch_scope
from lendhouse.sources.store import ROWS, Store
from lendhouse.warehouse.detail import InsertOnlyTable
from lendhouse.warehouse.layout import Warehouse


def rebuild_marts(
    warehouse: Warehouse,
    as_of: datetime,
    read_current: Reader | None = None,
    clients_like: DataFrame | None = None,
) -> None:
    """Rebuild all three marts from one snapshot of the detail store, with ages and versions as of `as_of`.

    Pass `read_current` to read each table's snapshot from a detail store other than the warehouse's own.
    See `build_client_profiles` for `clients_like`. Monthly applicant counts are computed once and shared
    by the applications and clients marts.
    """
    loan_types, scores, job_categories, clients, products, applications, loans = (
        read_current(table) if read_current else warehouse.detail(table).current(as_of)
        for table in TABLES
    )
    client_profiles = build_client_profiles(
        clients, job_categories, scores, as_of, clients_like
    )
    with scratch_scope():
        applicant_aggregates = materialize(
            aggregate_applicants(
                client_profiles, applications, warehouse.keep_unchanged
            )
        )
        applicants = applicant_aggregates.selectExpr("month", "applicants AS clients")
        marts = {
            APPLICATIONS_MART: build_applications_mart(
                applications, products, applicants=applicants
            ),
            LOANS_MART: build_loans_mart(loans, applications, products, loan_types),
            CLIENTS_MART: build_clients_mart(
                client_profiles,
                applications,
                warehouse.keep_unchanged,
                applicant_aggregates,
            ),
        }
        replace_marts(warehouse, marts)


def replace_marts(warehouse: Warehouse, marts: Mapping[str, DataFrame]) -> None:
    """Write the given marts concurrently, each sorted by month, and commit them in one revision."""
    with warehouse.marts.revise() as revision:
        writes = (
            partial(revision.replace, _sort_by_month(df), name)
            for name, df in marts.items()
        )
        run_concurrently(warehouse.spark, *writes)


def export_marts(warehouse: Warehouse, database: JdbcSource) -> None:
    """Export the marts to a database for dashboard tools, overwriting tables of the same name."""
    for name in MART_SCHEMAS:
        database.replace(name, warehouse.marts.read(name))


def refresh_affected_months(
    mart: Store,
    applications: InsertOnlyTable,
    build_mart: Callable[[DataFrame], DataFrame],
    name: str = ROWS,
) -> dict[datetime, int]:
    """Recompute the months with new applications since the last refresh and return the new row count per month.

    `build_mart` builds mart rows from applications with their load timestamps. Each month's row must depend
    only on that month's applications. The mart tracks which parts of the detail table it has processed, so
    a repeated refresh is a no-op and a rewritten part triggers a full rebuild. Months are filtered as date
    ranges to enable data skipping on the date-sorted detail table.
    """
    parts = applications.store.parts(ROWS)
    processed_parts = set(mart.facts().get(name, []))
    if processed_parts == set(parts):
        return {}
    is_incremental = processed_parts <= set(parts)
    new_applications = applications.store.scan(
        ROWS,
        [part for part in parts if not (is_incremental and part in processed_parts)],
    )
    new_counts = dict(with_month(new_applications).groupBy("month").count().collect())

    applied_at = F.col("applicationdate")
    is_affected = any_of(
        (applied_at >= instant(start)) & (applied_at < instant(end))
        for start, end in _merge_month_ranges(sorted(new_counts))
    )
    with mart.revise() as revision:
        unchanged = revision.read(name).filter(
            F.lit(is_incremental) & ~F.col("month").isin([*map(instant, new_counts)])
        )
        rebuilt = build_mart(applications.store.scan(ROWS, parts).filter(is_affected))
        revision.replace(_sort_by_month(unchanged.unionByName(rebuilt)), name)
        revision.facts[name] = parts
    return new_counts


def _sort_by_month(mart: DataFrame) -> DataFrame:
    """Sort by month in one partition. A mart has one row per month, and a single file preserves read order."""
    return mart.repartition(1).sortWithinPartitions(F.asc_nulls_last("month"))


def _merge_month_ranges(months: list[datetime]) -> list[tuple[datetime, datetime]]:
    """Convert months in ascending order to half-open date ranges, merging adjacent months."""
    ranges = []
    for month in months:
        end = (month + timedelta(days=31)).replace(day=1)
        start = ranges.pop()[0] if ranges and ranges[-1][1] == month else month
        ranges.append((start, end))
    return ranges
