"""Directory layout of the warehouse layers.

<path>/stage/<table>    valid and quarantined rows from the last load
<path>/dds/<table>      the detail store: five insert-only and two versioned tables
<path>/dm               the three monthly marts
<path>/tech/etl_logs    the audit log
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendhouse.errors import LoadError
from lendhouse.model.marts import MART_SCHEMAS
from lendhouse.model.spec import Table
from lendhouse.model.tables import APPLICATIONS, TABLES
from lendhouse.session import run_concurrently
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.store import Store
from lendhouse.warehouse.audit import AuditLog
from lendhouse.warehouse.detail import DetailTable, InsertOnlyTable, VersionedTable
from lendhouse.warehouse.stage import StageTable

# Marts are refreshed by application month, so applications are stored in date order.
_CLUSTER_BY = {APPLICATIONS: "applicationdate"}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder for the declared `tables`, which must list parents before their children.

    Two flags reproduce legacy warehouses for comparison during a migration: see
    `VersionedTable` for `keep_unchanged` and `StageTable` for `renumber`.
    """

    spark: SparkSession
    path: str
    keep_unchanged: bool = False
    renumber: bool = False
    tables: tuple[Table, ...] = TABLES

    def __post_init__(self) -> None:
        for index, table in enumerate(self.tables):
            if not set(table.parents) <= set(self.tables[:index]):
                raise ValueError(
                    f"The parents of {table.name} must be listed before it"
                )

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, **flags: bool) -> Warehouse:
        """Return the warehouse at `path`, or a new one in the shared folder if no path is given."""
        return cls(spark, resolve_output_folder(spark, path, "warehouse"), **flags)

    def stage(self, table: Table) -> StageTable:
        return StageTable(
            self.spark, self.folder("stage", table.name), table, self.renumber
        )

    def staged(self, table: Table) -> DataFrame:
        """Return the valid rows from the table's last load."""
        return self.stage(table).read()

    def detail(self, table: Table) -> DetailTable:
        path = self.folder("dds", table.name)
        if table.versioned:
            return VersionedTable(self.spark, path, table, self.keep_unchanged)
        return InsertOnlyTable(self.spark, path, table, _CLUSTER_BY.get(table))

    @property
    def marts(self) -> Store:
        return Store(self.spark, self.folder("dm"), MART_SCHEMAS)

    @property
    def audit(self) -> AuditLog:
        return AuditLog(self.spark, self.folder("tech", "etl_logs"))

    def folder(self, *segments: str) -> str:
        return posixpath.join(self.path, *segments)

    def create_tables(self) -> None:
        """Create any missing stage, detail, mart and audit tables with their declared schemas."""
        run_concurrently(self.spark, *(store.create for store in self.stores()))

    def stores(self) -> list[Store]:
        table_stores = [
            layer(table).store
            for table in self.tables
            for layer in (self.stage, self.detail)
        ]
        return [*table_stores, self.marts, self.audit.store]

    def last_night(self) -> datetime:
        """Return the load time of the last nightly run started, even if the source readiness check blocked it."""
        return self._latest(self.audit.last_night(), self.audit.last_stage_load())

    def last_load_time(self) -> datetime:
        """Return the load time of the last nightly run that attempted to load a stage table."""
        return self._latest(self.audit.last_stage_load())

    def _latest(self, *logged_times: datetime | None) -> datetime:
        load_times = [
            *logged_times,
            *(self.stage(table).load_time() for table in self.tables),
        ]
        if not any(load_times):
            raise LoadError(f"No night has been started in {self.path}")
        return max(filter(None, load_times))
