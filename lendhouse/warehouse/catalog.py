"""Expose warehouse tables as Spark catalog views, one database per layer, for SQL users and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendhouse.model.marts import MART_SCHEMAS
from lendhouse.sources.store import ROWS, Store
from lendhouse.warehouse.layout import Warehouse
from lendhouse.warehouse.stage import QUARANTINE

DATABASES = ("stage", "quarantine", "dds", "dm", "tech")


def register_views(warehouse: Warehouse) -> None:
    """Register views such as `dds.clients`, `dm.dm_loans_monthly` and `tech.etl_logs` over the published data.

    The views stay pinned to this snapshot, even while a load runs, until they are registered again.
    """
    for database in DATABASES:
        warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in warehouse.tables:
        stage = warehouse.stage(table)
        detail = warehouse.detail(table)
        _register_view(f"stage.{table.name}", stage.read(), stage.store, [ROWS])
        _register_view(
            f"quarantine.{table.name}", stage.quarantine(), stage.store, [QUARANTINE]
        )
        _register_view(
            f"dds.{table.name}", detail.read(), detail.store, list(detail.store.schemas)
        )
    for name in MART_SCHEMAS:
        _register_view(
            f"dm.{name}", warehouse.marts.read(name), warehouse.marts, [name]
        )
    _register_view(
        "tech.etl_logs", warehouse.audit.read(), warehouse.audit.store, [ROWS]
    )


def _register_view(
    view_name: str, template_df: DataFrame, store: Store, parts: Sequence[str]
) -> None:
    if location := store.location(*parts):
        query = f"SELECT {', '.join(template_df.columns)} FROM parquet.`{location}`"
    else:
        null_columns = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in template_df.dtypes
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    store.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
