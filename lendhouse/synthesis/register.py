"""A persistent, append-only client register that deduplicates new clients by email."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.model.tables import CLIENTS
from lendhouse.operators.growing import TopUpResult, top_up_unique
from lendhouse.sources.store import ROWS, Store
from lendhouse.sources.text_export import (
    HAS_ALL_FIELDS,
    filter_table_lines,
    split_fields,
)


def extract_client_candidates(export_lines: DataFrame) -> DataFrame:
    """Return the line ID, raw name and raw email of each complete client line whose email contains '@'."""
    fields = split_fields(filter_table_lines(export_lines, CLIENTS), CLIENTS)
    return fields.filter(F.col(HAS_ALL_FIELDS) & F.col("email").contains("@")).select(
        "lineid", "fullname", "email"
    )


class ClientRegister:
    """Stores clients by key, along with the ID of their source export line, if any."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(
            spark,
            path,
            {ROWS: "clientid bigint, lineid bigint, fullname string, email string"},
        )

    def read(self) -> DataFrame:
        return self.store.read()

    def start_with(self, clients: DataFrame) -> None:
        """Initialize the register with the existing clients. Do nothing if it is already initialized."""
        if not self.store.facts().get("started"):
            with self.store.revise() as revision:
                revision.append(clients.select("clientid", "fullname", "email"))
                revision.facts["started"] = True

    def top_up(self, candidates: DataFrame, target: int | None = None) -> TopUpResult:
        """Append the first candidate for each new email, up to `target` rows, and return what was added."""
        with self.store.revise() as revision:
            result = top_up_unique(
                revision.read(), candidates, "clientid", "email", "lineid", target
            )
            return replace(result, rows=revision.append(result.rows))
