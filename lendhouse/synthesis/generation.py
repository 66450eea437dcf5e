"""Generate a day's synthetic rows for all seven source tables and record them in the source ledger."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lendhouse.errors import LayerFailed
from lendhouse.model.spec import Table
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LEDGER_NAME,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
    TABLES,
)
from lendhouse.operators.validation import make_valid_reader
from lendhouse.plans.ledger import build_ledger_rows
from lendhouse.plans.ordering import AwaitParents, run_in_dependency_order
from lendhouse.sources.source import Source, conform_to_schema, create_empty_df
from lendhouse.synthesis.rows import RowGenerator


@dataclass(frozen=True)
class Sizes:
    """Number of rows to add to each table. Loans are derived from the approved applications."""

    loan_types: int = 10
    credit_scores: int = 20
    job_categories: int = 8
    clients: int = 500
    loan_products: int = 15
    applications: int = 1_000


def generate_source_data(
    source: Source, sizes: Sizes, seed: int, now: datetime
) -> dict[Table, int]:
    """Append rows to each table in dependency order and return the number of rows added per table.

    Missing tables are created. New rows reference only valid parent rows, so none are rejected.
    Every attempted table gets a ledger row. If a table fails, the failure is recorded, which blocks
    that day's warehouse load; its dependent tables are skipped and LayerFailed is raised.
    """
    generator = RowGenerator(source.spark, seed, now)

    def read_or_empty(table: Table) -> DataFrame:
        return (
            source.read(table)
            if source.has(table.source_name)
            else create_empty_df(source.spark, table.schema)
        )

    read_valid = make_valid_reader(read_or_empty)
    row_builders = {
        LOAN_TYPES: lambda existing: generator.loan_types(existing, sizes.loan_types),
        CREDIT_SCORES: lambda existing: generator.credit_scores(
            existing, sizes.credit_scores
        ),
        JOB_CATEGORIES: lambda existing: generator.job_categories(
            existing, sizes.job_categories
        ),
        CLIENTS: lambda existing, *parents: generator.clients(
            existing, sizes.clients, *parents
        ),
        LOAN_PRODUCTS: lambda existing, loan_types: generator.loan_products(
            existing, sizes.loan_products, loan_types
        ),
        APPLICATIONS: lambda existing, *parents: generator.applications(
            existing, sizes.applications, *parents
        ),
        LOANS: generator.loans,
    }
    added_counts: dict[Table, int | None] = {}

    def append_rows(table: Table, await_parents: AwaitParents) -> None:
        await_parents()
        added_counts[table] = None
        df = row_builders[table](read_or_empty(table), *map(read_valid, table.parents))
        observation = Observation()
        source.append(
            table.source_name,
            conform_to_schema(df, table.schema).observe(
                observation, F.count("*").alias("rows")
            ),
        )
        added_counts[table] = observation.get["rows"]

    failures = run_in_dependency_order(source.spark, TABLES, append_rows)
    source.append(
        LEDGER_NAME, build_ledger_rows(source.spark, added_counts.items(), now)
    )
    if failures:
        raise LayerFailed(failures) from next(iter(failures.values()))
    return added_counts
