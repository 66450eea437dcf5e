"""Staging tables: the valid rows of the latest load, plus a quarantine for the rejected rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendhouse.errors import AllRowsRejected, ConstraintViolation
from lendhouse.model.spec import REJECT_REASON, Table
from lendhouse.operators.batches import with_load_time
from lendhouse.operators.constraints import (
    find_duplicate_keys,
    build_violation_conditions,
)
from lendhouse.operators.ordered import number_rows
from lendhouse.operators.validation import (
    MAX_NOTES,
    Reader,
    is_valid,
    build_reject_notes,
    with_reject_reason,
)
from lendhouse.session import run_concurrently
from lendhouse.sources.source import conform_to_schema
from lendhouse.sources.store import ROWS, Revision, Store

QUARANTINE = "quarantine"


class ValidatedTable:
    """A table of valid rows and a quarantine of rejected rows, written in one pass and committed together.

    The quarantine uses `rejected_schema` (default: `schema`) plus a reject reason column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rejected_schema: StructType | None = None,
    ) -> None:
        quarantine_schema = StructType(
            [*(rejected_schema or schema), StructField(REJECT_REASON, StringType())]
        )
        self.store = Store(spark, path, {ROWS: schema, QUARANTINE: quarantine_schema})

    def read(self) -> DataFrame:
        return self.store.read()

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def outcomes(self) -> DataFrame:
        """Return the union of valid and quarantined rows. Valid rows have a null reject reason."""
        return self.read().unionByName(self.quarantine(), allowMissingColumns=True)

    def replace(self, validated_df: DataFrame) -> None:
        """Overwrite the table and its quarantine, routing rows by their reject reason column."""
        with self.store.revise() as revision:
            revision.clear(ROWS, QUARANTINE)
            self.add(revision, validated_df)

    def add(self, revision: Revision, validated_df: DataFrame) -> None:
        """Append rows to an open revision, routing them by their reject reason column."""
        revision.split(validated_df, ~is_valid(), into=QUARANTINE, otherwise=ROWS)


@dataclass(frozen=True)
class StageCount:
    """Extracted and loaded row counts for a refresh. `notes` describes the first rejected rows, one per line."""

    extracted: int
    loaded: int
    notes: str | None


class StageTable(ValidatedTable):
    """The staging table for one entity.

    With `renumber`, valid rows are assigned keys 1..n in source key order, emulating an identity column.
    Foreign keys in child tables are not remapped, so this is only correct if the source keys have no gaps.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, renumber: bool = False
    ) -> None:
        super().__init__(spark, path, table.stage_schema)
        self.table = table
        self.renumber = renumber

    def load_time(self) -> datetime | None:
        """Return the load time of the last successful refresh."""
        iso_timestamp = self.store.facts().get("load_time")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def row_count(self) -> int:
        return self.store.facts().get("rows", 0)

    def last_count(self) -> StageCount:
        """Return the row counts and reject notes of the last successful refresh."""
        metadata = self.store.facts()
        return StageCount(
            metadata.get("extracted", 0), metadata.get("rows", 0), metadata.get("notes")
        )

    def refresh(
        self,
        df: DataFrame,
        valid_parents: Reader,
        load_time: datetime,
        enforce: bool = True,
    ) -> StageCount:
        """Overwrite the table with the valid rows of `df`. On failure, the table is left unchanged.

        Counts are observed during the write, and the remaining checks scan single columns of the written
        files before the commit. Raises `AllRowsRejected` if a non-empty input has no valid rows. With
        `enforce`, also raises `ConstraintViolation` if valid rows violate a declared constraint.
        """
        table = self.table
        violations = build_violation_conditions(table) if enforce else {}
        observation = Observation()
        validated_df = with_load_time(
            with_reject_reason(
                conform_to_schema(df, table.schema), table, valid_parents
            ),
            load_time,
        ).observe(
            observation,
            F.count("*").alias("extracted"),
            F.count(REJECT_REASON).alias("rejected"),
            *(
                F.expr(f"count_if({REJECT_REASON} IS NULL AND {condition}) `{label}`")
                for label, condition in violations.items()
            ),
        )
        with self.store.revise() as revision:
            revision.clear(ROWS, QUARANTINE)
            self.add(revision, validated_df)
            counts = observation.get
            extracted = counts["extracted"]
            loaded = counts["extracted"] - counts["rejected"]
            notes, *duplicate_errors = run_concurrently(
                self.store.spark,
                lambda: self._notes(revision) if counts["rejected"] else None,
                *(
                    partial(self._repeat, revision, column)
                    for column in table.unique_columns
                    if enforce
                ),
            )
            if extracted and not loaded:
                raise AllRowsRejected(
                    f"All {extracted} rows of {table.name} were rejected:\n{notes}",
                    extracted,
                    notes,
                )
            errors = [
                f"{label} in {counts[label]} rows"
                for label in violations
                if counts[label]
            ]
            errors += filter(None, duplicate_errors)
            if errors:
                raise ConstraintViolation(
                    f"In {table.name}, {'; '.join(errors)}", extracted, notes
                )
            if self.renumber:
                revision.replace(number_rows(revision.read(), [table.key], table.key))
            revision.facts.update(
                load_time=load_time.isoformat(),
                rows=loaded,
                extracted=extracted,
                notes=notes,
            )
        return StageCount(extracted, loaded, notes)

    def _notes(self, revision: Revision) -> str:
        first_rejects_df = (
            revision.read(QUARANTINE).orderBy(self.table.key).limit(MAX_NOTES)
        )
        return "\n".join(
            reject.note
            for reject in build_reject_notes(first_rejects_df, self.table).collect()
        )

    def _repeat(self, revision: Revision, column: str) -> str | None:
        duplicate = find_duplicate_keys(revision.read(), [column]).first()
        return (
            duplicate
            and f"{column} {duplicate[column]!r} is held by {duplicate.row_count} rows"
        )
