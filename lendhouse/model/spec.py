"""How a table is declared. Validation, parsing, constraints and merges all work from these declarations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_DTTM = "load_dttm"
VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"
REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class Field:
    """A column. `max_length` counts code points."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    unique: bool = False


@dataclass(frozen=True)
class Check:
    """A rule on a row's own values: it passes when the SQL `condition` is true, so null fails it.

    `columns` are the values quoted in the note about a rejected row. A rule that holds `in_every_layer`
    is also a constraint of the detail store.
    """

    name: str
    condition: str
    columns: tuple[str, ...]
    in_every_layer: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A rule that the column named like `parent`'s key holds the key of a valid parent row."""

    name: str
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """An entity whose first field is its key.

    `rules` apply in order, and a row is rejected under the first that it fails. A `versioned` table
    keeps every state of a row in the detail store; the others keep the first. `source_name` and
    `ledger_name` are what the source and its ledger call the table, where that is not `name`.
    """

    name: str
    fields: tuple[Field, ...]
    rules: tuple[Check | ForeignKey, ...] = ()
    versioned: bool = False
    source_name: str = ""
    ledger_name: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "source_name", self.source_name or self.name)
        object.__setattr__(self, "ledger_name", self.ledger_name or self.name)
        object.__setattr__(
            self, "rules", self.rules or (_non_empty_row_check(self.fields[1:]),)
        )

    def __repr__(self) -> str:
        return f"Table({self.name})"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def unique_columns(self) -> list[str]:
        return [self.key, *(field.name for field in self.fields[1:] if field.unique)]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKey)]

    @property
    def parents(self) -> list[Table]:
        return [rule.parent for rule in self.foreign_keys]

    @property
    def archive_name(self) -> str:
        """The name of the table that keeps this one's earlier stage batches."""
        return f"stage_{self.name}"

    @property
    def schema(self) -> StructType:
        """All columns are nullable here, so that a missing value can be read and then reported."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def stage_schema(self) -> StructType:
        return self.schema.add(LOAD_DTTM, TimestampNTZType())

    @property
    def history_schema(self) -> StructType:
        return self.schema.add(VALID_FROM, TimestampNTZType()).add(
            VALID_TO, TimestampNTZType()
        )


def _non_empty_row_check(attributes: tuple[Field, ...]) -> Check:
    """The rule of a table that declares none: some attribute is neither null, empty nor zero."""

    def filled(field: Field) -> str:
        if isinstance(field.type, StringType):
            return f"{field.name} <> ''"
        if isinstance(field.type, NumericType):
            return f"{field.name} <> 0"
        return f"{field.name} IS NOT NULL"

    condition = " OR ".join(map(filled, attributes)) or "TRUE"
    return Check("non_empty_row", condition, tuple(field.name for field in attributes))
