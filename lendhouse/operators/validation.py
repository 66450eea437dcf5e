"""Row validation against a table's ordered rules. Foreign keys must match valid parents, so rejections cascade."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.conditions import first_matching_label
from lendhouse.model.spec import REJECT_REASON, Check, ForeignKey, Table
from lendhouse.operators.joins import with_membership_flag

MAX_NOTES = 10

# Returns the rows of a table.
Reader = Callable[[Table], DataFrame]


def is_valid() -> Column:
    """Return a predicate for rows that passed all rules in `with_reject_reason`."""
    return F.col(REJECT_REASON).isNull()


def with_rule_failures(
    df: DataFrame, table: Table, read_valid_parent: Reader
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` joined to its parents' keys, and a failure predicate for each rule by name."""
    joined_df, failures = df, {}
    for rule in table.rules:
        if isinstance(rule, ForeignKey):
            flag_column = f"_has_{rule.column}"
            joined_df = with_membership_flag(
                joined_df,
                read_valid_parent(rule.parent),
                rule.column,
                flag_column,
                keys_from=df,
            )
            failures[rule.name] = ~F.col(flag_column)
        else:
            failures[rule.name] = F.expr(f"({rule.condition}) IS NOT TRUE")
    return joined_df, failures


def with_reject_reason(
    df: DataFrame, table: Table, read_valid_parent: Reader
) -> DataFrame:
    """Add REJECT_REASON with the name of each row's first failed rule, or null if the row is valid."""
    joined_df, failures = with_rule_failures(df, table, read_valid_parent)
    return joined_df.select(
        *df.columns, first_matching_label(failures).alias(REJECT_REASON)
    )


def make_valid_reader(read: Reader) -> Reader:
    """Return a reader that keeps only rows passing all rules, including those of ancestor tables.

    No reject reason is needed, so checks are applied as filters that can be pushed down to the scan.
    """

    @cache
    def read_valid(table: Table) -> DataFrame:
        valid_df = df = read(table)
        for rule in table.rules:
            if isinstance(rule, Check):
                valid_df = valid_df.filter(rule.condition)
            else:
                flagged_df = with_membership_flag(
                    valid_df,
                    read_valid(rule.parent),
                    rule.column,
                    "_has_parent",
                    keys_from=df,
                )
                valid_df = flagged_df.filter("_has_parent").drop("_has_parent")
        return valid_df

    return read_valid


def validate(read: Reader, table: Table) -> DataFrame:
    """Return a table's rows with reject reasons, checking foreign keys against valid rows of the same source."""
    return with_reject_reason(read(table), table, make_valid_reader(read))


def build_reject_notes(validated_df: DataFrame, table: Table) -> DataFrame:
    """Return each rejected row's `row_id` and a one-line `note` with the failed rule and offending values."""
    json_by_rule = {
        rule.name: F.to_json(F.struct(*rule.columns), {"ignoreNullFields": "false"})
        for rule in table.rules
    }
    invalid_values = F.coalesce(
        *(
            F.when(F.col(REJECT_REASON) == name, text)
            for name, text in json_by_rule.items()
        )
    )
    note = F.concat_ws(
        " ", F.lit(table.key), table.key, F.lit("fails"), REJECT_REASON, invalid_values
    )
    return validated_df.filter(~is_valid()).select(
        F.col(table.key).alias("row_id"), note.alias("note")
    )
