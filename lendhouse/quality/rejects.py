"""Reports on rejected rows: counts, failed rules and root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.conditions import first_matching_label
from lendhouse.functions.exact import money_sum
from lendhouse.model.spec import Check, Table
from lendhouse.model.tables import APPLICATIONS, LOANS, TABLES
from lendhouse.operators import union_all
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.validation import (
    MAX_NOTES,
    Reader,
    make_valid_reader,
    build_reject_notes,
    with_reject_reason,
    with_rule_failures,
)
from lendhouse.sources.scratch import materialize


def summarize_rejects(read: Reader) -> DataFrame:
    """Return each table's rejected row count, with the keys and notes of its first ten rejects."""
    read_valid = make_valid_reader(read)

    def build_table_notes(table: Table) -> DataFrame:
        notes = build_reject_notes(
            with_reject_reason(read(table), table, read_valid), table
        )
        return notes.withColumn("source_table", F.lit(table.source_name))

    rejects = materialize(union_all(map(build_table_notes, TABLES)))
    # Spark pushes the rank limit down to each task before the shuffle, so few rows reach the window.
    row_number = F.row_number().over(
        Window.partitionBy("source_table").orderBy("row_id")
    )
    sorted_notes = F.sort_array(F.collect_list(F.struct("row_id", "note")))
    notes_by_table = (
        rejects.withColumn("place", row_number)
        .filter(F.col("place") <= MAX_NOTES)
        .groupBy("source_table")
        .agg(
            F.array_join(sorted_notes["row_id"], ",").alias("first_keys"),
            F.array_join(sorted_notes["note"], "\n").alias("notes"),
        )
    )
    reject_counts = rejects.groupBy("source_table").agg(
        F.count("*").alias("rejected_rows")
    )
    return (
        rejects.sparkSession.tvf.explode(F.lit([table.source_name for table in TABLES]))
        .toDF("source_table")
        .join(reject_counts, "source_table", "left")
        .join(notes_by_table, "source_table", "left")
        .fillna(0, ["rejected_rows"])
    )


def build_rule_scorecard(df: DataFrame, table: Table, read_valid: Reader) -> DataFrame:
    """For each of a table's rules, count the rows that fail it, are rejected by it, and fail only that rule."""
    joined, failures = with_rule_failures(df, table, read_valid)
    rule_results = joined.select(
        *(failed.alias(name) for name, failed in failures.items()),
        first_matching_label(failures).alias("first_failure"),
        sum(failed.cast("int") for failed in failures.values()).alias("failures"),
    )
    metric_exprs = (
        f"struct('{table.source_name}' AS source_table, '{name}' AS rule, count(*) AS checked_rows, "
        f"count_if({name}) AS failing_rows, count_if(first_failure = '{name}') AS rejected_rows, "
        f"count_if({name} AND failures = 1) AS recoverable_rows)"
        for name in failures
    )
    return rule_results.agg(F.array(*map(F.expr, metric_exprs)).alias("rules")).select(
        F.inline("rules")
    )


def summarize_root_causes(read: Reader) -> DataFrame:
    """For each invalid client or lookup row, total the applications, requested amount and loans rejected due to it."""
    cascaded_rejects = with_root_cause(read, APPLICATIONS).filter(
        F.col("root.root_table") != APPLICATIONS.source_name
    )
    loan_counts = read(LOANS).groupBy("applicationid").agg(F.count("*").alias("loans"))
    return (
        cascaded_rejects.join(loan_counts, "applicationid", "left")
        .groupBy("root.root_table", "root.root_id")
        .agg(
            F.count("*").alias("lost_applications"),
            money_sum("requestedamount").alias("lost_amount"),
            F.sum(F.zeroifnull("loans")).alias("lost_loans"),
        )
    )


def with_root_cause(read: Reader, table: Table) -> DataFrame:
    """Read a table and add `root`, the table and key of the row that caused the rejection (null for valid rows).

    A rejected row is its own root cause, unless its first failure is a reference to an existing but rejected parent.
    """
    joined = source_df = read(table)
    self_reference = (
        f"struct('{table.source_name}' AS root_table, {table.key} AS root_id)"
    )
    cause_exprs = []
    for rule in table.rules:
        if isinstance(rule, Check):
            cause_exprs.append(f"if({rule.condition}, NULL, {self_reference})")
        else:
            parent_alias = f"_{rule.parent.name}"
            parents = with_root_cause(read, rule.parent).select(
                rule.column, F.struct("root").alias(parent_alias)
            )
            joined = lookup_join(joined, parents, rule.column, keys_like=source_df)
            cause_exprs.append(
                f"if({parent_alias} IS NULL, {self_reference}, {parent_alias}.root)"
            )
    return joined.selectExpr(
        *table.columns, f"coalesce({', '.join(cause_exprs)}) AS root"
    )
