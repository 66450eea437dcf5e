"""Validation and data quality checks over a data folder.

Validations write each table's valid and rejected rows to `output_dir`, which defaults to the session's
shared folder. Checks are read-only.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.model.spec import REJECT_REASON, Table
from lendhouse.model.tables import (
    APPLICATIONS,
    ARCHIVED_TABLES,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
    TABLES,
)
from lendhouse.operators import union_all
from lendhouse.operators.batches import get_latest_records
from lendhouse.operators.constraints import find_missing_parents, count_nulls
from lendhouse.operators.profile import profile_columns
from lendhouse.operators.validation import make_valid_reader, validate
from lendhouse.quality import consistency, rejects
from lendhouse.session import run_concurrently
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.source import FolderSource
from lendhouse.sources.text_export import filter_table_lines, find_out_of_bounds_values
from lendhouse.warehouse.stage import ValidatedTable


def validate_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first failed rule, if any, for each loan type, job category, credit score and product."""
    tables = (LOAN_TYPES, JOB_CATEGORIES, CREDIT_SCORES, LOAN_PRODUCTS)
    output_dir = resolve_output_folder(spark, output_dir, "validation")
    results = run_concurrently(
        spark,
        *(
            partial(_validate_and_quarantine, spark, data_dir, table, output_dir)
            for table in tables
        ),
    )
    return _union_with_source_table(
        (t.source_name, df.withColumnRenamed(t.key, "row_id"))
        for t, df in zip(tables, results)
    )


def validate_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first failed rule, if any, for each client. Checks name, email, job category and credit score."""
    return _validate_and_quarantine(spark, data_dir, CLIENTS, output_dir)


def validate_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first failed rule, if any, for each application. Rejections cascade from clients and products."""
    return _validate_and_quarantine(spark, data_dir, APPLICATIONS, output_dir)


def validate_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first failed rule, if any, for each loan. Rejections cascade from all six other tables."""
    return _validate_and_quarantine(spark, data_dir, LOANS, output_dir)


def reject_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's rejected row count and the audit log notes for its first ten rejects."""
    return rejects.summarize_rejects(FolderSource(spark, data_dir).read)


def validation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, count the failing rows and the rows that would load if only that failure were fixed."""
    read = FolderSource(spark, data_dir).read
    read_valid = make_valid_reader(read)
    return union_all(
        rejects.build_rule_scorecard(read(table), table, read_valid) for table in TABLES
    )


def reject_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid client and lookup rows that cause application rejects, with the business impact of each."""
    return rejects.summarize_root_causes(FolderSource(spark, data_dir).read)


def loan_application_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications with multiple loans, or with loans that are missing, unapproved, too large or too early."""
    read = FolderSource(spark, data_dir).read
    return consistency.find_loan_mismatches(read(APPLICATIONS), read(LOANS))


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications resubmitted under a different key. Removing these rows fully deduplicates the table."""
    return consistency.find_duplicate_submissions(
        FolderSource(spark, data_dir).read(APPLICATIONS)
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string lengths for each column of clients, applications and loans."""
    read = FolderSource(spark, data_dir).read
    return _union_with_source_table(
        (table.source_name, profile_columns(read(table)))
        for table in (CLIENTS, APPLICATIONS, LOANS)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys duplicated within a load date in each stage archive."""
    read_archive = FolderSource(spark, data_dir).archive
    return _union_with_source_table(
        (t.archive_name, consistency.find_duplicate_daily_keys(read_archive(t), t.key))
        for t in ARCHIVED_TABLES
    )


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails shared by multiple clients, checking both the source and the latest staged records."""
    source = FolderSource(spark, data_dir)
    clients_by_source = {
        CLIENTS.source_name: source.read(CLIENTS),
        CLIENTS.archive_name: get_latest_records(source.archive(CLIENTS), CLIENTS.key),
    }
    return _union_with_source_table(
        (name, consistency.find_duplicate_emails(clients))
        for name, clients in clients_by_source.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and a pass/fail flag for each column required by the stage layer."""
    read = FolderSource(spark, data_dir).read
    null_counts = _union_with_source_table(
        (table.source_name, count_nulls(read(table), table)) for table in TABLES
    )
    return null_counts.withColumn("passed", F.col("null_rows") == 0)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with no matching parent row for all six foreign keys."""
    read = FolderSource(spark, data_dir).read
    return _union_with_source_table(
        (
            table.source_name,
            find_missing_parents(
                read(table), table, foreign_key, read(foreign_key.parent)
            ),
        )
        for table in TABLES
        for foreign_key in table.foreign_keys
    )


def check_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credit scores outside the declared range, with counts of affected clients and applications."""
    read = FolderSource(spark, data_dir).read
    return consistency.find_out_of_range_scores(
        read(CREDIT_SCORES), read(CLIENTS), read(APPLICATIONS)
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the text export that exceed the length or range of their declared column type."""
    export_lines = FolderSource(spark, data_dir).export_lines()
    return union_all(
        find_out_of_bounds_values(filter_table_lines(export_lines, table), table)
        for table in (CLIENTS, APPLICATIONS)
    )


def _validate_and_quarantine(
    spark: SparkSession, data_dir: str, table: Table, output_dir: str | None
) -> DataFrame:
    path = posixpath.join(
        resolve_output_folder(spark, output_dir, "validation"), table.name
    )
    validated_table = ValidatedTable(spark, path, table.schema)
    validated_table.replace(validate(FolderSource(spark, data_dir).read, table))
    return validated_table.outcomes().select(table.key, REJECT_REASON)


def _union_with_source_table(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("source_table"), "*") for name, df in results
    )
