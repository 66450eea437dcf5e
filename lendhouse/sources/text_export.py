"""Land tab-separated text exports as files and parse their lines against a table spec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendhouse.functions.conditions import any_of, first_matching_label
from lendhouse.functions.parsing import matches_type_format, parse
from lendhouse.model.spec import REJECT_REASON, Table
from lendhouse.operators.constraints import is_too_long

NULL_MARKER = r"\N"
HAS_ALL_FIELDS = "has_all_fields"

# Landed lines percent-encode embedded newlines and the escape character itself.
_ESCAPES = {"%": "%25", "\n": "%0A"}


def land_lines(lines_df: DataFrame, path: str) -> None:
    """Write lines to a new folder of text files: `lineid`, followed by a tab and `linetext` unless it is null."""
    text = F.col("linetext")
    for char, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    lines_df.select(F.concat_ws("\t", "lineid", text)).write.text(path, lineSep="\n")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines written by `land_lines`, restoring their exact original text."""
    parts = F.split("value", "\t", 2)
    text = F.get(parts, 1)
    for char, escaped in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return spark.read.text(path, lineSep="\n").select(
        parts[0].cast("long").alias("lineid"), text.alias("linetext")
    )


def filter_table_lines(export_df: DataFrame, table: Table) -> DataFrame:
    """Return the export lines that belong to `table`."""
    return export_df.filter(F.col("tablename") == table.name).select(
        "lineid", "linetext"
    )


def split_fields(lines_df: DataFrame, table: Table) -> DataFrame:
    """Add the table's columns as raw strings, and a flag for whether the line has the expected field count."""
    return lines_df.withColumn("_fields", F.split("linetext", "\t")).selectExpr(
        *lines_df.columns,
        f"size(_fields) <=> {len(table.fields)} AS {HAS_ALL_FIELDS}",
        *(
            f"get(_fields, {position}) AS {name}"
            for position, name in enumerate(table.columns)
        ),
    )


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse lines into typed columns. Malformed lines keep their raw text and the first matching reject reason.

    The reasons are 'field_count', 'missing_value', 'bad_value' and 'too_long'. Business rules are checked
    separately, during validation.
    """
    raw_values = {
        name: F.nullif(F.col(name), F.lit(NULL_MARKER)) for name in table.columns
    }
    typed_values = F.struct(
        *(
            parse(F.col(field.name), field.type).alias(field.name)
            for field in table.fields
        )
    )
    reject_reason = first_matching_label(
        {
            "field_count": ~F.col(HAS_ALL_FIELDS),
            "missing_value": any_of(
                F.isnull(field.name) for field in table.fields if field.required
            ),
            "bad_value": any_of(
                F.expr(f"{name} IS NOT NULL AND _values.{name} IS NULL")
                for name in table.columns
            ),
            "too_long": any_of(
                is_too_long(F.col(field.name), field)
                for field in table.fields
                if field.max_length
            ),
        }
    )
    parsed_df = (
        split_fields(lines_df, table)
        .withColumns(raw_values)
        .withColumn("_values", typed_values)
    )
    return parsed_df.withColumn(REJECT_REASON, reject_reason).selectExpr(
        "lineid",
        REJECT_REASON,
        *(
            f"if({REJECT_REASON} IS NULL, _values.{name}, NULL) AS {name}"
            for name in table.columns
        ),
        f"if({REJECT_REASON} IS NULL, NULL, linetext) AS linetext",
    )


def find_out_of_bounds_values(lines_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per 'too_long' string or decimal 'overflow' in lines with the expected field count."""

    def build_violation(name: str, problem: str, condition: Column) -> Column:
        struct_sql = f"struct('{name}' AS column_name, '{problem}' AS problem, char_length({name}) AS value_length)"
        return F.when(condition, F.expr(struct_sql))

    violations = []
    for field in table.fields:
        text = F.col(field.name)
        if field.max_length:
            violations.append(
                build_violation(field.name, "too_long", is_too_long(text, field))
            )
        elif isinstance(field.type, DecimalType):
            overflows = (
                matches_type_format(text, field.type) & parse(text, field.type).isNull()
            )
            violations.append(build_violation(field.name, "overflow", overflows))
    complete_lines_df = split_fields(lines_df, table).filter(HAS_ALL_FIELDS)
    return complete_lines_df.select(
        "lineid", F.inline(F.array_compact(F.array(*violations)))
    )
