"""Strict parsing of exported text. Spark's casts alone accept padding, exponents and partial dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted text format for each data type.
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(?:\.[0-9]+)?",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check whether the entire string matches the number, date or timestamp format for `data_type`."""
    return text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")


def parse(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null for malformed values, invalid dates and overflow.

    Decimals that exceed the target scale are rounded half away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    return F.when(
        matches_type_format(text, data_type), text.try_cast(data_type.simpleString())
    )
