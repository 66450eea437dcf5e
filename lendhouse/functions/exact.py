"""Exact money arithmetic: quotients are rounded once, half away from zero, to two decimal places.

Spark's `avg` and `/` already round decimal results, and double rounding can be off by a cent.
These helpers use integer division to truncate to three decimal places, then round only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendhouse.functions import as_column
from lendhouse.model.tables import MONEY_TOTAL


def ratio(numerator: Column | str, denominator: Column | str, precision: int) -> Column:
    """Return numerator / denominator as decimal(precision, 2), or null if the denominator is zero."""
    return _decimal_divide(numerator, denominator, precision, factor=1)


def percentage(part: Column | str, total: Column | str, precision: int = 5) -> Column:
    """Return 100 * part / total as decimal(precision, 2), or null if the total is zero."""
    return _decimal_divide(part, total, precision, factor=100)


def mean(values: Column | str, precision: int) -> Column:
    """Return an aggregate that averages the non-null values as decimal(precision, 2)."""
    return ratio(F.sum(values), F.count(values), precision)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the money type used in reports, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(MONEY_TOTAL.simpleString())


def money_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate that sums amounts, optionally filtered by `where`. An empty sum is 0."""
    return money_or_zero(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def _decimal_divide(
    numerator: Column | str, denominator: Column | str, precision: int, factor: int
) -> Column:
    denominator = as_column(denominator)
    scaled = as_column(numerator).cast("decimal(38,4)") * (1000 * factor)
    thousandths = F.call_function("div", scaled, F.when(denominator != 0, denominator))
    return (thousandths * F.expr("0.001")).cast(f"decimal({precision},2)")
