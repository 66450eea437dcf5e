"""Client activity before and after each application. Handles skew, such as one client with a third of all rows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.conditions import has_status
from lendhouse.functions.dates import (
    calendar_date,
    days_between,
    epoch_micros,
    to_micros,
)
from lendhouse.functions.exact import money_or_zero
from lendhouse.model.statuses import APPROVED, REJECTED
from lendhouse.operators.ordered import with_next_non_null, with_trailing_sums


def compute_application_velocity(applications: DataFrame) -> DataFrame:
    """For each application, aggregate the client's strictly earlier applications over 24-hour and 30-day windows."""
    micros_24h = to_micros(timedelta(hours=24))
    micros_30d = to_micros(timedelta(days=30))
    events = applications.select(
        "applicationid",
        "clientid",
        epoch_micros("applicationdate").alias("applied_at"),
        "requestedamount",
        F.lit(1).alias("applied"),
        has_status(REJECTED).cast("int").alias("rejected"),
    )
    sum_specs = {
        "prior_24h": ("applied", micros_24h),
        "prior_30d": ("applied", micros_30d),
        "requested_30d": ("requestedamount", micros_30d),
        "rejected_30d": ("rejected", micros_30d),
    }
    return (
        with_trailing_sums(
            events, ["clientid"], "applied_at", "applicationid", sum_specs
        )
        .select("applicationid", "clientid", *sum_specs)
        .withColumn("requested_30d", money_or_zero("requested_30d"))
    )


def find_reapplications_after_rejection(applications: DataFrame) -> DataFrame:
    """For each rejection, find the client's next application and next approval, with no time limit."""
    lookahead_columns = {
        "next_applicationid": F.col("applicationid"),
        "next_status": F.col("status"),
        "approved_applicationid": F.when(has_status(APPROVED), F.col("applicationid")),
        "approved_on": F.when(has_status(APPROVED), calendar_date("applicationdate")),
    }
    return (
        with_next_non_null(
            applications,
            ["clientid"],
            ["applicationdate", "applicationid"],
            lookahead_columns,
        )
        .filter(has_status(REJECTED))
        .select(
            "applicationid",
            "clientid",
            "next_applicationid",
            "next_status",
            "approved_applicationid",
            days_between("applicationdate", "approved_on").alias("days_to_approval"),
        )
    )
