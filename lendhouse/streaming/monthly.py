"""Incrementally aggregate monthly metrics from applications that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.conditions import status_counts
from lendhouse.functions.exact import money_sum, percentage, ratio
from lendhouse.marts.monthly import with_month
from lendhouse.model.statuses import APPLICATION_OUTCOMES
from lendhouse.operators.joins import prefilter_by_keys
from lendhouse.sources.store import Revision, Store
from lendhouse.streaming.job import StreamJob

APPLICANTS = "applicants"
MONTHS = "months"

_COUNTS = ("total_applications", "unique_clients", *APPLICATION_OUTCOMES)
_SCHEMAS = {
    APPLICANTS: "month timestamp_ntz, clientid bigint",
    MONTHS: f"""
        month timestamp_ntz, {", ".join(f"{name} bigint" for name in _COUNTS)},
        approval_rate decimal(5,2), avg_requested_amount decimal(15,2), requested_amount decimal(25,2)""",
}


class MonthlyApplications(StreamJob):
    """Adds each micro-batch's totals to the stored monthly aggregates.

    Distinct client counts stay exact because each month's applicants are persisted, and a micro-batch adds
    only clients not yet seen in that month. Earlier applications are never reread.
    """

    columns = ("clientid", "applicationdate", "requestedamount", "status")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(Store(spark, path, _SCHEMAS))

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        applications_df = with_month(batch_df)
        clients_df = applications_df.select("month", "clientid").distinct()
        existing_df = prefilter_by_keys(revision.read(APPLICANTS), batch_df, "clientid")
        new_clients_df = revision.append(
            clients_df.join(existing_df, clients_df.columns, "left_anti"), APPLICANTS
        )
        client_deltas_df = new_clients_df.groupBy("month").agg(
            F.count("*").alias("unique_clients")
        )
        application_deltas_df = applications_df.groupBy("month").agg(
            F.count("*").alias("total_applications"),
            *status_counts(APPLICATION_OUTCOMES),
            F.sum("requestedamount").alias("requested_amount"),
        )
        total = F.sum("total_applications")
        monthly_df = (
            revision.read(MONTHS)
            .unionByName(application_deltas_df, allowMissingColumns=True)
            .unionByName(client_deltas_df, allowMissingColumns=True)
            .groupBy("month")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNTS),
                percentage(F.sum("approved"), total).alias("approval_rate"),
                ratio(F.sum("requested_amount"), total, 15).alias(
                    "avg_requested_amount"
                ),
                money_sum("requested_amount").alias("requested_amount"),
            )
        )
        revision.replace(monthly_df, MONTHS)

    def result(self) -> DataFrame:
        return self.store.read(MONTHS).drop("requested_amount")
