"""Incrementally join loans to their approved applications, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.functions.conditions import has_status
from lendhouse.functions.dates import epoch_micros, to_micros
from lendhouse.model.statuses import APPROVED
from lendhouse.operators.joins import lookup_join, prefilter_by_keys
from lendhouse.sources.store import Revision, Store
from lendhouse.streaming.job import StreamJob

PAYOUT_WINDOW = timedelta(days=30)

APPROVALS = "approvals"
LOANS = "loans"
MATCHES = "matches"

_APPROVAL_SCHEMA = (
    "applicationid bigint, clientid bigint, applicationdate timestamp_ntz"
)
_LOAN_SCHEMA = "loanid bigint, amount decimal(15,2), startdate timestamp_ntz"


def union_approvals_and_loans(
    applications_df: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Union the approval and loan streams so they share a checkpoint. Only loan rows have a `loanid`."""
    approvals_df = applications_df.filter(has_status(APPROVED)).select(
        "applicationid", "clientid", "applicationdate"
    )
    payouts_df = loans_df.filter("applicationid IS NOT NULL").select(
        "applicationid", "loanid", "amount", "startdate"
    )
    return approvals_df.unionByName(payouts_df, allowMissingColumns=True)


class PayoutMatcher(StreamJob):
    """Joins each approval to the loans that start within `window` after its application date.

    New loans are joined to all approvals, and new approvals only to previously stored loans, so each pair
    is emitted once. All three tables are append-only.
    """

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = PAYOUT_WINDOW
    ) -> None:
        schemas = {
            APPROVALS: _APPROVAL_SCHEMA,
            LOANS: f"{_LOAN_SCHEMA}, applicationid bigint",
            MATCHES: f"{_APPROVAL_SCHEMA}, {_LOAN_SCHEMA}",
        }
        super().__init__(Store(spark, path, schemas))
        self.window = window

    def apply(self, batch_df: DataFrame, revision: Revision) -> None:
        existing_loans = revision.read(LOANS)
        revision.split(batch_df, F.isnull("loanid"), into=APPROVALS, otherwise=LOANS)
        new_loans = revision.added(LOANS)
        new_approvals = revision.added(APPROVALS)
        loan_matches = self._match(
            new_loans,
            prefilter_by_keys(revision.read(APPROVALS), new_loans, "applicationid"),
        )
        approval_matches = self._match(
            prefilter_by_keys(existing_loans, new_approvals, "applicationid"),
            new_approvals,
        )
        revision.append(loan_matches.unionByName(approval_matches), MATCHES)

    def unpaid(self) -> DataFrame:
        """Return the approvals that have no matching loan yet."""
        paid_ids_df = self.store.read(MATCHES).select("applicationid").distinct()
        return self.store.read(APPROVALS).join(
            paid_ids_df, "applicationid", "left_anti"
        )

    def result(self) -> DataFrame:
        return self.store.read(MATCHES).unionByName(
            self.unpaid(), allowMissingColumns=True
        )

    def _match(self, loans_df: DataFrame, approvals_df: DataFrame) -> DataFrame:
        delay_micros = epoch_micros("startdate") - epoch_micros("applicationdate")
        is_within_window = delay_micros.between(0, to_micros(self.window))
        return lookup_join(
            loans_df, approvals_df, "applicationid", "inner", where=is_within_window
        )
