"""Faults that span several rows, which no rule on a single row can see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.clients import is_valid_score
from lendhouse.functions.conditions import all_matching_labels, has_status
from lendhouse.functions.dates import calendar_date
from lendhouse.functions.exact import money_or_zero
from lendhouse.model.spec import LOAD_DTTM
from lendhouse.model.statuses import APPROVED
from lendhouse.operators.constraints import find_duplicate_keys
from lendhouse.operators.joins import lookup_join
from lendhouse.sources.scratch import materialize

# Applications that agree in these columns are one submission entered several times.
SUBMISSION_KEY = ("clientid", "applicationdate", "requestedamount", "loanproductid")


def find_loan_mismatches(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """One row for each way in which an application's loans contradict it."""
    paid = loans.groupBy("applicationid").agg(
        F.count("*").alias("loans"),
        F.sum("amount").alias("paid"),
        F.min("startdate").alias("first_start"),
    )
    loan_count = F.zeroifnull("loans")
    findings = {
        "approved_without_loan": has_status(APPROVED) & (loan_count == 0),
        "loan_without_approval": ~has_status(APPROVED) & (loan_count > 0),
        "several_loans": loan_count > 1,
        "over_request": F.col("paid") > F.col("requestedamount"),
        "starts_before_application": F.col("first_start") < F.col("applicationdate"),
    }
    return applications.join(paid, "applicationid", "left").select(
        "applicationid",
        F.explode(all_matching_labels(findings)).alias("finding"),
        loan_count.alias("loan_count"),
        money_or_zero("paid").alias("loan_amount"),
    )


def find_duplicate_submissions(applications: DataFrame) -> DataFrame:
    """The applications that repeat a submission, each with the copy to keep: the one with the lowest key."""
    # Once stored, the repeated submissions have a known size, which usually spares the join its shuffle.
    kept = F.min("applicationid").alias("kept_applicationid")
    repeated = materialize(find_duplicate_keys(applications, SUBMISSION_KEY, kept))
    # As a struct, a null product equals a null product. The hash gives the join a key that can be salted.
    submission = F.struct(*SUBMISSION_KEY)
    fingerprint = F.xxhash64(*SUBMISSION_KEY).alias("fingerprint")
    entries = applications.select(
        "applicationid", "clientid", fingerprint, submission.alias("entered")
    )
    groups = repeated.select(
        fingerprint, submission.alias("repeated"), "kept_applicationid", "row_count"
    )
    is_surplus = F.expr("entered = repeated AND applicationid <> kept_applicationid")
    return lookup_join(
        entries, groups, "fingerprint", "inner", where=is_surplus
    ).selectExpr(
        "applicationid", "kept_applicationid", "clientid", "row_count AS group_size"
    )


def find_duplicate_daily_keys(archive: DataFrame, key: str) -> DataFrame:
    """Keys with several rows in one day's slice. One batch among them means a repeated write, more mean reloads."""
    daily_key = [
        F.col(key).alias("row_id"),
        calendar_date(LOAD_DTTM).alias("load_date"),
    ]
    return find_duplicate_keys(
        archive, daily_key, F.count_distinct(LOAD_DTTM).alias("batch_count")
    )


def find_duplicate_emails(clients: DataFrame) -> DataFrame:
    """Emails held by several of the clients, who have one row each."""
    extremes = F.min("clientid").alias("lowest_clientid"), F.max("clientid").alias(
        "highest_clientid"
    )
    return find_duplicate_keys(clients, ["email"], *extremes).withColumnRenamed(
        "row_count", "holders"
    )


def find_out_of_range_scores(
    scores: DataFrame, clients: DataFrame, applications: DataFrame
) -> DataFrame:
    """Scores outside the declared range, with the number of clients and applications that depend on each."""
    impossible = scores.filter(~is_valid_score("score"))
    application_counts = applications.groupBy("clientid").agg(
        F.count("*").alias("applications")
    )
    dependants = (
        lookup_join(
            clients.select("clientid", "creditscoreid"),
            impossible,
            "creditscoreid",
            "left_semi",
        )
        .join(application_counts, "clientid", "left")
        .groupBy("creditscoreid")
        .agg(
            F.count("*").alias("client_count"),
            F.sum("applications").alias("application_count"),
        )
    )
    return impossible.join(dependants, "creditscoreid", "left").fillna(
        0, ["client_count", "application_count"]
    )
