"""Build model cases from applications and loans: a label, the loan terms and the borrower's attributes at the time.

Each case has `label`, `happened_at`, `amount`, `paymentratio`, `loanproductid`, `interestrate`, and the
borrower's `age`, `jobcategoryid` and `score`. Any of these may be null or invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.conditions import has_status
from lendhouse.functions.dates import age_years
from lendhouse.model.statuses import ACTIVE, APPROVED, CLOSED, OVERDUE, REJECTED
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    LOAN_PRODUCTS,
    LOANS,
)
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.skew import sampled_join
from lendhouse.operators.validation import Reader


def build_approval_cases(read: Reader) -> DataFrame:
    """Build cases from approved (`label` 1) and rejected (0) applications."""
    applications = read(APPLICATIONS)
    decided_applications = applications.filter(
        F.col("status").isin(APPROVED, REJECTED)
    ).select(
        "applicationid",
        has_status(APPROVED).cast("int").alias("label"),
        F.col("applicationdate").alias("happened_at"),
        F.col("requestedamount").alias("amount"),
        "paymentratio",
        "clientid",
        "loanproductid",
    )
    return _with_borrower_and_rate(decided_applications, read, keys_like=applications)


def build_overdue_cases(read: Reader) -> DataFrame:
    """Build cases from overdue (`label` 1), closed (0) and active (null) loans."""
    loans = read(LOANS)
    applications = read(APPLICATIONS)
    issued_loans = loans.filter(F.col("status").isin(OVERDUE, CLOSED, ACTIVE)).select(
        "loanid",
        F.when(has_status(OVERDUE), 1).when(has_status(CLOSED), 0).alias("label"),
        F.col("startdate").alias("happened_at"),
        "amount",
        "applicationid",
    )
    terms = applications.select(
        "applicationid", "paymentratio", "clientid", "loanproductid"
    )
    loans_with_terms = lookup_join(
        issued_loans, terms, "applicationid", keys_like=loans
    ).drop("applicationid")
    return _with_borrower_and_rate(
        loans_with_terms,
        read,
        keys_like=sampled_join(loans, applications, "applicationid"),
    )


def _with_borrower_and_rate(
    cases: DataFrame, read: Reader, keys_like: DataFrame
) -> DataFrame:
    scored_clients = lookup_join(read(CLIENTS), read(CREDIT_SCORES), "creditscoreid")
    borrowers = scored_clients.select(
        "clientid", "dateofbirth", "jobcategoryid", "score"
    )
    rates = read(LOAN_PRODUCTS).select("loanproductid", "interestrate")
    cases = lookup_join(cases, borrowers, "clientid", keys_like=keys_like)
    cases = lookup_join(cases, rates, "loanproductid", keys_like=keys_like)
    return cases.withColumn("age", age_years("dateofbirth", "happened_at")).drop(
        "clientid", "dateofbirth"
    )
