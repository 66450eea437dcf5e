"""A denormalized table with one row per loan, so dashboards can drill down without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendhouse.marts.monthly import with_month
from lendhouse.model.tables import (
    APPLICATIONS,
    CLIENTS,
    CREDIT_SCORES,
    JOB_CATEGORIES,
    LOAN_PRODUCTS,
    LOAN_TYPES,
    LOANS,
)
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.skew import sampled_join
from lendhouse.operators.validation import Reader


def build_loan_details(read: Reader) -> DataFrame:
    """Return each loan that has an application, enriched with its product, type and borrower where known."""
    loans = read(LOANS)
    applications = read(APPLICATIONS)
    clients = read(CLIENTS)
    application_lookup = with_month(applications).select(
        "applicationid", "clientid", "month", "requestedamount", "loanproductid"
    )
    products = lookup_join(read(LOAN_PRODUCTS), read(LOAN_TYPES), "loantypeid")
    borrowers = lookup_join(clients, read(CREDIT_SCORES), "creditscoreid").select(
        "clientid", "jobcategoryid", "score"
    )

    # Join the name columns last to keep them out of the shuffles for the two large joins.
    details = lookup_join(loans, application_lookup, "applicationid", "inner")
    sample = sampled_join(loans, applications, "applicationid")
    details = lookup_join(details, borrowers, "clientid", keys_like=sample)
    details = lookup_join(details, products, "loanproductid", keys_like=sample)
    details = lookup_join(details, read(JOB_CATEGORIES), "jobcategoryid")
    return details.selectExpr(
        "loanid",
        "applicationid",
        "clientid",
        "month",
        "amount",
        "requestedamount",
        "startdate",
        "status AS loan_status",
        "productname",
        "interestrate",
        "typename",
        "categoryname",
        "score",
    )
