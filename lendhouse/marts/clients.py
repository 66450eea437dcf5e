"""The clients mart and its building blocks. `clients` and `jobs` are the versions current at the as-of time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.functions.conditions import first_matching_label
from lendhouse.functions.dates import age_years, instant
from lendhouse.functions.exact import ratio
from lendhouse.marts.monthly import most_frequent, with_month
from lendhouse.operators.joins import lookup_join


def build_client_profiles(
    clients: DataFrame,
    jobs: DataFrame,
    scores: DataFrame,
    as_of: datetime,
    clients_like: DataFrame | None = None,
) -> DataFrame:
    """Return the name, age, job and score of each client with a known job category and credit score.

    If `clients` is expensive to compute, pass a plain table as `clients_like` to sample for hot keys instead.
    """
    return (
        _with_job_and_score(clients, jobs, scores, "inner", clients_like)
        .withColumn("client_age", age_years("dateofbirth", instant(as_of)))
        .selectExpr(
            "clientid",
            "fullname",
            "client_age",
            "categoryname AS job_category",
            "score AS credit_score",
        )
    )


def with_application_counts(
    client_profiles: DataFrame, applications: DataFrame
) -> DataFrame:
    """Add `applications_count`, the client's number of applications regardless of date or status."""
    counts = applications.groupBy("clientid").agg(
        F.count("*").alias("applications_count")
    )
    return client_profiles.join(counts, "clientid", "left").fillna(
        0, ["applications_count"]
    )


def compute_monthly_activity(applications: DataFrame) -> DataFrame:
    """Count applications per client and month, adding the client's lifetime total and a first-month flag.

    Rows are pre-aggregated, so the window processes one row per client and month regardless of volume.
    """
    client_window = Window.partitionBy("clientid")
    return _count_monthly_applications(applications).withColumns(
        {
            "lifetime_applications": F.sum("monthly_applications").over(client_window),
            "is_first_month": F.col("month") == F.min("month").over(client_window),
        }
    )


def aggregate_applicants(
    client_profiles: DataFrame, applications: DataFrame, overlapping: bool = False
) -> DataFrame:
    """Aggregate applicant totals by `month`, `job_category` and `has_profile`.

    `clients` counts every profile of an applicant, while `applicants` sums to the month's distinct client count.
    """
    if overlapping:
        client_profiles = client_profiles.groupBy(*client_profiles.columns).agg(
            F.count("*").alias("copies")
        )
    else:
        client_profiles = client_profiles.withColumn("copies", F.lit(1))
    profile_number = F.row_number().over(
        Window.partitionBy("clientid").orderBy("job_category")
    )
    return (
        compute_monthly_activity(applications)
        .join(
            client_profiles.withColumn("profile_number", profile_number),
            "clientid",
            "left",
        )
        .withColumn("has_profile", F.isnotnull("copies"))
        .groupBy("month", "job_category", "has_profile")
        .agg(
            F.expr(
                "count(clientid) FILTER (WHERE NOT has_profile OR profile_number = 1) AS applicants"
            ),
            F.count("*").alias("clients"),
            F.sum("client_age").alias("ages"),
            F.sum("credit_score").alias("scores"),
            F.sum("monthly_applications").alias("applications"),
            F.sum(F.col("lifetime_applications") * F.col("copies")).alias("lifetime"),
        )
    )


def build_clients_mart(
    client_profiles: DataFrame,
    applications: DataFrame,
    overlapping: bool = False,
    aggregates: DataFrame | None = None,
) -> DataFrame:
    """Summarize the age, job, score and activity of each month's distinct applicants.

    `new_clients` counts all of the month's applicants, first-time or not, and the average applications per client
    uses lifetime counts. Applicants without a profile are excluded; see `reconcile_application_counts`.

    In a history with `overlapping` versions, a client has one profile for every pair of open client and job
    versions. This fan-out multiplies the lifetime count, matching warehouses that keep such histories.

    Pass a precomputed `aggregate_applicants` result as `aggregates` to avoid reading either table again.
    """
    aggregates = (
        aggregate_applicants(client_profiles, applications, overlapping)
        if aggregates is None
        else aggregates
    )
    job_totals = aggregates.filter("has_profile AND month IS NOT NULL")
    client_count = F.sum("clients")
    return job_totals.groupBy("month").agg(
        client_count.alias("new_clients"),
        ratio(F.sum("ages"), client_count, 12).alias("avg_client_age"),
        most_frequent("job_category", "clients").alias("most_common_job"),
        ratio(F.sum("scores"), client_count, 12).alias("avg_credit_score"),
        F.sum("applications").alias("total_applications"),
        ratio(F.sum("lifetime"), client_count, 15).alias("avg_applications_per_client"),
    )


def reconcile_application_counts(
    applications: DataFrame,
    clients: DataFrame,
    jobs: DataFrame,
    scores: DataFrame,
    clients_like: DataFrame | None = None,
) -> DataFrame:
    """Break down monthly application counts by the first reason the client is excluded from the clients mart."""
    jobs = jobs.withColumn("has_job", F.lit(True))
    scores = scores.withColumn("has_score", F.lit(True))
    joined = _with_job_and_score(clients, jobs, scores, "left", clients_like)
    client_flags = joined.select(
        "clientid", F.lit(True).alias("has_client"), "has_job", "has_score"
    )
    causes = {
        "no_client": F.isnull("has_client"),
        "no_job": F.isnull("has_job"),
        "no_score": F.isnull("has_score"),
        "profiled": F.lit(True),
    }
    return (
        _count_monthly_applications(applications)
        .join(client_flags, "clientid", "left")
        .withColumn("cause", first_matching_label(causes))
        .groupBy("month")
        .agg(
            F.sum("monthly_applications").alias("total_applications"),
            *(
                F.expr(
                    f"sum(if(cause = '{cause}', monthly_applications, 0)) AS {cause}"
                )
                for cause in causes
            ),
        )
    )


def _count_monthly_applications(applications: DataFrame) -> DataFrame:
    return (
        with_month(applications)
        .groupBy("month", "clientid")
        .agg(F.count("*").alias("monthly_applications"))
    )


def _with_job_and_score(
    clients: DataFrame,
    jobs: DataFrame,
    scores: DataFrame,
    how: str,
    clients_like: DataFrame | None,
) -> DataFrame:
    sample_source = clients if clients_like is None else clients_like
    with_job = lookup_join(clients, jobs, "jobcategoryid", how, keys_like=sample_source)
    return lookup_join(with_job, scores, "creditscoreid", how, keys_like=sample_source)
