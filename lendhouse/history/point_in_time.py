"""Point-in-time views of clients, reconstructed from the staging archives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.dates import instant
from lendhouse.model.spec import LOAD_DTTM, VALID_FROM, VALID_TO
from lendhouse.model.tables import CLIENTS
from lendhouse.operators.batches import get_latest_records_as_of, filter_loaded_as_of
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.versions import (
    IS_CHANGE,
    is_effective_at,
    is_open,
    detect_changes,
    build_version_history,
)


def get_clients_as_of(
    client_archive: DataFrame, job_archive: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each client's version effective at `as_of`, with its start time and the job name at `as_of`."""
    versions = build_version_history(
        filter_loaded_as_of(client_archive, as_of), CLIENTS.key, CLIENTS.attributes
    )
    jobs = get_latest_records_as_of(job_archive, "jobcategoryid", as_of)
    return lookup_join(
        versions.filter(is_open()).drop(VALID_TO),
        jobs,
        "jobcategoryid",
        keys_like=client_archive,
    )


def join_version_as_of(
    df: DataFrame, history: DataFrame, join_key: str, as_of_column: str
) -> DataFrame:
    """Left-join each row to the version effective at its `as_of_column` timestamp. Unmatched rows get nulls."""
    return lookup_join(
        df, history, join_key, where=is_effective_at(F.col(as_of_column))
    ).drop(VALID_FROM, VALID_TO)


def get_applicants_as_of_application(
    applications: DataFrame,
    client_archive: DataFrame,
    job_archive: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Return each application with the client's job and credit score as recorded at application time."""
    client_versions = build_version_history(
        client_archive, "clientid", ["jobcategoryid", "creditscoreid"]
    )
    scored_versions = lookup_join(
        client_versions, scores, "creditscoreid", keys_like=client_archive
    )
    job_versions = build_version_history(job_archive, "jobcategoryid", ["categoryname"])

    enriched = applications.select("applicationid", "clientid", "applicationdate")
    enriched = join_version_as_of(
        enriched, scored_versions, "clientid", "applicationdate"
    )
    enriched = join_version_as_of(
        enriched, job_versions, "jobcategoryid", "applicationdate"
    )
    return enriched.select(
        "applicationid",
        "clientid",
        "jobcategoryid",
        "categoryname",
        "creditscoreid",
        "score",
    )


def build_job_timeline(client_archive: DataFrame, job_archive: DataFrame) -> DataFrame:
    """Return one row per client and contiguous period with the same job name (null while the category is unknown).

    The name can change when the client switches category or the category is renamed. Each overlap between
    a client version and a job version starts a candidate period; consecutive periods with the same name are merged.
    """
    placeholders = job_archive.select(
        "jobcategoryid", instant(datetime.min).alias(LOAD_DTTM)
    )
    job_versions = build_version_history(
        job_archive.unionByName(placeholders, allowMissingColumns=True),
        "jobcategoryid",
        ["categoryname"],
    )
    job_versions = job_versions.withColumnsRenamed(
        {VALID_FROM: "named_from", VALID_TO: "named_to"}
    )
    client_versions = build_version_history(
        client_archive, "clientid", ["jobcategoryid"]
    )
    overlaps = (F.col("named_from") < F.col(VALID_TO)) & (
        F.col("named_to") > F.col(VALID_FROM)
    )
    period_starts = lookup_join(
        client_versions,
        job_versions,
        "jobcategoryid",
        where=overlaps,
        keys_like=client_archive,
    ).select(
        "clientid",
        F.greatest(VALID_FROM, "named_from").alias(VALID_FROM),
        "categoryname",
    )
    timeline = detect_changes(period_starts, "clientid", ["categoryname"]).filter(
        IS_CHANGE
    )
    return timeline.select("clientid", VALID_FROM, VALID_TO, "categoryname")
