"""Entity resolution: link clients who may be the same person or household by similar names or shared contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.functions.clients import plain_email, normalize_name, plain_phone
from lendhouse.functions.conditions import has_status
from lendhouse.model.statuses import OVERDUE
from lendhouse.operators.graph import find_connected_components, find_nearest_origins
from lendhouse.operators.joins import lookup_join
from lendhouse.operators.near_matches import find_pairs_within_one_edit


def find_likely_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs with the same birth date and names within edit distance 1, ignoring case and spaces."""
    normalized = clients.select(
        "clientid", "dateofbirth", normalize_name("fullname").alias("name")
    )
    return find_pairs_within_one_edit(normalized, "clientid", "dateofbirth", "name")


def build_identity_groups(clients: DataFrame) -> DataFrame:
    """Group clients into connected components by shared contacts, using the lowest client ID as the group ID."""
    roots = find_connected_components(_extract_contacts(clients)).toDF(
        "clientid", "root"
    )
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = clients.join(roots, "clientid", "left").selectExpr(
        "clientid", "coalesce(root, clientid) AS group_id"
    )
    return lookup_join(
        grouped, sizes, "group_id", keys_like=roots.toDF("clientid", "group_id")
    ).fillna(1, ["group_size"])


def compute_distance_to_overdue(
    clients: DataFrame, applications: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return the nearest overdue borrower and the hop count for each client linked to one by shared contacts."""
    overdue_applications = (
        loans.filter(has_status(OVERDUE)).select("applicationid").distinct()
    )
    borrowers = (
        applications.join(overdue_applications, "applicationid")
        .select("clientid")
        .distinct()
    )
    overdue_clients = clients.join(borrowers, "clientid").selectExpr("clientid AS node")
    return find_nearest_origins(_extract_contacts(clients), overdue_clients).toDF(
        "clientid", "hops", "nearest_clientid"
    )


def _extract_contacts(clients: DataFrame) -> DataFrame:
    """Return client-to-contact edges. Emails contain '@' and phones only digits, so the two cannot collide."""
    contacts = F.explode(F.array(plain_email("email"), plain_phone("phone")))
    return clients.select(
        F.col("clientid").alias("node"), contacts.alias("link")
    ).filter("link IS NOT NULL")
