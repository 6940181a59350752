"""Duplicate customer detection by identity resolution and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.text import extract_digits, normalize_text
from starloom.operators.components import connected_components
from starloom.operators.similarity import find_similar_pairs
from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.checkpoints import materialize

_MIN_PHONE_LENGTH = 7


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster current customers that are transitively linked by shared emails or phone numbers.

    The cluster id is its minimum `customer_id`. Customers sharing a value link only to the minimum
    id among them, so a placeholder email shared by millions adds just one edge per customer.
    """
    current_customers = customers.where("is_current")
    contacts = (
        current_customers.withColumns(
            {"email": normalize_text("email"), "phone": extract_digits("phone")}
        )
        .selectExpr(
            "customer_id AS a",
            f"""explode(array(if(contains(email, '@'), email, NULL),
                              if(length(phone) >= {_MIN_PHONE_LENGTH}, phone, NULL))) AS contact""",
        )
        .where("contact IS NOT NULL")
    )
    contact_stats = contacts.groupBy("contact").agg(
        expr("min(a) AS b"), expr("count(*) AS holders")
    )
    edges = contacts.join(
        prepare_for_skew_join(contact_stats.where("holders > 1")), "contact"
    ).where("a != b")
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        expr("min(node) AS cluster_id"), expr("count(*) AS cluster_size")
    )
    cluster_assignments = members.join(prepare_for_skew_join(clusters), "component")
    return current_customers.join(
        cluster_assignments, expr("customer_id = node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Pair current customers with the same postal code and country and names within edit distance 2."""
    candidates = (
        customers.where("is_current AND postal_code != '' AND country != ''")
        .withColumn("name", normalize_text("customer_name"))
        .where("name != ''")
        .selectExpr(
            "customer_id",
            "name",
            "postal_code",
            "country",
            "nullif(address, '') AS address",
        )
    )
    return find_similar_pairs(
        candidates, "customer_id", "name", ["postal_code", "country"]
    ).selectExpr(
        "a.customer_id AS customer_id_a",
        "b.customer_id AS customer_id_b",
        "distance AS name_distance",
        "(a.address = b.address) IS TRUE AS same_address",
    )
