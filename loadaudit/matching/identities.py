"""Entity resolution for people with multiple ids, whose split loads can hide overloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from loadaudit.functions.hours import exceeds_cap, total_hours
from loadaudit.functions.text import cleaned
from loadaudit.operators.components import connected_components
from loadaudit.operators.joins import lookup
from loadaudit.reports.loads import compute_term_loads
from loadaudit.schemas import CAP
from loadaudit.sources.scratch import staged


def identity_clusters(people: DataFrame) -> DataFrame:
    """Return each curated id with its cluster id (the smallest member id) and cluster size.

    Two ids are linked if they share an email, or both a full name and a department. Clusters are
    the connected components of the resulting graph.
    """
    email = cleaned("email").alias("email")
    name = cleaned("full_name").alias("name")
    normalized = staged(people.select("faculty_id", email, name, "department"))
    match_keys = (
        normalized.select("faculty_id", "name", "department")
        .dropna()
        .unionByName(
            normalized.select("faculty_id", "email").dropna(), allowMissingColumns=True
        )
    )
    # Link each id to the smallest id with the same match key to avoid generating all pairs.
    key_columns = ["email", "name", "department"]
    shared_keys = (
        match_keys.groupBy(*key_columns)
        .agg(F.min("faculty_id").alias("first_bearer"), count("*").alias("bearers"))
        .filter("bearers > 1")
    )
    edges = lookup(match_keys, shared_keys, key_columns, nulls_match=True).select(
        "faculty_id", "first_bearer"
    )
    members = connected_components(edges).toDF("faculty_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return (
        lookup(normalized.select("faculty_id"), members, "faculty_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "faculty_id"))
        .transform(lookup, cluster_sizes, "cluster_id", "left")
        .fillna(1, ["cluster_size"])
    )


def hidden_overloads(
    clusters: DataFrame, sections: DataFrame, people: DataFrame
) -> DataFrame:
    """Find terms where a cluster exceeds its cap but none of its ids exceeds its own.

    A cluster's cap is the maximum of its members' caps. ``ids`` counts the members teaching in the term.
    """
    caps = people.select("faculty_id", CAP)
    members = staged(lookup(clusters.filter("cluster_size > 1"), caps, "faculty_id"))
    cluster_loads = (
        lookup(compute_term_loads(sections), members, "faculty_id")
        .groupBy("cluster_id", "term")
        .agg(
            count("*").alias("ids"),
            total_hours().alias("hours"),
            bool_or(exceeds_cap("hours")).alias("visible"),
        )
    )
    cluster_caps = members.groupBy("cluster_id").agg(F.max(CAP).alias(CAP))
    overloads = lookup(cluster_loads, cluster_caps, "cluster_id").filter(
        exceeds_cap("hours")
    )
    return overloads.filter("NOT visible").drop("visible")
