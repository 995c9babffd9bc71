"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count, and a chain of n nodes takes about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from loadaudit.operators.joins import lookup
from loadaudit.sources.scratch import staged


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes have no row in the result.
    """
    src, dst = edge_list.columns
    edges = staged(
        edge_list.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each source node's smallest neighbour. Edges always point from the larger node to the smaller."""
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_by_root, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    new_source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        lookup(edges, _min_neighbours(edges), "node")
        .select(new_source.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter("points = 1 AND n > 1").isEmpty()
