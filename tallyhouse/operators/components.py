"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and a component of n nodes converges in O(log^2 n) steps regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import aggregate_by_skewed_key
from tallyhouse.sources.staging import IterationStager, stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with the minimum node of its component as `root`.

    `links` has two columns, the endpoints of an undirected edge. Self-loops are ignored.
    """
    oriented_edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = stage(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    stager = IterationStager(links.sparkSession)
    while not _is_star_forest(edges):
        with stager.next():
            edges = stage(_small_star(_large_star(edges)))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of that node and its neighbours."""
    min_neighbours = aggregate_by_skewed_key(
        edges, ["high"], F.min("low").alias("lowest")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    edges_with_min = edges.join(
        aggregate_by_skewed_key(edges, ["high"], F.min("low").alias("lowest")), "high"
    )
    other_endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        other_endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("is_high").alias("lower")
    )
    return degrees.filter((F.col("lower") > 0) & (F.col("neighbours") > 1)).isEmpty()
