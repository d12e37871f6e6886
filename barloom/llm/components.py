"""Connected components, by alternating the small-star and large-star steps of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import lookup, save


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum id among the node and its neighbours."""
    return (
        edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("root"), F.count("*").alias("degree"))
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    low, root = F.col("low"), F.col("centre.root")
    joined_df = lookup(edges, F.col("high"), nodes, "centre", weight="degree")
    return joined_df.select(
        F.when(low == root, F.col("high")).otherwise(low).alias("high"),
        root.alias("low"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest among the node and its neighbours."""
    joined_df = lookup(edges, F.col("low"), nodes, "centre", weight="degree")
    return joined_df.select("high", F.col("centre.root").alias("low"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a materialized edge list (``a``, ``b``) to its component's minimum, ``root``.

    No step increases the edge count or collects all of a node's neighbours in one task.
    """
    edges = input_edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    step, next_step = _small_star, _large_star
    while True:
        nodes = save(_aggregate_neighbours(edges))
        if nodes.filter("root < node AND degree > 1").isEmpty():
            return nodes.select("node", "root")
        edges = save(step(edges, nodes).distinct())
        step, next_step = next_step, step
