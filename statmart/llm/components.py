"""Connected components using only DataFrame operations.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). It never collects adjacency lists: a high-degree node costs only a partial aggregation and a
skewed join that adaptive query execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.frames import stored_narrow, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. Nodes may be of any orderable type. Each iteration is written to shared storage.
    """
    endpoints_df = edges.toDF("one", "other")
    current_edges = _materialize_edges(
        endpoints_df.select(F.greatest("one", "other"), F.least("one", "other"))
    )
    while True:
        nodes = stored_narrow(_summarize_node_roots(current_edges))
        if nodes.filter("unsettled").isEmpty():
            return current_edges
        current_edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(current_edges, nodes)))
        )


def _materialize_edges(pairs_df: DataFrame) -> DataFrame:
    edges = pairs_df.toDF("node", "root").filter(F.col("node") != F.col("root"))
    return stored_narrow(edges.distinct())


def _summarize_node_roots(edges: DataFrame) -> DataFrame:
    """For each node with a root, return its ``lowest`` root and whether it has several roots or is itself a root."""
    stacked_df = edges.select(
        F.stack(F.lit(2), "node", "root", "root").alias("node", "root")
    )
    nodes = stacked_df.groupBy("node").agg(
        F.min("root").alias("lowest"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter("lowest IS NOT NULL")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_roots_df = nodes.select(F.col("node").alias("root"), "lowest")
    return edges.join(min_roots_df, "root", "left").select(
        "node", F.coalesce("lowest", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_group_aggregates(edges, "node", F.min("root").alias("lowest")).select(
        source_node, "lowest"
    )
