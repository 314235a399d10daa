"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes takes about log n iterations where label propagation takes n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import explode_rows
from filmstrata.operators.skew import (
    HotKeys,
    hot_keys_from_counts,
    with_group_aggregates,
)
from filmstrata.sources.scratch import materialize, release, scratch_scope


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's degree as `count`. A node is `unsettled` if it has a lower-id neighbour and degree above 1."""
    high, low = F.col("high"), F.col("low")
    endpoints = edges.select(
        explode_rows(
            {"node": high, "is_high": F.lit(True)},
            {"node": low, "is_high": F.lit(False)},
        )
    )
    is_unconverged = F.bool_or("is_high") & (F.count("*") > 1)
    return endpoints.groupBy("node").agg(
        F.count("*").alias("count"), is_unconverged.alias("unsettled")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id among the node and its neighbours."""
    high, low = F.col("high"), F.col("low")
    adjacency = edges.select(
        explode_rows({"node": high, "neighbour": low}, {"node": low, "neighbour": high})
    )
    with_min = with_group_aggregates(adjacency, hot_keys, lowest=F.min("neighbour"))
    return (
        with_min.filter("neighbour > node")
        .select("neighbour", F.least("node", "lowest"))
        .toDF("high", "low")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    with_min = with_group_aggregates(
        edges.toDF("node", "low"), hot_keys, lowest=F.min("low")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("node")).otherwise(
        F.col("low")
    )
    return with_min.select(new_high, "lowest").toDF("high", "low").distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return rows (node, component) for the undirected graph with edges (a, b).

    Each component is labelled with its minimum id. That id has no row, and neither do isolated nodes.
    """
    ordered = edge_list.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(
        ordered.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while True:
        with scratch_scope() as keep:
            degrees = materialize(_compute_degrees(edges), "degrees")
            if degrees.filter("unsettled").isEmpty():
                return edges.toDF("node", "component")
            # Large-star never increases a node's number of lower-id neighbours, so both steps can share the hot keys.
            hot_keys = hot_keys_from_counts(degrees, ["node"])
            previous_edges, edges = edges, keep(
                materialize(
                    _small_star(_large_star(edges, hot_keys), hot_keys), "edges"
                )
            )
        release(previous_edges)
