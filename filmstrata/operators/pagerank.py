"""Weighted PageRank on an undirected graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.generators import explode_rows
from filmstrata.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from filmstrata.sources.scratch import materialize, release

# Iterations that run as one Spark query before the ranks are materialized and checked for convergence.
ITERATIONS_PER_CHECK = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each `node` with its `neighbours` count and its `score`, within a relative `tolerance` of the fixed point.

    `edges` has one row (a, b, weight) per connected pair. Scores sum to 1.

    Redistributing the rank of dangling nodes uniformly only scales the result. The iteration
    therefore solves rank = (1 - damping) + damping * inflow on the connected nodes, dangling nodes
    get rank 1 - damping, and the ranks are normalised at the end. If an iteration changes no rank by
    more than e * (1 - damping), every rank is within a relative error e of its limit.
    """
    base_rank = 1 - damping
    both_directions = explode_rows(
        {"node": F.col("a"), "target": F.col("b")},
        {"node": F.col("b"), "target": F.col("a")},
    )
    directed_edges = materialize(edges.select(both_directions, "weight"), "arcs")
    directed_edge_count = directed_edges.count()
    hot_keys = find_hot_keys(directed_edges, ["node"], directed_edge_count)
    transitions = materialize(
        with_group_aggregates(
            directed_edges, hot_keys, strength=F.sum("weight")
        ).select(
            "node",
            "target",
            (damping * F.col("weight") / F.col("strength")).alias("passed"),
        ),
        "flows",
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = salted_join(
            transitions,
            ranks.select("node", "rank", "last"),
            hot_keys,
            spread_by=["target"],
        )
        return contributions.groupBy(F.col("target").alias("node")).agg(
            (base_rank + F.sum(F.col("passed") * F.col("rank"))).alias("rank"),
            (base_rank + F.sum(F.col("passed") * F.col("last"))).alias("last"),
            F.count("*").alias("neighbours"),
        )

    # `last` lags `rank` by one iteration, so the delta can be computed without joining successive results.
    ranks = transitions.groupBy(F.col("target").alias("node")).agg(
        (base_rank + F.sum("passed")).alias("rank"), F.lit(1.0).alias("last")
    )
    convergence_threshold = base_rank * tolerance / 2
    max_iterations = math.ceil(
        math.log(convergence_threshold / (2 * max(directed_edge_count, 1)), damping)
    )
    for _ in range(0, max_iterations, ITERATIONS_PER_CHECK):
        previous_ranks = ranks
        for _ in range(ITERATIONS_PER_CHECK):
            ranks = update_ranks(ranks)
        ranks = materialize(ranks, "ranks")
        release(previous_ranks)
        if ranks.filter(
            F.abs(F.col("rank") - F.col("last")) > convergence_threshold
        ).isEmpty():
            break

    ranked = nodes.join(ranks, "node", "left").fillna(
        {"rank": base_rank, "neighbours": 0}
    )
    return ranked.select(
        "node",
        "neighbours",
        (F.col("rank") / ranked.agg(F.sum("rank")).scalar()).alias("score"),
    )
