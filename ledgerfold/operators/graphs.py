"""Connected components and PageRank using iterative joins, without collecting a node's neighbours into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerfold.operators.frames import summarize
from ledgerfold.operators.joins import attach
from ledgerfold.sources.scratch import IterationCheckpointer, materialize

ITERATIONS_PER_TABLE = 5


def connected_components(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``: the smallest reachable node id.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which rewire edges toward smaller node ids until every component is a star. The edge
    count never grows, and even a long chain converges in a logarithmic number of iterations.
    """
    edges = df.where(f"{source_col} != {target_col}").selectExpr(
        f"greatest({source_col}, {target_col}) AS high",
        f"least({source_col}, {target_col}) AS low",
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = attach(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = attach(edges, _min_neighbours(edges, "high"), ["high"])
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        summarize(endpoints, ["node"], unsettled="bool_or(is_leaf) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on a directed multigraph.

    Returns ``node``, ``incoming`` (in-degree), ``outgoing`` (out-degree) and ``score``. Scores are initialized
    uniformly and sum to 1. A dangling node (one with no outgoing edges) distributes its score across all nodes.
    """
    weighted_edges = materialize(
        edges.groupBy(
            col(source_col).alias("source"), col(target_col).alias("target")
        ).count()
    )
    nodes = materialize(
        weighted_edges.selectExpr(
            "stack(2, source, 0L, count, target, count, 0L) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )
    num_nodes = max(nodes.count(), 1)
    # Score that is not sent along edges is distributed uniformly; spread is the fraction that each node receives.
    teleport_df = nodes.selectExpr(
        "node",
        "outgoing",
        f"IF(outgoing = 0, 1, 1 - {damping}D) / {num_nodes} AS spread",
    )
    transitions = materialize(
        _build_transition_matrix(weighted_edges, teleport_df, damping)
    )
    scores = teleport_df.selectExpr(
        f"stack(2, node, 1D / {num_nodes}, NULL, spread / {num_nodes}) AS (node, score)"
    )
    scores = scores.groupBy("node").agg(F.sum("score").alias("score"))
    checkpointer = IterationCheckpointer()
    for iteration in range(1, iterations + 1):
        # As in attach, a struct join key lets Spark split skewed keys. It also matches the teleport node's null id.
        contributions = transitions.join(
            scores, expr("struct(source AS id) = struct(node AS id)")
        )
        scores = contributions.groupBy(col("target").alias("node")).agg(
            expr("sum(weight * score) AS score")
        )
        if iteration % ITERATIONS_PER_TABLE == 0:
            scores = checkpointer.advance(scores)
    return nodes.join(scores, "node")


def _build_transition_matrix(
    weighted_edges: DataFrame, teleport_df: DataFrame, damping: float
) -> DataFrame:
    """Build the sparse transition matrix (``source``, ``target``, ``weight``) for one PageRank iteration.

    A virtual teleport node with a null id holds the score that every node receives in the next iteration. Any
    contribution to a node is also added to the teleport node, scaled by the receiving node's ``spread``. This
    avoids waiting on a global sum in each iteration, so several iterations can reuse one shuffle of the matrix.
    """
    joined_df = weighted_edges.join(teleport_df, expr("source = node"))
    transitions = joined_df.selectExpr(
        "source", "target", f"{damping}D * count / outgoing AS weight"
    )
    transitions = transitions.union(teleport_df.selectExpr("NULL", "node", "1D"))
    by_source = transitions.join(teleport_df, expr("target = node")).groupBy("source")
    return transitions.unionByName(
        by_source.agg(expr("sum(weight * spread) AS weight")), allowMissingColumns=True
    )
