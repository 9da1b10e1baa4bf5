"""Hitting probabilities for random walks on a weighted directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.skew import lookup_join
from dealhouse.session import create_small_df
from dealhouse.storage.scratch import held, materialize_with_metrics


def _select_elimination_transitions(
    edges_df: DataFrame, interior_df: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set of nodes to eliminate and return their outgoing transitions.

    Each row holds the next node (``onward``) and the transition probability (``share``). A node is
    selected if it has the lowest degree in its neighbourhood in ``interior_df``. Eliminating
    high-degree nodes last limits fill-in.
    """
    undirected_df = interior_df.union(interior_df.select("target", "source"))
    degrees_df = undirected_df.groupBy("source").agg(F.expr("count(*) AS degree"))
    rank = F.struct("degree", F.xxhash64("source", F.lit(seed)), "source")
    ranks_df = degrees_df.select("source", rank.alias("rank"))
    selected_df = (
        undirected_df.join(ranks_df, "source")
        .selectExpr("explode(array(source, target)) AS source", "rank")
        .groupBy("source")
        .agg(F.min("rank").alias("least"))
        .filter("least.source = source")
    )
    totals_df = edges_df.groupBy("source").agg(F.sum("weight").alias("total"))
    return (
        selected_df.join(totals_df, "source", "left")
        .join(edges_df, "source", "left")
        .selectExpr(
            "source AS target",
            "target AS onward",
            "coalesce(weight / total, 1) AS share",
        )
    )


def compute_hitting_probabilities(edges_df: DataFrame, goal: str) -> DataFrame:
    """Return the probability (``chance``) of reaching ``goal`` from each ``node``, where nonzero.

    ``edges_df`` has one row per ``source`` and ``target``. An edge's transition probability is its
    ``weight`` divided by the source's total outgoing weight.

    Implements Gaussian elimination with joins. Each iteration redirects the edges into selected
    nodes to their successors, until every edge points to the goal or to null, the absorbing failure
    state. Self-loops only delay a walk and are dropped, so the result is exact for any walk length.
    A chain takes O(log n) iterations, and a complete graph takes one per node.
    """
    is_unresolved = F.col("target") != goal
    filtered_df = edges_df.filter(
        (F.col("source") != goal) & ~F.col("source").eqNullSafe(F.col("target"))
    )
    edges_df, metrics = materialize_with_metrics(
        filtered_df.selectExpr(
            "source", "target", "double(weight) AS weight", "false AS eliminated"
        ),
        open=F.count_if(is_unresolved),
    )
    while metrics["open"]:
        # Treat edges from eliminated nodes as self-loops so isolated targets can still be selected.
        source = F.expr("if(eliminated, target, source) AS source")
        interior_df = edges_df.filter(is_unresolved).select(source, "target")
        with held(
            _select_elimination_transitions(
                edges_df, interior_df.distinct(), metrics["open"]
            )
        ) as (outgoing_df, _):
            eliminated_df = outgoing_df.selectExpr(
                "target AS source", "true AS gone"
            ).distinct()
            redirected_df = (
                lookup_join(edges_df, eliminated_df, ["source"])
                .join(outgoing_df, "target", "left")
                .selectExpr(
                    "source",
                    "if(share IS NULL, target, onward) AS target",
                    "weight * coalesce(share, 1) AS weight",
                    "eliminated OR gone IS TRUE AS eliminated",
                )
                .filter("NOT source <=> target")
            )
            by_edge = redirected_df.groupBy("source", "target", "eliminated")
            merged_df = by_edge.agg(F.sum("weight").alias("weight"))
            edges_df, metrics = materialize_with_metrics(
                merged_df, open=F.count_if(is_unresolved)
            )

    goal_weight = F.sum(F.when(F.col("target") == goal, F.col("weight")))
    by_node = edges_df.groupBy(F.col("source").alias("node"))
    probabilities_df = by_node.agg((goal_weight / F.sum("weight")).alias("chance"))
    goal_df = create_small_df(
        edges_df.sparkSession, [(goal, 1.0)], "node string, chance double"
    )
    return probabilities_df.filter("chance > 0").union(goal_df)
