"""Hierarchy traversal and connected components in a logarithmic number of iterations.

Each iteration uses joins on a node and partial aggregation, and is materialized to shared storage.
No iteration enumerates all node pairs of a subtree or component, or collects one into a single
task. High-degree nodes are salted like any other hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.skew import lookup_join
from dealhouse.session import union_all
from dealhouse.storage.scratch import materialize_with_metrics


def find_roots(nodes_df: DataFrame) -> DataFrame:
    """Find the root of each unique ``node`` by following its ``parent`` links.

    Returns ``node``, ``root``, ``depth`` and ``broken``, which is true if the root references a
    missing parent. The last three are null if the path leads into a cycle.

    Uses pointer jumping: each node tracks its highest known ancestor and, in every iteration,
    adopts the result of that ancestor's parent, doubling the distance covered.
    """
    active_count = F.count("above")
    state_df, metrics = materialize_with_metrics(
        nodes_df.selectExpr(
            "node", "node AS top", "0 AS depth", "parent AS above", "false AS broken"
        ),
        unfinished=active_count,
    )
    resolved_dfs: list[DataFrame] = []
    previous_count = None
    # An acyclic path resolves at least one node per iteration, so once progress stops, all
    # remaining nodes are on a cycle or lead into one.
    while metrics["unfinished"] not in (0, previous_count):
        previous_count = metrics["unfinished"]
        ancestors_df = union_all([*resolved_dfs, state_df]).selectExpr(
            "node AS above", "struct(*) AS next"
        )
        resolved_dfs.append(state_df.filter("above IS NULL"))
        active_df = lookup_join(
            state_df.filter("above IS NOT NULL"),
            ancestors_df,
            ["above"],
            row_key="node",
        )
        state_df, metrics = materialize_with_metrics(
            active_df.selectExpr(
                "node",
                "coalesce(next.top, top) AS top",
                "depth + coalesce(next.depth + 1, 0) AS depth",
                "next.above AS above",
                "coalesce(next.broken, true) AS broken",
            ),
            unfinished=active_count,
        )
    return union_all([*resolved_dfs, state_df]).selectExpr(
        "node",
        "CASE WHEN above IS NULL THEN top END AS root",
        "CASE WHEN above IS NULL THEN depth END AS depth",
        "CASE WHEN above IS NULL THEN broken END AS broken",
    )


def sum_subtrees(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` over each unique ``node`` and all its descendants via ``parent`` links.

    Each descendant is counted once, even on a cycle, where all nodes have the same descendants.

    Uses pointer jumping: after iteration k, a node holds the sum of its descendants fewer than 2^k
    edges below it and points to the ancestor exactly 2^k edges above. It sends its sum to that
    ancestor and doubles the pointer distance, until the pointer passes the root.
    """
    dtypes = dict(nodes_df.dtypes)
    sum_exprs = [F.sum(name).cast(dtypes[name]).alias(name) for name in value_cols]
    base_df, metrics = materialize_with_metrics(
        nodes_df.select("node", "parent", *value_cols), climbing=F.count("parent")
    )
    state_df = base_df.selectExpr(
        "node", "parent AS above", "node AS least", "true AS real", *value_cols
    )
    resolved_dfs: list[DataFrame] = []
    previous_metrics = None
    # Nodes that lead into a cycle never reach a root. The metrics converge once only cycle nodes
    # still receive sums ("fed") and none of them finds a smaller node id ("learning").
    while metrics["climbing"] and (metrics != previous_metrics or metrics["learning"]):
        previous_metrics = metrics
        resolved_dfs.append(state_df.filter("above IS NULL"))
        state_df, metrics = materialize_with_metrics(
            _propagate_sums(state_df.filter("above IS NOT NULL"), value_cols)
            .groupBy("node")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("above", "least", "real", "fed", "learned")
                ),
                *sum_exprs,
            ),
            climbing=F.count("above"),
            fed=F.expr("count_if(above IS NOT NULL AND fed)"),
            learning=F.expr("count_if(above IS NOT NULL AND fed AND learned)"),
        )

    is_on_cycle = (
        F.expr("above IS NOT NULL AND fed") if metrics["climbing"] else F.lit(False)
    )
    partial_sum_dfs = [*resolved_dfs, state_df.filter(~is_on_cycle)]
    if metrics["climbing"]:
        cycle_nodes_df = state_df.filter(is_on_cycle).selectExpr(
            "node", "least AS loop", "real"
        )
        unresolved_df = (
            state_df.filter("above IS NOT NULL")
            .select("node", "above")
            .join(base_df, "node")
        )
        cycle_lookup_df = cycle_nodes_df.selectExpr("node AS above", "loop")
        cycle_values_df = lookup_join(
            unresolved_df, cycle_lookup_df, ["above"], "inner", row_key="node"
        )
        partial_sum_dfs.append(
            lookup_join(
                cycle_nodes_df,
                cycle_values_df.groupBy("loop").agg(*sum_exprs),
                ["loop"],
                row_key="node",
            )
        )
    return (
        union_all(df.select("node", "real", *value_cols) for df in partial_sum_dfs)
        .groupBy("node")
        .agg(F.max("real").alias("real"), *sum_exprs)
        .filter("real")
        .drop("real")
    )


def _propagate_sums(active_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Double each active node's pointer distance and send its sums to the previous target."""
    ancestors_df = active_df.selectExpr(
        "node AS above", "above AS next_above", "least AS next_least"
    )
    advanced_df = lookup_join(
        active_df, ancestors_df, ["above"], row_key="node"
    ).selectExpr(
        "node",
        "next_above AS above",
        "least(least, next_least) AS least",
        "real",
        "false AS fed",
        "next_least < least AS learned",
        *value_cols,
    )
    messages_df = active_df.selectExpr("above AS node", "true AS fed", *value_cols)
    return advanced_df.unionByName(messages_df, allowMissingColumns=True)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label nodes with the minimum node id in their component, given edges from ``a`` to ``b``.

    Returns ``node`` and ``component`` for every node except the minimum of each component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges, until each component is
    a star around its minimum node.
    """
    oriented_edges_df = edges_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    state_df, metrics = materialize_with_metrics(
        oriented_edges_df.distinct(), moved=F.count("high")
    )
    while metrics["moved"]:
        # Large-star: connect each edge's high node to the minimum neighbour of its low node.
        lower_neighbour_df = state_df.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lower")
        )
        large_star_df = lookup_join(
            state_df, lower_neighbour_df, ["low"], row_key="high"
        ).selectExpr(
            "high", "coalesce(lower, low) AS low", "lower IS NOT NULL AS moved"
        )
        # Small-star: connect each node's smaller neighbours to its minimum neighbour.
        min_neighbour_df = large_star_df.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        small_star_df = lookup_join(
            large_star_df, min_neighbour_df, ["high"], skewed_like=state_df
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        state_df, metrics = materialize_with_metrics(
            small_star_df.groupBy("high", "low").agg(F.max("moved").alias("moved")),
            moved=F.count_if("moved"),
        )
    return state_df.selectExpr("high AS node", "low AS component")
