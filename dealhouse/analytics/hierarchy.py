"""Account hierarchy reports, based on the ``parent_account_id`` of current accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dealhouse.analytics.sales import compute_open_totals
from dealhouse.functions.deals import OPEN_MEASURES
from dealhouse.operators.graphs import find_roots, sum_subtrees


def _build_account_nodes(accounts: DataFrame) -> DataFrame:
    valid_accounts = accounts.filter("account_id IS NOT NULL")
    return valid_accounts.selectExpr(
        "account_id AS node", "parent_account_id AS parent"
    )


def resolve_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Return each account's root account and its depth in the hierarchy.

    ``status`` is ``rooted``, ``broken`` if the root references a parent that does not exist, or
    ``cycle`` if the parent chain never reaches a root.
    """
    return find_roots(_build_account_nodes(accounts)).selectExpr(
        "node AS account_id",
        "root AS root_id",
        "depth",
        "CASE WHEN root IS NULL THEN 'cycle' WHEN broken THEN 'broken' ELSE 'rooted' END AS status",
    )


def aggregate_open_by_hierarchy(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Roll up open totals for each account, including its subsidiaries at any depth."""
    account_totals = compute_open_totals(deals, "account_id").withColumnRenamed(
        "account_id", "node"
    )
    nodes = (
        _build_account_nodes(accounts)
        .join(account_totals, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1L AS family_size",
            *(f"coalesce({name}, 0) AS {name}" for name in OPEN_MEASURES),
        )
    )
    subtree_totals = sum_subtrees(nodes, ["family_size", *OPEN_MEASURES])
    return subtree_totals.withColumnRenamed("node", "account_id")
