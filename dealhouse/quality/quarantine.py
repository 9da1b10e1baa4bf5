"""Quarantine rules that flag raw rows that would fail an error check.

Raw rows must come from ``Table.placed``, so that deduplication can keep exactly one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.casts import BOOLEAN, TIMESTAMP, MONEY
from dealhouse.operators.skew import lookup_join

REASON_COLUMN = "quarantine_reason"


def _is_not_deleted() -> Column:
    return ~BOOLEAN("isdeleted").eqNullSafe(True)


def _with_rank(raw: DataFrame) -> DataFrame:
    rank = F.struct(
        _is_not_deleted().alias("live"),
        TIMESTAMP("systemmodstamp").alias("changed_at"),
        F.xxhash64("systemmodstamp").alias("spelling"),
        "place",
    )
    return raw.withColumn("rank", rank)


def select_survivors(raw: DataFrame) -> DataFrame:
    """Select the row to keep for each duplicate ``id``: non-deleted first, then latest."""
    grouped_by_id = _with_rank(raw).filter("id IS NOT NULL").groupBy("id")
    survivors_df = grouped_by_id.agg(
        F.expr("max(rank) AS survivor"), F.expr("count(*) AS size")
    )
    return survivors_df.filter("size > 1").drop("size")


def _with_survivor(raw: DataFrame, kept: DataFrame) -> DataFrame:
    return lookup_join(_with_rank(raw), kept, ["id"], row_key="rank")


def _with_reason(
    raw: DataFrame, ranked_df: DataFrame, **failure_conditions: Column
) -> DataFrame:
    reason = F.when(F.col("id").isNull(), "null_id").when(
        F.expr("rank <> survivor"), "repeated_id"
    )
    for name, condition in failure_conditions.items():
        reason = reason.when(_is_not_deleted() & condition, name)
    return ranked_df.select(*raw.columns, reason.alias(REASON_COLUMN)).drop("place")


def screen_contacts(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Add the first matching ``quarantine_reason``, if any. ``kept`` is from ``select_survivors``."""
    return _with_reason(raw, _with_survivor(raw, kept))


def screen_accounts(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """Flag null or duplicate ids, and non-deleted accounts without a valid change timestamp."""
    ranked_df = _with_survivor(raw, kept)
    return _with_reason(raw, ranked_df, null_stamp=TIMESTAMP("systemmodstamp").isNull())


def screen_deals(
    raw: DataFrame, kept: DataFrame, screened_accounts: DataFrame
) -> DataFrame:
    """Flag null or duplicate ids and, for non-deleted opportunities, negative amounts or orphans."""
    valid_accounts_df = screened_accounts.filter(
        F.col(REASON_COLUMN).isNull() & _is_not_deleted()
    )
    account_keys_df = valid_accounts_df.selectExpr(
        "id AS accountid", "true AS has_account"
    )
    joined_df = lookup_join(
        _with_survivor(raw, kept),
        account_keys_df,
        ["accountid"],
        row_key="rank",
        skewed_like=raw,
    )
    return _with_reason(
        raw,
        joined_df,
        negative_amount=MONEY("amount") < 0,
        orphan=F.expr("accountid IS NOT NULL AND has_account IS NULL"),
    )
