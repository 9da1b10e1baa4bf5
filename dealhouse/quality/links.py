"""Referential integrity of the account foreign keys that no error check covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.models.catalog import Models
from dealhouse.operators.skew import lookup_join


def find_optional_key_orphans(models: Models) -> DataFrame:
    """Return contacts whose account, and accounts whose parent, is not a current account.

    ``reason`` is ``deleted`` for a deleted account and ``unknown`` for one never extracted.
    """

    def get_foreign_keys(contact_model: str, account_model: str) -> DataFrame:
        contact_refs_df = models(contact_model).selectExpr(
            "'contact_account'", "contact_id", "account_id"
        )
        parent_refs_df = models(account_model).selectExpr(
            "'account_parent'", "account_id", "parent_account_id"
        )
        refs_df = contact_refs_df.union(parent_refs_df).toDF(
            "link", "record_id", "target_id"
        )
        return refs_df.filter("target_id IS NOT NULL")

    # An account is current if it has at least one non-deleted row.
    grouped_accounts = models("stage_accounts").groupBy(
        F.col("account_id").alias("target_id")
    )
    account_status_df = grouped_accounts.agg(
        F.expr("bool_or(is_deleted IS NOT TRUE) AS is_current")
    )
    joined_df = lookup_join(
        get_foreign_keys("current_contacts", "current_accounts"),
        account_status_df,
        ["target_id"],
        row_key="record_id",
        skewed_like=get_foreign_keys("stage_contacts", "stage_accounts"),
    )
    return joined_df.filter("is_current IS NOT TRUE").selectExpr(
        "link",
        "record_id",
        "target_id",
        "if(is_current IS NULL, 'unknown', 'deleted') AS reason",
    )
