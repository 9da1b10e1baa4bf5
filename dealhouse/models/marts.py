"""Marts: dimension and fact tables for reporting.

Opportunities and contacts can be heavily skewed towards a single account. When they are computed
rather than read from a stored table, pass their staged rows as ``skewed_like`` so that hot key
detection does not evaluate the plan a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealhouse.operators.skew import lookup_join

# Maps the staging change time and load time columns to their mart names.
MART_TIMESTAMP_COLUMNS = {
    "systemmodstamp": "source_last_modified_at",
    "extracted_at": "raw_extracted_at",
}
_TIMESTAMP_EXPRS = [
    f"{staging_col} AS {mart_col}"
    for staging_col, mart_col in MART_TIMESTAMP_COLUMNS.items()
]

# Opportunity columns in the fact table, following the two id columns and the account name.
OPPORTUNITY_FACT_COLUMNS = (
    "opportunity_name",
    "stage_name",
    "amount",
    "probability",
    "close_date",
    "opportunity_type",
    "is_closed",
    "is_won",
    "currency_iso_code",
)


def with_account_columns(
    df: DataFrame,
    row_key: str,
    accounts_df: DataFrame,
    columns: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join the given account columns, which are null for a null or unmatched account id."""
    lookup_df = accounts_df.select("account_id", *columns)
    return lookup_join(
        df, lookup_df, ["account_id"], row_key=row_key, skewed_like=skewed_like
    )


def build_account_dimension(accounts_df: DataFrame) -> DataFrame:
    """Build the account dimension from current accounts."""
    return accounts_df.selectExpr(
        "account_id",
        "account_name",
        "account_number",
        "account_type",
        "industry",
        "annual_revenue",
        "number_of_employees",
        "billing_city",
        "billing_state",
        "billing_country",
        "is_active",
        *_TIMESTAMP_EXPRS,
    )


def build_contact_dimension(
    contacts_df: DataFrame, accounts_df: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Build the contact dimension: current contacts with account name, type and industry."""
    account_columns = ["account_name", "account_type", "industry"]
    return with_account_columns(
        contacts_df, "contact_id", accounts_df, account_columns, skewed_like
    ).selectExpr(
        "contact_id",
        "account_id",
        *account_columns,
        "full_name",
        "email",
        "title",
        "department",
        "lead_source",
        "owner_id",
        *_TIMESTAMP_EXPRS,
    )


def build_opportunity_fact(
    opportunities_df: DataFrame,
    accounts_df: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Build the opportunity fact table: current opportunities with their account name."""
    enriched_df = with_account_columns(
        opportunities_df, "opportunity_id", accounts_df, ["account_name"], skewed_like
    )
    return enriched_df.selectExpr(
        "opportunity_id",
        "account_id",
        "account_name",
        *OPPORTUNITY_FACT_COLUMNS,
        *_TIMESTAMP_EXPRS,
    )
