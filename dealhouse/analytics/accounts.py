"""Deal reports broken down by account. ``accounts`` is the dimension or the current-state table.

Deals are pre-aggregated by account so that each side of the join has one row per account. This
avoids join skew from accounts that hold a large share of all deals.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.analytics.sales import compute_open_totals
from dealhouse.functions.deals import (
    OPEN_MEASURES,
    is_open,
    is_won,
    open_measures,
    sum_open_measures,
    total,
)
from dealhouse.operators.skew import lookup_join

_GEO_COLUMNS = ("billing_country", "billing_state", "billing_city")
_ACCOUNT_FILTER_COLUMNS = ("industry", "account_type", "is_active")


def aggregate_open_by_account(
    deals: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Aggregate open deals by account ``columns``. Deals with no account are grouped under null."""
    account_attrs = accounts.select("account_id", *columns)
    account_totals = compute_open_totals(deals, "account_id").join(
        account_attrs, "account_id", "left"
    )
    return account_totals.groupBy(*columns).agg(*sum_open_measures())


def aggregate_open_by_geography(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up open deals to each ``geo_level``: billing city, state, country and grand total."""
    geo_level = F.expr("""
        CASE WHEN grouping(billing_country) = 1 THEN 'total'
             WHEN grouping(billing_state) = 1 THEN 'country'
             WHEN grouping(billing_city) = 1 THEN 'state'
             ELSE 'city' END AS geo_level
        """)
    city_totals = aggregate_open_by_account(deals, accounts, *_GEO_COLUMNS)
    geo_rollup = city_totals.rollup(*_GEO_COLUMNS).agg(geo_level, *sum_open_measures())
    return geo_rollup.select("geo_level", *_GEO_COLUMNS, *OPEN_MEASURES)


def get_top_accounts(
    deals: DataFrame, accounts: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top ``count`` accounts by open amount, breaking ties by ascending id."""
    sort_cols = [F.desc("open_amount"), "account_id"]
    account_names = accounts.select("account_id", "account_name")
    top_accounts = (
        compute_open_totals(deals, "account_id")
        .join(account_names, "account_id")
        .orderBy(*sort_cols)
        .limit(count)
    )
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("account_rank")
    return top_accounts.select(rank, "account_id", "account_name", *OPEN_MEASURES)


@dataclass(frozen=True)
class DealFilters:
    """Dashboard filters. None disables a filter; an enabled filter excludes null values."""

    closing_from: date | None = None
    closing_until: date | None = None
    industries: Collection[str] | None = None
    account_types: Collection[str] | None = None
    stages: Collection[str] | None = None
    active: bool | None = None


def _filter_by_allowed_values(df: DataFrame, **allowed: Collection | None) -> DataFrame:
    for column, values in allowed.items():
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def filter_open_deals(
    deals: DataFrame,
    accounts: DataFrame,
    filters: DealFilters = DealFilters(),
    skew_reference: DataFrame | None = None,
) -> DataFrame:
    """Return open deals with their account details, applying all filters before the join."""
    filtered_deals = _filter_by_allowed_values(
        deals.filter(is_open()).drop("account_name"), stage_name=filters.stages
    )
    if filters.closing_from:
        filtered_deals = filtered_deals.filter(
            F.col("close_date") >= filters.closing_from
        )
    if filters.closing_until:
        filtered_deals = filtered_deals.filter(
            F.col("close_date") <= filters.closing_until
        )
    account_filters = {
        "industry": filters.industries,
        "account_type": filters.account_types,
        "is_active": None if filters.active is None else [filters.active],
    }
    account_cols = ["account_id", "account_name", "industry", "account_type"]
    joined = lookup_join(
        filtered_deals,
        _filter_by_allowed_values(accounts, **account_filters).select(account_cols),
        ["account_id"],
        (
            "left"
            if all(values is None for values in account_filters.values())
            else "inner"
        ),
        row_key="opportunity_id",
        skewed_like=skew_reference,
    )
    deal_cols = ["stage_name", "amount", "probability", "close_date"]
    return joined.select(
        "opportunity_id", "opportunity_name", *account_cols, *deal_cols
    )


def build_filter_cube(deals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute open totals and exact account counts for every combination of dashboard filters.

    ``all_mask`` is a bitmask of the unfiltered dimensions: industry 8, account type 4, active 2
    and stage 1.

    Stage is the only dimension on which an account can span several cells. Accounts are therefore
    counted once per stage when stage is filtered, and only in their first stage otherwise. Both
    counts are additive, so the cube runs on pre-aggregated cells and avoids 16 distinct counts.
    """
    dimensions = [*_ACCOUNT_FILTER_COLUMNS, "stage_name"]
    is_first = (
        F.row_number().over(Window.partitionBy("account_id").orderBy("stage_name")) == 1
    )
    account_attrs = accounts.selectExpr(
        "account_id", *_ACCOUNT_FILTER_COLUMNS, "true AS found"
    )
    base_cells = (
        compute_open_totals(deals, "account_id", "stage_name")
        .withColumn("is_first", is_first)
        .join(account_attrs, "account_id", "left")
        .groupBy(*dimensions)
        .agg(
            *sum_open_measures(),
            F.expr("count_if(found) AS in_stage"),
            F.expr("count_if(found AND is_first) AS in_first_stage"),
        )
    )
    cube = base_cells.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("all_mask"),
        *sum_open_measures(),
        F.expr(
            "if(grouping(stage_name) = 1, sum(in_first_stage), sum(in_stage)) AS account_count"
        ),
    )
    return cube.select("all_mask", *dimensions, *OPEN_MEASURES, "account_count")


def summarize_accounts(
    accounts: DataFrame, contacts: DataFrame, deals: DataFrame
) -> DataFrame:
    """Summarize each account's contacts, deals, wins and last update from current-state tables."""
    contact_stats = contacts.groupBy("account_id").agg(
        F.expr("count(*) AS contact_count"),
        F.expr("max(systemmodstamp) AS contact_changed"),
    )
    deal_stats = deals.groupBy("account_id").agg(
        F.expr("count(*) AS deal_count"),
        *open_measures(is_open()),
        total("amount", is_won()).alias("won_amount"),
        F.expr("max(systemmodstamp) AS deal_changed"),
    )
    metric_cols = ["contact_count", "deal_count", *OPEN_MEASURES, "won_amount"]
    return (
        accounts.filter("account_id IS NOT NULL")
        .join(contact_stats, "account_id", "left")
        .join(deal_stats, "account_id", "left")
        .selectExpr(
            "account_id",
            "account_name",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_cols),
            "greatest(systemmodstamp, contact_changed, deal_changed) AS last_changed_at",
        )
    )
