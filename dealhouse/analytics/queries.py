"""Predefined reports, each computed directly from the full archive in ``folder``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealhouse.analytics import (
    accounts,
    conversion,
    duplicates,
    hierarchy,
    lifecycle,
    sales,
    trends,
)
from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY
from dealhouse.functions.instants import to_utc_date
from dealhouse.models.catalog import FACT, derive_models
from dealhouse.models.current import get_current_rows
from dealhouse.models.staging import union_raw_records, stage_raw
from dealhouse.sources.archive import AS_OF, Archive
from dealhouse.storage.scratch import materialize

TODAY = to_utc_date(AS_OF)

# The dashboard defaults to qualified deals with active customers and prospects in core industries.
DEFAULT_FILTERS = accounts.DealFilters(
    closing_from=date(2024, 1, 1),
    closing_until=date(2024, 4, 30),
    industries=("Technology", "Manufacturing", "Retail", "Banking"),
    account_types=("Customer - Direct", "Customer - Channel", "Prospect"),
    stages=(
        "Qualification",
        "Needs Analysis",
        "Value Proposition",
        "Proposal/Price Quote",
        "Negotiation/Review",
    ),
    active=True,
)


def _load_current_deals(spark: SparkSession, folder: str) -> DataFrame:
    return get_current_rows(Archive(spark, folder).landed(OPPORTUNITY), OPPORTUNITY)


def _load_staged_deals(spark: SparkSession, folder: str) -> DataFrame:
    return stage_raw(Archive(spark, folder).landed(OPPORTUNITY), OPPORTUNITY)


def _load_current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return get_current_rows(Archive(spark, folder).landed(ACCOUNT), ACCOUNT)


def _load_current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return get_current_rows(Archive(spark, folder).landed(CONTACT), CONTACT)


def deal_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return headline KPIs: deal count, open and weighted amount, win rate and average deal size."""
    return sales.compute_headline_metrics(_load_current_deals(spark, folder))


def stage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, amount and share of current deals in each stage."""
    return sales.compute_stage_shares(_load_current_deals(spark, folder))


def close_date_buckets(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Bucket open deals by close date: within 30, 60 or 90 days, later, overdue or undated."""
    return sales.aggregate_open_by_due_date(_load_current_deals(spark, folder), today)


def forecast_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability-weighted forecast of open deals per close month."""
    return sales.compute_open_totals(
        _load_current_deals(spark, folder), sales.close_month()
    )


def likely_to_close(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return high-probability open deals that are due to close soon."""
    return sales.get_deals_closing_soon(
        derive_models(Archive(spark, folder))(FACT), today
    )


def owner_scorecard(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Summarize each owner's open, overdue and won deals."""
    return sales.rank_owners(_load_current_deals(spark, folder), today)


def open_deals_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and weighted deal amount per account industry."""
    return accounts.aggregate_open_by_account(
        _load_current_deals(spark, folder),
        _load_current_accounts(spark, folder),
        "industry",
    )


def open_deals_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open and weighted deal amount per account type."""
    return accounts.aggregate_open_by_account(
        _load_current_deals(spark, folder),
        _load_current_accounts(spark, folder),
        "account_type",
    )


def open_deals_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open deal amount by billing country, state and city, with subtotals."""
    return accounts.aggregate_open_by_geography(
        _load_current_deals(spark, folder), _load_current_accounts(spark, folder)
    )


def top_accounts(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the accounts with the largest open deal amount."""
    return accounts.get_top_accounts(
        _load_current_deals(spark, folder), _load_current_accounts(spark, folder), count
    )


def open_opportunities(
    spark: SparkSession, folder: str, filters: accounts.DealFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the open deals that match the dashboard filters."""
    return accounts.filter_open_deals(
        _load_current_deals(spark, folder),
        _load_current_accounts(spark, folder),
        filters,
        _load_staged_deals(spark, folder),
    )


def dashboard_filter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return open totals for every combination of dashboard filters."""
    return accounts.build_filter_cube(
        _load_current_deals(spark, folder), _load_current_accounts(spark, folder)
    )


def account_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per account, combining account, contact and deal data."""
    return accounts.summarize_accounts(
        _load_current_accounts(spark, folder),
        _load_current_contacts(spark, folder),
        _load_current_deals(spark, folder),
    )


def account_ultimate_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's root account and depth, flagging missing parents and cycles."""
    return hierarchy.resolve_ultimate_parents(_load_current_accounts(spark, folder))


def account_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up open deals through the account hierarchy."""
    return hierarchy.aggregate_open_by_hierarchy(
        _load_current_accounts(spark, folder), _load_current_deals(spark, folder)
    )


def contact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate contacts that represent the same person under different ids."""
    return duplicates.find_duplicate_contact_groups(
        _load_current_contacts(spark, folder)
    )


def open_amount_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily open and weighted amount, with the change since the previous snapshot."""
    return trends.compute_daily_open_totals(Archive(spark, folder).history())


def stage_mix_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stage's share of deal count and amount per snapshot date."""
    return trends.compute_daily_stage_shares(Archive(spark, folder).history())


def biggest_movers(spark: SparkSession, folder: str, per_day: int = 10) -> DataFrame:
    """Return the deals with the largest amount changes on each snapshot date."""
    return trends.get_largest_amount_changes(Archive(spark, folder).history(), per_day)


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stage transitions between consecutive snapshots."""
    return trends.summarize_stage_transitions(Archive(spark, folder).history())


def open_amount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the daily change in open amount by new, repriced, won, lost and removed deals."""
    return trends.compute_daily_bridge(Archive(spark, folder).history())


def close_date_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the frequency and size of close date changes on open deals, by stage."""
    return trends.summarize_close_date_slippage(Archive(spark, folder).history())


def win_rate_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stage's win rate over currently closed deals with a snapshot in that stage."""
    return conversion.compute_stage_win_rates(
        Archive(spark, folder).history(), _load_current_deals(spark, folder)
    )


def stage_adjusted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly forecasts based on observed win rates and on entered probabilities."""
    # Materialize deals, which are read twice: closed ones for rates, open ones for the forecast.
    columns = [
        "stage_name",
        "amount",
        "probability",
        "close_date",
        "is_closed",
        "is_won",
    ]
    deals = materialize(
        _load_current_deals(spark, folder).select("opportunity_id", *columns)
    )
    return conversion.compute_adjusted_forecast(Archive(spark, folder).history(), deals)


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare entered probabilities with actual deal outcomes."""
    return conversion.compute_calibration(
        Archive(spark, folder).history(), _load_current_deals(spark, folder)
    )


def stage_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stage's eventual win probability from observed stage transitions."""
    return conversion.compute_eventual_win_probabilities(
        Archive(spark, folder).history()
    )


def stage_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time deals spend in each stage."""
    return lifecycle.summarize_dwell_times(Archive(spark, folder).landed(OPPORTUNITY))


def post_close_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Find edits to already closed deals, which restate reported results."""
    return lifecycle.find_post_close_edits(Archive(spark, folder).landed(OPPORTUNITY))
