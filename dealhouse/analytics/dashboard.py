"""Registry of sales dashboard reports, built on the models published by a refresh."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from dealhouse.analytics import (
    accounts,
    conversion,
    duplicates,
    hierarchy,
    sales,
    trends,
)
from dealhouse.entities import ACCOUNT, CONTACT, OPPORTUNITY
from dealhouse.models.catalog import DIMENSION, FACT, HISTORY, Models

_ACCOUNTS = ACCOUNT.current_model
_CONTACTS = CONTACT.current_model
_DEALS = OPPORTUNITY.current_model

# Each report takes the models and today's date.
REPORTS: dict[str, Callable[[Models, date], DataFrame]] = {
    "headline": lambda m, _: sales.compute_headline_metrics(m(FACT)),
    "stages": lambda m, _: sales.compute_stage_shares(m(FACT)),
    "due-dates": lambda m, today: sales.aggregate_open_by_due_date(m(FACT), today),
    "forecast": lambda m, _: sales.compute_open_totals(m(FACT), sales.close_month()),
    "closing-soon": lambda m, today: sales.get_deals_closing_soon(m(FACT), today),
    "owners": lambda m, today: sales.rank_owners(m(_DEALS), today),
    "industries": lambda m, _: accounts.aggregate_open_by_account(
        m(FACT), m(DIMENSION), "industry"
    ),
    "account-types": lambda m, _: accounts.aggregate_open_by_account(
        m(FACT), m(DIMENSION), "account_type"
    ),
    "places": lambda m, _: accounts.aggregate_open_by_geography(m(FACT), m(DIMENSION)),
    "top-accounts": lambda m, _: accounts.get_top_accounts(m(FACT), m(DIMENSION)),
    "open-deals": lambda m, _: accounts.filter_open_deals(m(FACT), m(DIMENSION)),
    "filter-totals": lambda m, _: accounts.build_filter_cube(m(FACT), m(DIMENSION)),
    "accounts": lambda m, _: accounts.summarize_accounts(
        m(_ACCOUNTS), m(_CONTACTS), m(_DEALS)
    ),
    "ultimate-parents": lambda m, _: hierarchy.resolve_ultimate_parents(m(_ACCOUNTS)),
    "families": lambda m, _: hierarchy.aggregate_open_by_hierarchy(
        m(_ACCOUNTS), m(FACT)
    ),
    "duplicate-contacts": lambda m, _: duplicates.find_duplicate_contact_groups(
        m(_CONTACTS)
    ),
    "trend": lambda m, _: trends.compute_daily_open_totals(m(HISTORY)),
    "stage-mix": lambda m, _: trends.compute_daily_stage_shares(m(HISTORY)),
    "movers": lambda m, _: trends.get_largest_amount_changes(m(HISTORY)),
    "stage-moves": lambda m, _: trends.summarize_stage_transitions(m(HISTORY)),
    "bridge": lambda m, _: trends.compute_daily_bridge(m(HISTORY)),
    "slippage": lambda m, _: trends.summarize_close_date_slippage(m(HISTORY)),
    "win-rates": lambda m, _: conversion.compute_stage_win_rates(m(HISTORY), m(FACT)),
    "win-chances": lambda m, _: conversion.compute_eventual_win_probabilities(
        m(HISTORY)
    ),
    "calibration": lambda m, _: conversion.compute_calibration(m(HISTORY), m(FACT)),
    "adjusted-forecast": lambda m, _: conversion.compute_adjusted_forecast(
        m(HISTORY), m(FACT)
    ),
}
