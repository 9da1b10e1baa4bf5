"""Opportunity history maintenance: daily snapshots, backfill and retention."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.models.catalog import HISTORY, get_history_table
from dealhouse.models.history import (
    GRAIN,
    TRACKED_COLUMNS,
    get_expired_days,
    reconstruct_history,
    build_snapshot,
)
from dealhouse.operators.versions import latest_per_key
from dealhouse.plans.merges import upsert_day
from dealhouse.quality.checks import find_duplicate_keys
from dealhouse.session import create_small_df
from dealhouse.sources.archive import SCHEMAS
from dealhouse.storage.warehouse import Warehouse


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the history with key columns first. The result is empty before the first snapshot."""
    table = get_history_table(warehouse)
    if not table.exists():
        return create_small_df(warehouse.spark, [], SCHEMAS[HISTORY])
    return table.read().select(*GRAIN, *TRACKED_COLUMNS, "source_last_modified_at")


def add_snapshot(warehouse: Warehouse, fact_df: DataFrame, snapshot_date: date) -> None:
    """Write a snapshot of every opportunity for ``snapshot_date``.

    A rerun for the same date upserts by opportunity, so one that has since been removed from the
    fact table keeps its row.
    """
    upsert_day(
        get_history_table(warehouse),
        snapshot_date,
        build_snapshot(fact_df, snapshot_date),
        ["opportunity_id"],
    )


def backfill(warehouse: Warehouse, landed_df: DataFrame) -> None:
    """Rebuild and overwrite the history partitions for dates with opportunity extracts."""
    get_history_table(warehouse).replace_days(reconstruct_history(landed_df))


def apply_retention(
    warehouse: Warehouse, daily_retention: timedelta = timedelta(days=7)
) -> list[date]:
    """Keep recent snapshots and the last one of each earlier week; return the dropped dates."""
    table = get_history_table(warehouse)
    expired_days = get_expired_days(table.days(), daily_retention)
    table.drop_days(expired_days)
    return expired_days


def deduplicate_snapshots(warehouse: Warehouse) -> list[date]:
    """Keep the latest row per opportunity and date, and return the affected dates.

    Only partitions that contain duplicates are rewritten.
    """
    table = get_history_table(warehouse)
    history_df = read_history(warehouse)
    duplicate_days_df = find_duplicate_keys(history_df, GRAIN).agg(
        F.sort_array(F.collect_set("snapshot_date"))
    )
    days = duplicate_days_df.first()[0]
    if days:
        latest_first = [
            F.desc_nulls_last(name)
            for name in ("source_last_modified_at", *TRACKED_COLUMNS)
        ]
        affected_df = history_df.filter(F.col("snapshot_date").isin(days))
        table.replace_days(latest_per_key(affected_df, GRAIN, latest_first))
    return days
