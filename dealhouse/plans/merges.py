"""Batch merges into warehouse tables. Each merge is incremental, atomic and idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.functions.instants import instant
from dealhouse.models.current import (
    to_current_state,
    changed_since,
    get_latest_staged_rows,
    get_rows_to_merge,
)
from dealhouse.models.staging import filter_not_deleted, stage_raw
from dealhouse.operators.increments import get_max_change_time, get_merge_lower_bound
from dealhouse.operators.merge import align_columns, diff_schemas, upsert
from dealhouse.storage.scratch import held
from dealhouse.storage.tables import DailyTable, Table
from dealhouse.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


def merge_by_key(
    table: Table,
    batch_df: DataFrame,
    key: str,
    removed: DataFrame | None = None,
    sync_columns: bool = True,
    unique: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Evolve the table's schema to match the batch, then call ``Table.merge``.

    If ``sync_columns`` is false, a schema mismatch raises ``ValueError`` instead.
    """
    if table.exists() and any(schema_diff := diff_schemas(table.read(), batch_df)):
        if not sync_columns:
            raise ValueError(f"the batch does not fit {table.name}: {schema_diff}")
        log.warning("%s changes shape: %s", table.name, schema_diff)
        table.replace(align_columns(table.read(), batch_df), key)
    return table.merge(batch_df, key, removed, unique, skewed_like)


def upsert_raw(
    table: Table,
    batch_df: DataFrame,
    sync_columns: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Upsert an extracted batch into a raw table by id and return the updated table.

    Schema changes are rejected unless ``sync_columns`` is set, because a column dropped from a
    raw table cannot be rebuilt. See ``Table.replace`` for ``skewed_like``.
    """
    return merge_by_key(
        table, batch_df, "id", sync_columns=sync_columns, skewed_like=skewed_like
    )


def get_merge_start_time(
    table: Table, lookback: timedelta = timedelta(0)
) -> datetime | None:
    """Return the change-time lower bound for a current-state merge, or None if no table exists."""
    if not table.exists():
        return None
    df = table.read()
    # Use the last merged batch as a lower bound so the scan can skip nearly all older rows.
    if (recent_df := table.recent()) and (
        lower_bound := get_max_change_time(recent_df, "systemmodstamp")
    ):
        df = df.filter(F.col("systemmodstamp") >= instant(lower_bound))
    return get_merge_lower_bound(df, "systemmodstamp", lookback)


def merge_current_state(
    table: Table,
    raw_df: DataFrame,
    entity: Entity,
    lookback: timedelta = timedelta(0),
    apply_deletes: bool = False,
    since: Callable[[DataFrame, datetime | None], DataFrame] = changed_since,
) -> DataFrame:
    """Update a current-state table with the raw rows modified since its latest change time.

    Late-arriving rows more than ``lookback`` behind the table are missed until the next full build.
    Deleted records keep their last active row unless ``apply_deletes`` is set. To merge directly
    from an extract log instead of a raw table, pass ``standing_changes`` as ``since``.
    """
    changed_df = get_rows_to_merge(
        since(raw_df, get_merge_start_time(table, lookback)), entity, apply_deletes
    )
    if not apply_deletes:
        return merge_by_key(
            table, to_current_state(changed_df, entity), entity.key, unique=True
        )
    with held(changed_df.select(*entity.state_columns, "is_deleted")) as (batch_df, _):
        active_df = to_current_state(filter_not_deleted(batch_df), entity)
        return merge_by_key(
            table,
            active_df,
            entity.key,
            removed=batch_df.filter("is_deleted"),
            unique=True,
        )


def merge_with_deletes(
    warehouse: Warehouse, raw_df: DataFrame, entity: Entity
) -> DataFrame:
    """Merge inserts, updates and deletes arriving in any order, and return the active records.

    The ``latest_<table>`` table keeps tombstones so that a late-arriving older version cannot
    restore a deleted record. The ``live_<table>`` view filters out the tombstones.
    """
    table = warehouse.table(Layer.INTERMEDIATE, f"latest_{entity.table}")
    versions_df = stage_raw(raw_df.filter("id IS NOT NULL"), entity).select(
        *entity.state_columns, "is_deleted"
    )
    if table.exists():
        versions_df = versions_df.unionByName(
            align_columns(table.matching(versions_df, entity.key), versions_df)
        )
    latest_df = get_latest_staged_rows(
        versions_df, entity.key, among_ties=[F.desc_nulls_last("is_deleted")]
    )
    merge_by_key(table, latest_df, entity.key)
    return warehouse.publish_view(
        Layer.INTERMEDIATE,
        f"live_{entity.table}",
        f"SELECT * EXCEPT (is_deleted), 1L AS row_priority FROM {table.name}"
        " WHERE is_deleted IS NOT TRUE",
    )


def upsert_day(
    table: DailyTable, day: date, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert rows into a single date partition using null-safe key matching.

    Existing rows whose key is not in ``df`` are kept. No other partition is read or written.
    """
    if day in table.days():
        existing_df = table.read().filter(F.col(table.day_column) == day)
        existing_df, df = (
            input_df.withColumn("_key", F.struct(*keys))
            for input_df in (existing_df, df)
        )
        df = upsert(existing_df, df, ["_key"]).drop("_key")
    return table.replace_days(df)
