"""Current state: the latest row for each record, and its version history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.functions.casts import TIMESTAMP
from dealhouse.functions.instants import instant
from dealhouse.models.staging import filter_not_deleted, build_staging_exprs
from dealhouse.operators.increments import timestamp_pushdown_filter
from dealhouse.operators.sizes import repartition_if_small
from dealhouse.operators.skew import lookup_join, apply_bloom_filter
from dealhouse.operators.versions import latest_per_key


def stage_with_tie_breaker(raw: DataFrame, entity: Entity) -> DataFrame:
    """Stage raw rows and add the ``tie_breaker`` column required by ``latest_first_ordering``.

    Rows from the same extract tie when their change times are equal but formatted differently, or
    are both unparseable. Hashing the raw string makes deduplication deterministic without reading
    any extra columns.
    """
    columns = [*build_staging_exprs(entity), "xxhash64(systemmodstamp) AS tie_breaker"]
    return (raw if raw.isStreaming else repartition_if_small(raw)).selectExpr(*columns)


def _timestamp_ordering() -> list[Column]:
    return [F.desc_nulls_last("systemmodstamp"), F.desc_nulls_first("extracted_at")]


def latest_first_ordering() -> list[Column]:
    """Return the descending sort order for versions: change time, load time, then tie-breaker."""
    return [*_timestamp_ordering(), F.desc("tie_breaker")]


def get_latest_staged_rows(
    df: DataFrame, key: str, among_ties: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest staged row per key, breaking ties by ``among_ties``, then by row hash."""
    return latest_per_key(
        df, [key], [*_timestamp_ordering(), *among_ties, F.expr("xxhash64(*)")]
    )


def get_current_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest non-deleted row per id, with all staging columns.

    Null ids are treated as one key. Soft-deleted rows are filtered out before deduplication, so a
    deleted record keeps its last non-deleted version.
    """
    staged_df = filter_not_deleted(stage_with_tie_breaker(raw, entity))
    return latest_per_key(staged_df, [entity.key], latest_first_ordering()).drop(
        "tie_breaker"
    )


def get_current_rows_from_extracts(landed_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute ``get_current_rows`` directly from landed extracts, without building the raw table.

    Only the latest extract of each id is used, so a deletion in that extract removes the record.
    Null ids are excluded.
    """
    staged_df = stage_with_tie_breaker(landed_df.filter("id IS NOT NULL"), entity)
    order = [
        F.desc("extracted_at"),
        F.expr("is_deleted IS TRUE"),
        *latest_first_ordering(),
    ]
    return filter_not_deleted(latest_per_key(staged_df, [entity.key], order)).drop(
        "tie_breaker"
    )


def to_current_state(latest_df: DataFrame, entity: Entity) -> DataFrame:
    """Project deduplicated rows to the current-state schema, with rank 1 as ``row_priority``."""
    return latest_df.selectExpr(*entity.state_columns, "1L AS row_priority")


def current_state(raw: DataFrame, entity: Entity) -> DataFrame:
    """Build an entity's current-state table as a full refresh."""
    return to_current_state(get_current_rows(raw, entity), entity)


def changed_since(raw: DataFrame, bound: datetime | None) -> DataFrame:
    """Return the raw rows changed at or after ``bound``.

    If ``bound`` is None, return all rows, including those without a change time.
    """
    if bound is None:
        return raw
    is_recent = TIMESTAMP("systemmodstamp") >= instant(bound)
    return raw.filter(timestamp_pushdown_filter("systemmodstamp", bound) & is_recent)


def standing_changes(landed_df: DataFrame, bound: datetime | None) -> DataFrame:
    """Return the rows from each id's latest extract that changed at or after ``bound``.

    Null ids are excluded. A Bloom filter narrows the search for the latest extract to ids that
    have a change at or after the bound.
    """
    landed_df = landed_df.filter("id IS NOT NULL")
    candidates_df = (
        landed_df
        if bound is None
        else apply_bloom_filter(landed_df, changed_since(landed_df, bound), ["id"])
    )
    latest_extract_df = candidates_df.groupBy("id").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    return lookup_join(
        changed_since(landed_df, bound),
        latest_extract_df,
        latest_extract_df.columns,
        "left_semi",
    )


def get_rows_to_merge(
    raw: DataFrame, entity: Entity, include_deleted: bool = False
) -> DataFrame:
    """Return the latest staged row per id, excluding null ids, which a merge can never match."""
    staged_df = stage_with_tie_breaker(raw.filter("id IS NOT NULL"), entity)
    candidates_df = staged_df if include_deleted else filter_not_deleted(staged_df)
    return latest_per_key(candidates_df, [entity.key], latest_first_ordering()).drop(
        "tie_breaker"
    )


def get_record_versions(raw: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by id and change time, keeping the most recently extracted row.

    Soft-deleted rows and rows with a null id or change time are filtered out first.
    """
    staged_df = filter_not_deleted(
        stage_with_tie_breaker(raw.filter("id IS NOT NULL"), entity)
    ).filter("systemmodstamp IS NOT NULL")
    return latest_per_key(
        staged_df, [entity.key, "systemmodstamp"], latest_first_ordering()
    ).drop("tie_breaker")
