"""Restore a warehouse from an archive so that jobs can resume from the archived state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from dealhouse.entities import ENTITIES, Entity
from dealhouse.models.catalog import get_history_table
from dealhouse.plans.merges import upsert_raw
from dealhouse.session import run_concurrently
from dealhouse.sources.archive import Archive, get_upserted_rows
from dealhouse.storage.progress import markers_table, watermarks_table
from dealhouse.storage.warehouse import Layer, Warehouse


def upsert_extracts(
    archive: Archive,
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    start: datetime | None = None,
    end: datetime | None = None,
    with_null_ids: bool = True,
) -> None:
    """Upsert the extracts from ``start`` up to ``end`` into the raw tables.

    A backlog is first reduced to the rows that would remain after its last extract, so each table
    needs only one merge regardless of the number of extracts.
    """

    def upsert_entity(entity: Entity) -> None:
        landed_df = archive.landed(entity, start, end)
        # When excluding null ids, filter them first so that they are not mistaken for a hot key.
        source_df = landed_df if with_null_ids else landed_df.filter("id IS NOT NULL")
        table = warehouse.table(Layer.RAW, entity.table)
        upsert_raw(table, get_upserted_rows(source_df), skewed_like=source_df)

    run_concurrently(warehouse.spark, upsert_entity, entities)


def register_landed_as_raw(archive: Archive, warehouse: Warehouse) -> None:
    """Register the archive's landed data as the raw tables without copying it."""
    for entity in ENTITIES:
        raw_table = warehouse.table(Layer.RAW, entity.table)
        raw_table.adopt(archive.landed_path(entity), entity.raw_schema)


def restore_watermarks(archive: Archive, warehouse: Warehouse) -> None:
    """Restore the extraction watermarks from the archive."""
    watermarks_table(warehouse).table.replace(archive.table("extract_watermarks"))


def restore_markers(archive: Archive, warehouse: Warehouse) -> None:
    """Restore the refresh markers from the archive."""
    markers_table(warehouse).table.replace(archive.table("transform_markers"))


def restore_history(archive: Archive, warehouse: Warehouse) -> None:
    """Restore the daily partitions of the opportunity history from the archive."""
    get_history_table(warehouse).replace_days(archive.history())
