"""Look up the nine models by name, read from a warehouse or derived on the fly from an archive."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cache

from pyspark.sql import DataFrame

from dealhouse.entities import ENTITIES, Entity
from dealhouse.models.current import current_state
from dealhouse.models.marts import (
    MART_TIMESTAMP_COLUMNS,
    build_account_dimension,
    build_opportunity_fact,
)
from dealhouse.models.staging import stage_raw, build_staging_exprs
from dealhouse.session import run_concurrently
from dealhouse.sources.archive import Archive
from dealhouse.storage.scratch import materialize
from dealhouse.storage.tables import DailyTable
from dealhouse.storage.warehouse import Layer, Warehouse

DIMENSION = "dim_accounts"
FACT = "fact_opportunities"
HISTORY = "opportunity_snapshots"

LAYERS = {
    **{entity.staging_model: Layer.STAGING for entity in ENTITIES},
    **{entity.current_model: Layer.INTERMEDIATE for entity in ENTITIES},
    **dict.fromkeys((DIMENSION, FACT, HISTORY), Layer.MARTS),
}

# Maps a model name in LAYERS, or a raw table name such as "accounts", to its DataFrame.
type Models = Callable[[str], DataFrame]


def publish_staging(warehouse: Warehouse, entity: Entity, relation: str) -> DataFrame:
    """Publish an entity's staging view over a raw table or view."""
    query = f"SELECT {', '.join(build_staging_exprs(entity))} FROM {relation}"
    return warehouse.publish_view(Layer.STAGING, entity.staging_model, query)


def get_history_table(warehouse: Warehouse) -> DailyTable:
    """Return the table of daily opportunity snapshots."""
    return warehouse.daily_table(Layer.MARTS, HISTORY, "snapshot_date")


def load_stored_models(warehouse: Warehouse) -> Models:
    """Return a lookup for the latest published models in a warehouse.

    Views exist only in the catalog. If a staging view is missing, it is derived from the raw table.
    """
    staging_entities = {entity.staging_model: entity for entity in ENTITIES}

    def read_model(name: str) -> DataFrame:
        if name == HISTORY:
            return get_history_table(warehouse).read()
        if name not in staging_entities:
            return warehouse.table(LAYERS.get(name, Layer.RAW), name).read()
        view = warehouse.name_of(Layer.STAGING, name)
        if warehouse.spark.catalog.tableExists(view):
            return warehouse.spark.table(view)
        return stage_raw(
            read_model(staging_entities[name].table), staging_entities[name]
        )

    return read_model


def derive_models(archive: Archive) -> Models:
    """Return a lookup for models derived lazily from a full archive, plus its stored history."""

    @cache
    def derive(name: str) -> DataFrame:
        for entity in ENTITIES:
            if name == entity.table:
                return archive.landed(entity)
            if name == entity.staging_model:
                return stage_raw(derive(entity.table), entity)
            if name == entity.current_model:
                return current_state(derive(entity.table), entity)
        if name == DIMENSION:
            return build_account_dimension(derive("current_accounts"))
        if name == FACT:
            opportunities = derive("current_opportunities")
            staged = derive("stage_opportunities")
            return build_opportunity_fact(
                opportunities, derive(DIMENSION), skewed_like=staged
            )
        if name == HISTORY:
            return archive.history()
        raise KeyError(name)

    return derive


def derive_projected_models(
    archive: Archive, columns: Collection[str], entities: Sequence[Entity] = ENTITIES
) -> Models:
    """Like ``derive_models``, but for repeated reads of the current-state key and ``columns``.

    The projection is materialized once per entity in the shared directory. The dimension and fact
    have the same rows as their current-state tables, so they are served from the same projections.
    """
    get_model = derive_models(archive)

    def materialize_projection(entity: Entity) -> tuple[str, DataFrame]:
        selected = [
            name
            for name in entity.state_columns
            if name == entity.key or name in columns
        ]
        return entity.current_model, materialize(
            get_model(entity.current_model).select(selected)
        )

    projections = dict(
        run_concurrently(archive.spark, materialize_projection, entities)
    )
    for mart, state_model in (
        (DIMENSION, "current_accounts"),
        (FACT, "current_opportunities"),
    ):
        if state_model in projections:
            projections[mart] = projections[state_model].withColumnsRenamed(
                MART_TIMESTAMP_COLUMNS
            )
    return lambda name: projections[name] if name in projections else get_model(name)
