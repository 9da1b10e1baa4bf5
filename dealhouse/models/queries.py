"""Standalone queries that each build one model from the full archive in ``folder``.

Queries that publish a model create it in a new sandbox warehouse and return its DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.functions import casts
from dealhouse.functions.instants import format_utc_timestamp
from dealhouse.models.catalog import (
    DIMENSION,
    FACT,
    LAYERS,
    derive_models,
    publish_staging,
)
from dealhouse.models.current import (
    stage_with_tie_breaker,
    changed_since,
    latest_first_ordering,
)
from dealhouse.models.marts import build_contact_dimension
from dealhouse.models.staging import union_raw_records, filter_not_deleted, stage_raw
from dealhouse.operators import versions
from dealhouse.operators.increments import get_merge_lower_bound
from dealhouse.sources.archive import RUN_TIMES, Archive
from dealhouse.storage.warehouse import Layer, Warehouse


def _publish_view(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.sandbox(spark)
    raw_table = warehouse.table(Layer.RAW, entity.table)
    raw_table.adopt(Archive(spark, folder).landed_path(entity), entity.raw_schema)
    return publish_staging(warehouse, entity, raw_table.name)


def _publish_table(spark: SparkSession, folder: str, model: str) -> DataFrame:
    model_df = derive_models(Archive(spark, folder))(model)
    return Warehouse.sandbox(spark).table(LAYERS[model], model).replace(model_df)


def stage_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the account staging view, with columns renamed and cast."""
    return _publish_view(spark, folder, ACCOUNT)


def stage_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the contact staging view, with columns renamed and cast."""
    return _publish_view(spark, folder, CONTACT)


def stage_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the opportunity staging view, with columns renamed and cast."""
    return _publish_view(spark, folder, OPPORTUNITY)


def current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest non-deleted version of each account."""
    return _publish_table(spark, folder, ACCOUNT.current_model)


def current_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest non-deleted version of each contact."""
    return _publish_table(spark, folder, CONTACT.current_model)


def current_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the latest non-deleted version of each opportunity, including late updates."""
    return _publish_table(spark, folder, OPPORTUNITY.current_model)


def dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the account dimension."""
    return _publish_table(spark, folder, DIMENSION)


def fact_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the opportunity fact table: current opportunities with their account name."""
    return _publish_table(spark, folder, FACT)


def dim_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the contact dimension: current contacts with account name, type and industry."""
    get_model = derive_models(Archive(spark, folder))
    dimension_df = build_contact_dimension(
        get_model(CONTACT.current_model),
        get_model(DIMENSION),
        get_model(CONTACT.staging_model),
    )
    return (
        Warehouse.sandbox(spark)
        .table(Layer.MARTS, "dim_contacts")
        .replace(dimension_df)
    )


def filter_soft_deleted(
    spark: SparkSession, folder: str, entity: Entity = CONTACT
) -> DataFrame:
    """Return an entity's staged rows, excluding soft-deleted ones."""
    return filter_not_deleted(stage_raw(Archive(spark, folder).landed(entity), entity))


def latest_per_key(
    spark: SparkSession, folder: str, entity: Entity = OPPORTUNITY
) -> DataFrame:
    """Return the latest staged row for each record, even if it is soft-deleted."""
    staged_df = stage_with_tie_breaker(Archive(spark, folder).landed(entity), entity)
    return versions.latest_per_key(
        staged_df, [entity.key], latest_first_ordering()
    ).drop("tie_breaker")


def changed_since_target(
    spark: SparkSession, folder: str, built_at: datetime = RUN_TIMES[0]
) -> DataFrame:
    """Return the non-deleted opportunity rows that an incremental merge would consider.

    The merge target is built from the extracts before ``built_at``.
    """
    archive = Archive(spark, folder)
    target_df = filter_not_deleted(
        stage_raw(archive.landed(OPPORTUNITY, end=built_at), OPPORTUNITY)
    )
    changed_df = changed_since(
        archive.landed(OPPORTUNITY), get_merge_lower_bound(target_df, "systemmodstamp")
    )
    return filter_not_deleted(stage_raw(changed_df, OPPORTUNITY))


def normalize_timestamps_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed change time as source text, a timestamp and a whole-second UTC string."""
    archive = Archive(spark, folder)
    return union_raw_records(
        {entity: archive.landed(entity) for entity in ENTITIES}
    ).select(
        "sf_object",
        "id",
        "source_text",
        "changed_at",
        format_utc_timestamp("changed_at").alias("utc_text"),
    )


def _cast_landed_columns(
    spark: SparkSession, folder: str, entity: Entity, *cast_rules: casts.CastRule
) -> DataFrame:
    rules_by_column = {
        a.raw_column: a.text_type
        for a in entity.attributes
        if a.text_type in cast_rules
    }
    landed_df = Archive(spark, folder).landed(entity)
    return casts.cast_columns(
        landed_df.select("id", "extracted_at", *rules_by_column), rules_by_column
    )


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the amount and probability of landed opportunity rows to decimals."""
    return _cast_landed_columns(spark, folder, OPPORTUNITY, casts.MONEY, casts.PERCENT)


def cast_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the employee and location counts of landed account rows to integers."""
    return _cast_landed_columns(spark, folder, ACCOUNT, casts.INTEGER)


def cast_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the flags of landed opportunity rows to booleans."""
    return _cast_landed_columns(spark, folder, OPPORTUNITY, casts.BOOLEAN)


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the close date of landed opportunity rows to a date."""
    return _cast_landed_columns(spark, folder, OPPORTUNITY, casts.DATE)


def cast_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the created, last modified and change times of landed contact rows to timestamps."""
    return _cast_landed_columns(spark, folder, CONTACT, casts.TIMESTAMP)
