"""Predefined source queries that run against the archive in ``folder``."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.functions.casts import TIMESTAMP
from dealhouse.functions.instants import from_micros
from dealhouse.operators.increments import (
    WATERMARK_OVERLAP,
    is_text_after,
    get_extract_lower_bound,
)
from dealhouse.operators.ordering import with_row_number
from dealhouse.session import run_concurrently
from dealhouse.sources import pages
from dealhouse.sources.archive import AS_OF, Archive
from dealhouse.sources.database import Database
from dealhouse.sources.fields import make_run_id, select_fields, with_audit_columns
from dealhouse.storage.warehouse import Layer, Warehouse


def _extract_records(
    archive: Archive, entity: Entity, watermark: datetime | None
) -> DataFrame:
    source = archive.source()
    fields = select_fields(entity, source.offered_fields(entity))
    extracted_df = source.pull(
        entity, fields.selected, get_extract_lower_bound(watermark)
    )
    return extracted_df.filter("unreadable_page IS NULL").drop("unreadable_page")


def scan_bootstrap(
    spark: SparkSession, folder: str, entity: Entity = ACCOUNT
) -> DataFrame:
    """Extract all source records for an entity, as in an initial full load."""
    return _extract_records(Archive(spark, folder), entity, watermark=None)


def scan_incremental(
    spark: SparkSession, folder: str, entity: Entity = OPPORTUNITY
) -> DataFrame:
    """Extract records changed since the entity's stored watermark, including the overlap window."""
    archive = Archive(spark, folder)
    watermark_df = archive.table("extract_watermarks").filter(
        F.col("sf_object") == entity.source_object
    )
    row = watermark_df.select(F.unix_micros("last_systemmodstamp")).first()
    return _extract_records(archive, entity, from_micros(row[0]) if row else None)


def add_audit_columns(
    spark: SparkSession,
    folder: str,
    entity: Entity = CONTACT,
    run_time: datetime = AS_OF,
) -> DataFrame:
    """Dry-run an incremental load, returning the batch it would upsert with audit columns added."""
    changes_df = scan_incremental(spark, folder, entity)
    return with_audit_columns(changes_df, run_time, make_run_id(run_time))


def scan_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the response pages as JSON, index their records, and quarantine malformed pages."""
    warehouse = Warehouse.sandbox(spark)
    pages_path = f"{warehouse.root}/pages"
    pages.write_page_files(Archive(spark, folder).table("api_pages"), pages_path)
    records_df = pages.build_record_index(pages.read_page_files(spark, pages_path))
    index_df = warehouse.table(Layer.RAW, "record_index").replace(records_df)
    malformed_df = index_df.filter("NOT readable").select(
        "sf_object", "unreadable_page.*"
    )
    warehouse.table(Layer.QUARANTINE, "unreadable_pages").replace(malformed_df)
    return index_df.drop("unreadable_page")


def select_compatible_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift before a load; raise if an id or modification time field is missing."""
    source = Archive(spark, folder).source()
    run_concurrently(
        spark, lambda e: select_fields(e, source.offered_fields(e)), ENTITIES
    )
    return pages.build_field_inventory(source)


def nested_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the nested values of all source records to JSON for storage in a string column."""
    return pages.extract_nested_values(Archive(spark, folder).table("api_pages"))


def ordered_changes(
    spark: SparkSession,
    folder: str,
    watermark: datetime = datetime(2024, 1, 12, 21, 10, 0, 900_000, tzinfo=UTC),
    lookback: timedelta = WATERMARK_OVERLAP,
) -> DataFrame:
    """Return opportunity changes since ``watermark - lookback``, numbered by timestamp, then id."""
    landed_df = Archive(spark, folder).landed(OPPORTUNITY)
    filtered_df = landed_df.filter(
        is_text_after("systemmodstamp", get_extract_lower_bound(watermark, lookback))
    )
    changes_df = filtered_df.select(
        TIMESTAMP("systemmodstamp").alias("systemmodstamp"), "id"
    )
    return with_row_number(changes_df, changes_df.columns, "change_no").select(
        "change_no", *changes_df.columns
    )


def jdbc_roundtrip(
    spark: SparkSession,
    folder: str,
    database: Database | None = None,
    table: str = "raw_contacts",
) -> DataFrame:
    """Export the first batch of contacts, overwrite it with all batches, and read it back."""
    database = database or Database.of_session(spark)
    landed_df = Archive(spark, folder).landed(CONTACT)
    first_extracted_at = landed_df.agg(F.min("extracted_at")).scalar()
    database.replace(
        table, landed_df.filter(F.col("extracted_at") == first_extracted_at)
    )
    database.replace(table, landed_df)
    return database.read(spark, table)
