"""Streaming jobs that process response pages and raw rows.

Each job takes streaming DataFrames and a warehouse, and returns a writer that checkpoints to that
warehouse; the caller sets the trigger and starts it. Append jobs rely on Spark's file sink for
exactly-once output. Merge jobs are idempotent, as a micro-batch may be replayed after a failure.
Their tables are in a separate layer to avoid write conflicts with the scheduled refresh.

Change timestamps span years and arrive out of order, so no job sets an event-time watermark on them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dealhouse.entities import ACCOUNT, OPPORTUNITY, Entity
from dealhouse.functions.casts import BOOLEAN, TIMESTAMP, MONEY
from dealhouse.functions.instants import to_micros, utc_day
from dealhouse.models.catalog import FACT
from dealhouse.models.marts import OPPORTUNITY_FACT_COLUMNS
from dealhouse.operators.versions import deduplicate_within_batches
from dealhouse.sources.fields import UNREADABLE_PAGE_TYPE
from dealhouse.sources.pages import land_pages
from dealhouse.storage.warehouse import Layer, Warehouse
from dealhouse.streaming.tables import (
    StreamedTable,
    competing_rows,
    merge_into_fact,
    merge_into_totals,
)

STAGE_TOTALS = "open_stage_totals"
LOAD_MONITOR = "opportunity_load_monitor"

# Entities projected to the columns each job reads, so input streams can omit the rest.
FACT_OPPORTUNITY_ENTITY = OPPORTUNITY.narrowed_to(
    "account_id", *OPPORTUNITY_FACT_COLUMNS
)
FACT_ACCOUNT_ENTITY = ACCOUNT.narrowed_to("account_name")
STAGE_TOTALS_ENTITY = OPPORTUNITY.narrowed_to(
    "stage_name", "amount", "probability", "is_closed"
)
LOAD_MONITOR_ENTITY = OPPORTUNITY.narrowed_to("amount")


def _folder(warehouse: Warehouse, job: str) -> str:
    return f"{warehouse.root}/streams/{job}"


def _writer(df: DataFrame, warehouse: Warehouse, job: str) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{_folder(warehouse, job)}/progress"
    )


def _build_append_writer(
    df: DataFrame, warehouse: Warehouse, job: str
) -> DataStreamWriter:
    writer = _writer(df, warehouse, job).format("parquet")
    return writer.option("path", f"{_folder(warehouse, job)}/rows")


def _read_append_sink(
    warehouse: Warehouse, job: str, schema: StructType | str
) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(
        f"{_folder(warehouse, job)}/rows"
    )


def _build_merge_writer(
    df: DataFrame,
    warehouse: Warehouse,
    job: str,
    merge_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_batch(batch_df)

    return _writer(df, warehouse, job).foreachBatch(process_batch)


def ingest_pages(
    pages_df: DataFrame,
    warehouse: Warehouse,
    entity: Entity,
    fields: Sequence[str],
    run_id: str,
) -> DataStreamWriter:
    """Parse an entity's pages, append the records in the raw schema and quarantine malformed pages.

    Both outputs are partitions of one sink, so each page is parsed once and they commit atomically.
    """
    parsed_df = (
        land_pages(pages_df, entity, fields)
        .withColumnRenamed("fetched_at", "extracted_at")
        .withColumns(
            {"dag_run_id": F.lit(run_id), "readable": F.isnull("unreadable_page")}
        )
    )
    return _build_append_writer(
        parsed_df, warehouse, f"ingest_{entity.table}"
    ).partitionBy("readable")


def _read_ingest_sink(warehouse: Warehouse, entity: Entity) -> DataFrame:
    schema = (
        f"{entity.raw_schema}, unreadable_page {UNREADABLE_PAGE_TYPE}, readable boolean"
    )
    return _read_append_sink(warehouse, f"ingest_{entity.table}", schema)


def read_ingested_records(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the raw records written by ``ingest_pages``."""
    return (
        _read_ingest_sink(warehouse, entity)
        .filter("readable")
        .drop("unreadable_page", "readable")
    )


def read_quarantined_pages(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the pages that ``ingest_pages`` could not parse."""
    return (
        _read_ingest_sink(warehouse, entity)
        .filter("NOT readable")
        .select("unreadable_page.*")
    )


def append_new_versions(
    staged_df: DataFrame,
    warehouse: Warehouse,
    entity: Entity,
    horizon: timedelta | None = None,
) -> DataStreamWriter:
    """Deduplicate by key and change timestamp, appending each record version on first arrival.

    State grows without bound unless ``horizon`` sets a watermark delay on load time. It must exceed
    the interval between extracts, and a version redelivered after the horizon is appended again.
    """
    dedup_keys = [entity.key, "systemmodstamp"]
    batch_deduped_df = deduplicate_within_batches(staged_df, dedup_keys)
    if horizon is None:
        deduped_df = batch_deduped_df.dropDuplicates(dedup_keys)
    else:
        watermarked_df = batch_deduped_df.withWatermark(
            "extracted_at", f"{to_micros(horizon)} microseconds"
        )
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys)
    return _build_append_writer(deduped_df, warehouse, f"versions_of_{entity.table}")


def read_appended_versions(
    warehouse: Warehouse, entity: Entity, schema: StructType
) -> DataFrame:
    """Read the output of ``append_new_versions``, given its input stream's schema."""
    return _read_append_sink(warehouse, f"versions_of_{entity.table}", schema)


def keep_current_state(
    raw_df: DataFrame, warehouse: Warehouse, entity: Entity
) -> DataStreamWriter:
    """Upsert each micro-batch into the entity's current-state table, with no late-data cutoff."""
    table = StreamedTable(warehouse, entity.current_model)
    candidates_df = competing_rows(raw_df, entity).withColumn(
        "row_priority", F.lit(1).cast("long")
    )
    return _build_merge_writer(candidates_df, warehouse, table.name, table.merge)


def keep_fact(
    deals: DataFrame, accounts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the opportunity fact table from the raw opportunity and account streams.

    A stream-stream join cannot update rows it has already emitted, so both streams are unioned into
    one query. This also gives the fact table a single writer.
    """
    feeds = {
        "deal": competing_rows(deals, FACT_OPPORTUNITY_ENTITY),
        "account": competing_rows(accounts, FACT_ACCOUNT_ENTITY),
    }

    def merge_batch(batch_df: DataFrame) -> None:
        # Cache the batch with a flat schema so that each step decodes only the columns it needs.
        feed_dfs = (
            batch_df.filter(batch_df.feed == name).select(feeds[name].columns)
            for name in feeds
        )
        batch_df.persist()
        try:
            merge_into_fact(warehouse, *feed_dfs)
        finally:
            batch_df.unpersist()

    deal_feed_df, account_feed_df = (
        df.withColumn("feed", F.lit(name)) for name, df in feeds.items()
    )
    changes_df = deal_feed_df.unionByName(account_feed_df, allowMissingColumns=True)
    return _build_merge_writer(changes_df, warehouse, FACT, merge_batch)


def keep_stage_totals(deals: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Publish open opportunity totals by stage after each micro-batch of raw opportunities.

    The columns needed for the totals are stored per opportunity, so that its contribution can be
    retracted from its previous stage.
    """
    totals_table = warehouse.table(Layer.STREAMED, STAGE_TOTALS)

    def merge_batch(batch_df: DataFrame) -> None:
        totals_table.replace(merge_into_totals(warehouse, batch_df))

    return _build_merge_writer(
        competing_rows(deals, STAGE_TOTALS_ENTITY), warehouse, STAGE_TOTALS, merge_batch
    )


def monitor_loads(deals: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Publish row counts and data quality metrics for each load date.

    The state is one row per day, so start this job from a session with few shuffle partitions.
    """
    metrics_df = deals.groupBy(utc_day("extracted_at").alias("load_date")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(id IS NULL) AS null_ids"),
        F.count_if(BOOLEAN("isdeleted")).alias("deleted_rows"),
        F.count_if(TIMESTAMP("systemmodstamp").isNull()).alias("missing_stamps"),
        F.count_if(MONEY.rejects("amount")).alias("bad_amounts"),
        F.count_if(MONEY("amount") < 0).alias("negative_amounts"),
    )
    table = warehouse.table(Layer.STREAMED, LOAD_MONITOR)
    return _build_merge_writer(
        metrics_df, warehouse, LOAD_MONITOR, table.replace
    ).outputMode("complete")
