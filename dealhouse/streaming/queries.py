"""Predefined queries that replay the archive in ``folder`` through the streaming jobs.

Each query runs its job in a new sandbox warehouse, restarts it from its checkpoint between
micro-batches, and returns the stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dealhouse.entities import OPPORTUNITY
from dealhouse.models.staging import stage_raw
from dealhouse.sources.archive import Archive
from dealhouse.sources.fields import select_fields
from dealhouse.storage.warehouse import Layer, Warehouse
from dealhouse.streaming import jobs
from dealhouse.streaming.replay import replay
from dealhouse.streaming.tables import StreamedTable, streamed_fact_table


def stream_ingest(
    spark: SparkSession, folder: str, run_id: str = "stream_ingest"
) -> DataFrame:
    """Ingest opportunity records from the response pages exactly once and return them."""
    source = Archive(spark, folder).source()
    warehouse = Warehouse.sandbox(spark)
    fields = select_fields(OPPORTUNITY, source.offered_fields(OPPORTUNITY)).selected
    replay(
        [source.pages.filter(source.pages.sf_object == OPPORTUNITY.source_object)],
        "fetched_at",
        lambda pages_df: jobs.ingest_pages(
            pages_df, warehouse, OPPORTUNITY, fields, run_id
        ),
    )
    return jobs.read_ingested_records(warehouse, OPPORTUNITY)


def stream_dedup_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return opportunity versions deduplicated across overlapping or replayed extracts."""
    entity = OPPORTUNITY.narrowed_to("stage_name", "amount")
    raw_df = Archive(spark, folder).landed(entity)
    warehouse = Warehouse.sandbox(spark)

    def stage_changes(df: DataFrame) -> DataFrame:
        return stage_raw(df, entity).select(
            "opportunity_id",
            "systemmodstamp",
            "stage_name",
            "amount",
            "is_deleted",
            "extracted_at",
        )

    replay(
        [raw_df],
        "extracted_at",
        lambda df: jobs.append_new_versions(stage_changes(df), warehouse, OPPORTUNITY),
    )
    return jobs.read_appended_versions(
        warehouse, OPPORTUNITY, stage_changes(raw_df).schema
    )


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of each opportunity, built from the change stream."""
    warehouse = Warehouse.sandbox(spark)
    entity = OPPORTUNITY.narrowed_to(*OPPORTUNITY.state_columns)
    job = partial(jobs.keep_current_state, warehouse=warehouse, entity=entity)
    replay([Archive(spark, folder).landed(entity)], "extracted_at", job)
    return StreamedTable(warehouse, entity.current_model).read()


def stream_fact_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opportunity fact table, built from the opportunity and account change streams."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    job = partial(jobs.keep_fact, warehouse=warehouse)
    feeds = [
        archive.landed(jobs.FACT_OPPORTUNITY_ENTITY),
        archive.landed(jobs.FACT_ACCOUNT_ENTITY),
    ]
    replay(feeds, "extracted_at", job)
    return streamed_fact_table(warehouse).read()


def stream_stage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return open opportunity totals by stage, built from the change stream."""
    warehouse = Warehouse.sandbox(spark)
    job = partial(jobs.keep_stage_totals, warehouse=warehouse)
    replay(
        [Archive(spark, folder).landed(jobs.STAGE_TOTALS_ENTITY)], "extracted_at", job
    )
    return warehouse.table(Layer.STREAMED, jobs.STAGE_TOTALS).read()


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and data quality metrics per load date for the opportunity stream."""
    warehouse = Warehouse.sandbox(spark)
    job = partial(jobs.monitor_loads, warehouse=warehouse)
    replay(
        [Archive(spark, folder).landed(jobs.LOAD_MONITOR_ENTITY)], "extracted_at", job
    )
    return warehouse.table(Layer.STREAMED, jobs.LOAD_MONITOR).read()
