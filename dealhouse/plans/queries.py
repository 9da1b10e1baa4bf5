"""Predefined job runs over the archive in ``folder``, each in a new sandbox warehouse.

Use them to preview a load, refresh or recovery without modifying a production warehouse.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import ACCOUNT, CONTACT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.functions.instants import to_utc_date, instant
from dealhouse.models.catalog import (
    DIMENSION,
    FACT,
    LAYERS,
    get_history_table,
    load_stored_models,
)
from dealhouse.models.current import (
    get_current_rows_from_extracts,
    current_state,
    standing_changes,
)
from dealhouse.models.marts import MART_TIMESTAMP_COLUMNS
from dealhouse.models.staging import union_raw_records
from dealhouse.operators.increments import has_unprocessed_load, get_latest_load_time
from dealhouse.plans import feed, history, merges, restore
from dealhouse.plans.extraction import Extraction, summarize_loads
from dealhouse.plans.refresh import MAIN_JOB, Refresh, load_and_rebuild
from dealhouse.quality.audits import build_watermark_history
from dealhouse.session import run_concurrently, create_small_df, union_all
from dealhouse.sources.archive import AS_OF, RUN_TIMES, Archive
from dealhouse.sources.database import Database
from dealhouse.sources.fields import make_run_id
from dealhouse.storage.progress import markers_table, watermarks_table
from dealhouse.storage.scratch import materialize
from dealhouse.storage.tables import PublishedTable
from dealhouse.storage.warehouse import Layer, Warehouse


def _prepare_warehouse(
    archive: Archive, entities: Sequence[Entity] = ENTITIES
) -> Warehouse:
    warehouse = Warehouse.sandbox(archive.spark)
    restore.upsert_extracts(archive, warehouse, entities)
    restore.restore_watermarks(archive, warehouse)
    return warehouse


def _create_extraction_job(
    archive: Archive, warehouse: Warehouse, run_time: datetime
) -> Extraction:
    return Extraction(archive.source(), warehouse, run_time, make_run_id(run_time))


def _extract(
    spark: SparkSession, folder: str, entity: Entity, run_time: datetime
) -> DataFrame:
    archive = Archive(spark, folder)
    warehouse = _prepare_warehouse(archive, [entity])
    _create_extraction_job(archive, warehouse, run_time).run([entity])
    return warehouse.table(Layer.RAW, entity.table).read()


def extract_accounts(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load pending account pages (a full load if no watermark exists) and return the raw table."""
    return _extract(spark, folder, ACCOUNT, run_time)


def extract_contacts(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load contacts changed since the watermark and return the raw table."""
    return _extract(spark, folder, CONTACT, run_time)


def extract_opportunities(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load opportunities changed since the watermark and return the raw table."""
    return _extract(spark, folder, OPPORTUNITY, run_time)


def extract_all_objects(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the daily extraction and summarize each entity's load."""
    archive = Archive(spark, folder)
    return summarize_loads(
        spark,
        _create_extraction_job(archive, _prepare_warehouse(archive), run_time).run(),
    )


def state_upsert(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load accounts and contacts and return the watermark table; other watermarks are unchanged."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    restore.restore_watermarks(archive, warehouse)
    _create_extraction_job(archive, warehouse, run_time).run([ACCOUNT, CONTACT])
    return watermarks_table(warehouse).table.read()


def extract_restart(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Simulate a crash before the watermark commit, followed by a retry and the next day's load.

    Returns the resulting raw opportunity table. Runs share only persisted state.
    """
    archive = Archive(spark, folder)
    warehouse = _prepare_warehouse(archive, [OPPORTUNITY])
    _create_extraction_job(archive, warehouse, run_time).write_data(OPPORTUNITY)
    for delay in (timedelta(minutes=5), timedelta(days=1)):
        _create_extraction_job(archive, warehouse.reopened(), run_time + delay).run(
            [OPPORTUNITY]
        )
    raw_df = warehouse.table(Layer.RAW, OPPORTUNITY.table).read()
    return raw_df.select("id", "systemmodstamp", "stagename", "amount", "extracted_at")


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the raw opportunity table from the first extract, then upsert all later ones."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    backlog_start = (archive.first_pull(OPPORTUNITY) or AS_OF) + timedelta.resolution
    table = warehouse.table(Layer.RAW, OPPORTUNITY.table)
    table.replace(archive.landed(OPPORTUNITY, end=backlog_start), "id")
    restore.upsert_extracts(archive, warehouse, [OPPORTUNITY], start=backlog_start)
    return table.read()


def next_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a lost watermark table from the extracts and return the watermarks of every run."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    landed_df = union_raw_records(
        {entity: archive.landed(entity) for entity in ENTITIES}
    )
    watermark_history_df = warehouse.table(Layer.RAW, "watermark_trail").replace(
        build_watermark_history(
            landed_df, [entity.source_object for entity in ENTITIES]
        )
    )
    latest_df = watermark_history_df.groupBy("sf_object").agg(
        F.expr("max_by(watermark, (run_time, dag_run_id)) AS last_systemmodstamp"),
        F.expr("max(run_time) AS updated_at"),
    )
    watermarks_table(warehouse).table.replace(latest_df)
    return watermark_history_df


def latest_raw_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest load time across all entities."""
    return get_latest_load_time(map(Archive(spark, folder).landed, ENTITIES))


def freshness_gate(
    spark: SparkSession,
    folder: str,
    check_times: Sequence[datetime] = (
        datetime(2024, 1, 1, tzinfo=UTC),
        RUN_TIMES[0],
        AS_OF,
    ),
) -> DataFrame:
    """Report whether each refresh job would have run at each of ``check_times``."""
    archive = Archive(spark, folder)
    loaded_at = F.col("extracted_at")
    freshness_checks = [
        F.struct(
            check_time.alias("checked_at"),
            F.max(F.when(loaded_at < check_time, loaded_at)).alias("latest_raw_marker"),
        )
        for check_time in map(instant, check_times)
    ]
    load_times_df = union_all(
        archive.landed(entity).select(loaded_at) for entity in ENTITIES
    )
    should_run = has_unprocessed_load(
        F.col("latest_raw_marker"), F.col("last_raw_marker")
    )
    return (
        archive.table("transform_markers")
        .withColumn("moments", load_times_df.agg(F.array(*freshness_checks)).scalar())
        .select("job_name", F.inline_outer("moments"), "last_raw_marker")
        .withColumn("should_run", should_run)
    )


def incremental_opportunities(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Merge the raw data as of each run time and return the current opportunities."""
    archive = Archive(spark, folder)
    table = Warehouse.sandbox(spark).table(
        Layer.INTERMEDIATE, OPPORTUNITY.current_model
    )
    for run_time in run_times:
        landed_df = archive.landed(OPPORTUNITY, end=run_time)
        merges.merge_current_state(
            table, landed_df, OPPORTUNITY, since=standing_changes
        )
    return table.read()


def merge_change_feed(
    spark: SparkSession,
    folder: str,
    built_at: datetime = AS_OF - timedelta(days=3),
    num_days: int = 3,
) -> DataFrame:
    """Build raw and current-state tables, merge daily, and return each run's inserts and updates.

    Compaction is disabled, so each run writes only its batch. Runs share only persisted state.
    """
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark, fold_share=math.inf)
    run_times = [built_at + timedelta(days=day) for day in range(num_days + 1)]

    def run_daily_merges(entity: Entity) -> DataFrame:
        for previous_run_time, run_time in pairwise([None, *run_times]):
            reopened_warehouse = warehouse.reopened()
            restore.upsert_extracts(
                archive, reopened_warehouse, [entity], previous_run_time, run_time
            )
            feed.merge_with_feed(reopened_warehouse, entity, to_utc_date(run_time))
        return feed.read_change_feed(warehouse, entity)

    return union_all(run_concurrently(spark, run_daily_merges, ENTITIES))


def incremental_merge(
    spark: SparkSession, folder: str, built_at: datetime = RUN_TIMES[0]
) -> DataFrame:
    """Build the current contacts as of ``built_at``, then merge in later extracts by key."""
    archive = Archive(spark, folder)
    table = Warehouse.sandbox(spark).table(Layer.INTERMEDIATE, CONTACT.current_model)
    for time_range in pairwise([None, built_at, None]):
        landed_df = archive.landed(CONTACT, *time_range).filter("id IS NOT NULL")
        merges.merge_by_key(table, current_state(landed_df, CONTACT), CONTACT.key)
    return table.read()


def current_with_deletes(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = RUN_TIMES[:-1]
) -> DataFrame:
    """Merge contacts in batches split at ``cutoffs`` and return those not currently deleted."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    for time_range in pairwise([None, *cutoffs, None]):
        contacts_df = merges.merge_with_deletes(
            warehouse, archive.landed(CONTACT, *time_range), CONTACT
        )
    return contacts_df


def materialize_layers(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Build all nine models from all landed rows without quality checks, and summarize each one."""
    warehouse = Warehouse.sandbox(spark)
    restore.register_landed_as_raw(Archive(spark, folder), warehouse)
    Refresh(warehouse, run_time, full=True).build()

    def describe_model(model: str, layer: Layer) -> DataFrame:
        table_name = warehouse.name_of(layer, model)
        df = spark.table(table_name)
        is_view = spark.catalog.getTable(table_name).tableType == "VIEW"
        return df.selectExpr(
            f"'{model}' AS model",
            f"'{layer}' AS layer",
            f"'{'view' if is_view else 'table'}' AS kind",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )

    return union_all(describe_model(model, layer) for model, layer in LAYERS.items())


def refresh_warehouse(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = (RUN_TIMES[0], *RUN_TIMES),
) -> DataFrame:
    """Run the scheduled refresh on the extracts as of each run time, and summarize each run."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    restore.restore_markers(archive, warehouse)
    tables_to_count = [
        warehouse.table(Layer.INTERMEDIATE, CONTACT.current_model),
        warehouse.table(Layer.MARTS, DIMENSION),
        warehouse.table(Layer.MARTS, FACT),
        get_history_table(warehouse),
    ]

    @cache
    def count_rows(table: PublishedTable, _version: int) -> int:
        """Count rows once per table version, as skipped or failed runs leave tables unchanged."""
        return table.row_count()

    runs = []
    for run_number, (previous_run_time, run_time) in enumerate(
        pairwise([None, *run_times]), start=1
    ):
        if previous_run_time != run_time:
            restore.upsert_extracts(
                archive, warehouse, start=previous_run_time, end=run_time
            )
        result = Refresh(warehouse, run_time).run()
        counts = run_concurrently(
            spark, lambda table: count_rows(table, table.version()), tables_to_count
        )
        runs.append(
            (run_number, result.outcome, result.failed_layer, result.marker, *counts)
        )
    return create_small_df(
        spark,
        runs,
        "run_no int, outcome string, failed_layer string, marker timestamp,"
        " current_contacts_rows bigint, dim_accounts_rows bigint,"
        " fact_opportunities_rows bigint, history_rows bigint",
    )


def interleaved_schedules(
    spark: SparkSession, folder: str, day_start: datetime = AS_OF
) -> DataFrame:
    """Interleave per-entity loads with hourly refreshes and report the state after each refresh.

    Accounts load before the first refresh. Contacts and opportunities load concurrently just after
    it: both read their watermarks before either commits one. Jobs share only persisted state.
    """
    archive = Archive(spark, folder)
    warehouse = _prepare_warehouse(archive)
    minute_offsets = {ACCOUNT: 55, CONTACT: 61, OPPORTUNITY: 62}
    jobs = {
        entity: _create_extraction_job(
            archive, warehouse.reopened(), day_start + timedelta(minutes=offset)
        )
        for entity, offset in minute_offsets.items()
    }

    def get_entity_metrics(entity: Entity) -> tuple:
        current_table = warehouse.table(Layer.INTERMEDIATE, entity.current_model)
        is_fresh = F.col("extracted_at") == instant(jobs[entity].run_time)
        counts = (0, 0)
        if current_table.exists():
            counts = (
                current_table.read().agg(F.count("*"), F.count_if(is_fresh)).first()
            )
        raw_count = warehouse.table(Layer.RAW, entity.table).row_count()
        return watermarks_table(warehouse).get(entity.source_object), raw_count, *counts

    rows = []
    for hour, due_entities in enumerate(
        [[ACCOUNT], [CONTACT, OPPORTUNITY], []], start=1
    ):
        loads = run_concurrently(
            spark, lambda entity: jobs[entity].write_data(entity), due_entities
        )
        run_concurrently(
            spark, lambda load: jobs[load.entity].store_watermark(load), loads
        )
        run_time = day_start + timedelta(hours=hour)
        result = Refresh(warehouse.reopened(), run_time, enforce=False).run()
        for entity, metrics in zip(
            ENTITIES, run_concurrently(spark, get_entity_metrics, ENTITIES)
        ):
            rows.append(
                (hour, entity.source_object, result.outcome, result.marker, *metrics)
            )
    return create_small_df(
        spark,
        rows,
        "run_no int, sf_object string, outcome string, marker timestamp, watermark timestamp,"
        " raw_rows bigint, current_rows bigint, fresh_rows bigint",
    )


def refresh_restart(
    spark: SparkSession,
    folder: str,
    first_run_time: datetime = RUN_TIMES[0],
    second_run_time: datetime = AS_OF,
) -> DataFrame:
    """Simulate a refresh crashing before the marts layer, a restart, and a rerun without a marker.

    Returns the resulting history. Rows with a null id are excluded, quality checks are
    non-blocking, and runs share only persisted state.
    """
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)

    def create_refresh_job(run_time: datetime) -> Refresh:
        return Refresh(warehouse.reopened(), run_time, enforce=False)

    restore.upsert_extracts(archive, warehouse, end=first_run_time, with_null_ids=False)
    create_refresh_job(first_run_time).run()
    restore.upsert_extracts(
        archive,
        warehouse,
        start=first_run_time,
        end=second_run_time,
        with_null_ids=False,
    )
    create_refresh_job(second_run_time).run(last_layer=Layer.INTERMEDIATE)
    create_refresh_job(second_run_time).run()
    markers_table(warehouse).clear(MAIN_JOB)
    create_refresh_job(second_run_time).run()
    return history.read_history(warehouse)


def refresh_with_quarantine(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Quarantine invalid rows, rebuild and validate every model, and return the fact table."""
    warehouse = Warehouse.sandbox(spark)
    restore.upsert_extracts(Archive(spark, folder), warehouse)
    result = Refresh(warehouse, run_time, quarantine=True).run(force=True)
    if result.failed_layer:
        raise RuntimeError(
            f"the {result.failed_layer} layer fails its checks despite quarantine"
        )
    return load_stored_models(warehouse)(FACT)


def source_to_marts(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load pending pages, rebuild every model, report all checks, and return the fact table."""
    archive = Archive(spark, folder)
    warehouse = _prepare_warehouse(archive)
    load_and_rebuild(
        archive.source(), warehouse, run_time, make_run_id(run_time), enforce=False
    )
    return load_stored_models(warehouse)(FACT)


def daily_snapshot(
    spark: SparkSession, folder: str, day_start: datetime = AS_OF - timedelta(days=1)
) -> DataFrame:
    """Take a day's snapshot at ``day_start``, rerun it with all extracts, and return the history."""
    archive = Archive(spark, folder)
    warehouse = Warehouse.sandbox(spark)
    restore.restore_history(archive, warehouse)
    for end in (day_start, None):
        opportunities_df = get_current_rows_from_extracts(
            archive.landed(OPPORTUNITY, end=end), OPPORTUNITY
        )
        history.add_snapshot(
            warehouse,
            opportunities_df.withColumnsRenamed(MART_TIMESTAMP_COLUMNS),
            to_utc_date(day_start),
        )
    return history.read_history(warehouse)


def snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily point-in-time opportunity snapshots from the retained extracts."""
    warehouse = Warehouse.sandbox(spark)
    history.backfill(warehouse, Archive(spark, folder).landed(OPPORTUNITY))
    return history.read_history(warehouse)


def snapshot_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deduplicated copy of the history with recent daily and older weekly snapshots."""
    warehouse = Warehouse.sandbox(spark)
    restore.restore_history(Archive(spark, folder), warehouse)
    history.apply_retention(warehouse)
    history.deduplicate_snapshots(warehouse)
    return history.read_history(warehouse)
