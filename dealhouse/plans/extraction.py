"""Extraction job: incrementally load source changes into the raw tables.

There are no cross-table transactions, so correctness depends on write order: data first, watermark
second. If a run fails in between, the next run extracts the same rows again, which is safe because
the upsert is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import ENTITIES, Entity
from dealhouse.functions.casts import TIMESTAMP
from dealhouse.functions.instants import to_utc_date, from_micros
from dealhouse.operators.increments import (
    WATERMARK_OVERLAP,
    get_extract_lower_bound,
    compute_next_watermark,
)
from dealhouse.plans.merges import upsert_day, upsert_raw
from dealhouse.session import run_concurrently, create_small_df
from dealhouse.sources.fields import (
    FieldSelection,
    Source,
    select_fields,
    with_audit_columns,
)
from dealhouse.storage.progress import watermarks_table
from dealhouse.storage.scratch import held
from dealhouse.storage.tables import DailyTable
from dealhouse.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Metrics and watermarks from loading one entity."""

    entity: Entity
    fields: FieldSelection
    unreadable_pages: int
    batch_rows: int
    replaced_rows: int
    raw_rows: int
    old_watermark: datetime | None
    new_watermark: datetime


def summarize_loads(spark: SparkSession, loads: Sequence[LoadResult]) -> DataFrame:
    """Return a summary DataFrame with one row per load."""
    count_cols = ("unreadable_pages", "batch_rows", "replaced_rows", "raw_rows")
    get_metrics = attrgetter(*count_cols, "old_watermark", "new_watermark")
    return create_small_df(
        spark,
        (
            (load.entity.source_object, len(load.fields.skipped), *get_metrics(load))
            for load in loads
        ),
        f"sf_object string, skipped_fields bigint, {', '.join(f'{name} bigint' for name in count_cols)},"
        " old_watermark timestamp, new_watermark timestamp",
    )


class ExtractionError(RuntimeError):
    """Raised when one or more entities fail to load. ``loads`` holds the successful loads."""

    def __init__(
        self, failures: dict[Entity, Exception], loads: list[LoadResult]
    ) -> None:
        super().__init__(
            "; ".join(
                f"{entity.source_object}: {error}" for entity, error in failures.items()
            )
        )
        self.failures = failures
        self.loads = loads


def unreadable_pages_table(warehouse: Warehouse, entity: Entity) -> DailyTable:
    """Return the table of an entity's quarantined pages and their text, partitioned by run date."""
    return warehouse.daily_table(
        Layer.QUARANTINE, f"unreadable_{entity.table}_pages", "run_date"
    )


@dataclass(frozen=True)
class Extraction:
    """A single run of the extraction job.

    ``monotonic`` prevents watermarks from moving backwards. ``sync_columns`` enables schema
    evolution of the raw tables when the curated fields change.
    """

    source: Source
    warehouse: Warehouse
    run_time: datetime
    run_id: str
    overlap: timedelta = WATERMARK_OVERLAP
    monotonic: bool = False
    sync_columns: bool = False

    def run(self, entities: Sequence[Entity] = ENTITIES) -> list[LoadResult]:
        """Load the entities concurrently and advance their watermarks.

        An entity that fails keeps its watermark and does not stop the others; ``ExtractionError``
        is raised once they have finished.
        """
        failures: dict[Entity, Exception] = {}

        def extract(entity: Entity) -> LoadResult | None:
            try:
                load = self.write_data(entity)
                self.store_watermark(load)
            except Exception as error:
                log.exception("%s was not loaded", entity.source_object)
                failures[entity] = error
                return None
            log.info("%s: %d rows loaded", entity.source_object, load.batch_rows)
            return load

        loads = [
            load
            for load in run_concurrently(self.warehouse.spark, extract, entities)
            if load
        ]
        if failures:
            raise ExtractionError(failures, loads) from next(iter(failures.values()))
        return loads

    def write_data(self, entity: Entity) -> LoadResult:
        """Extract and upsert an entity's changes without committing the new watermark."""
        fields = select_fields(entity, self.source.offered_fields(entity))
        watermark = watermarks_table(self.warehouse).get(entity.source_object)
        table = self.warehouse.table(Layer.RAW, entity.table)
        rows_before = rows_after = table.row_count()

        # Read the source only once so the watermark is consistent with the loaded rows.
        with held(
            self.source.pull(
                entity,
                fields.selected,
                get_extract_lower_bound(watermark, self.overlap),
            ),
            records=F.expr("count_if(unreadable_page IS NULL)"),
            unreadable=F.count("unreadable_page"),
            newest=F.unix_micros(F.max(TIMESTAMP("systemmodstamp"))),
        ) as (extracted_df, metrics):
            if metrics["unreadable"]:
                self._set_aside(entity, extracted_df)
            if metrics["records"]:
                records_df = extracted_df.filter("unreadable_page IS NULL").drop(
                    "unreadable_page"
                )
                batch_df = with_audit_columns(records_df, self.run_time, self.run_id)
                rows_after = upsert_raw(table, batch_df, self.sync_columns).count()
            else:
                table.create_if_missing(entity.raw_schema)

        max_change_time = from_micros(metrics["newest"])
        return LoadResult(
            entity,
            fields,
            unreadable_pages=metrics["unreadable"],
            batch_rows=metrics["records"],
            replaced_rows=rows_before + metrics["records"] - rows_after,
            raw_rows=rows_after,
            old_watermark=watermark,
            new_watermark=compute_next_watermark(
                max_change_time, watermark, self.run_time, self.monotonic
            ),
        )

    def store_watermark(self, load: LoadResult) -> None:
        """Commit an entity's watermark after ``write_data``, leaving other watermarks unchanged."""
        watermarks_table(self.warehouse).put(
            load.entity.source_object, load.new_watermark, self.run_time
        )

    def _set_aside(self, entity: Entity, pulled: DataFrame) -> None:
        run_date = to_utc_date(self.run_time)
        pages_df = pulled.filter("unreadable_page IS NOT NULL").select(
            "unreadable_page.*", F.lit(run_date).alias("run_date")
        )
        table = unreadable_pages_table(self.warehouse, entity)
        upsert_day(table, run_date, pages_df, ["page_id", "fetched_at"])
