"""Registry of streaming jobs that read from a loader's landing directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dealhouse.entities import ACCOUNT, ENTITIES, OPPORTUNITY, Entity
from dealhouse.models.staging import stage_raw
from dealhouse.sources.pages import PAGE_SCHEMA
from dealhouse.storage.warehouse import Warehouse
from dealhouse.streaming import jobs


@dataclass(frozen=True)
class Inbox:
    """A streaming source for raw Parquet files in ``<folder>/<table>``, e.g. ``inbox/accounts``.

    Response pages arrive in ``<folder>/pages``. ``horizon`` is the maximum delay before an extract
    redelivers a record version, if known; it bounds the deduplication state.
    """

    spark: SparkSession
    folder: str
    horizon: timedelta | None = None

    def __call__(self, entity: Entity) -> DataFrame:
        """Return a streaming DataFrame of the entity's raw rows."""
        reader = self.spark.readStream.schema(entity.raw_schema)
        return reader.parquet(f"{self.folder}/{entity.table}")

    def pages(self) -> DataFrame:
        """Return a streaming DataFrame of response pages."""
        return self.spark.readStream.schema(PAGE_SCHEMA).parquet(f"{self.folder}/pages")


def _build_ingest_stream(
    entity: Entity, inbox: Inbox, warehouse: Warehouse
) -> DataStreamWriter:
    return jobs.ingest_pages(
        inbox.pages(), warehouse, entity, entity.fields, "stream_ingest"
    )


def _build_current_state_stream(
    entity: Entity, inbox: Inbox, warehouse: Warehouse
) -> DataStreamWriter:
    return jobs.keep_current_state(inbox(entity), warehouse, entity)


def _build_versions_stream(
    entity: Entity, inbox: Inbox, warehouse: Warehouse
) -> DataStreamWriter:
    return jobs.append_new_versions(
        stage_raw(inbox(entity), entity), warehouse, entity, inbox.horizon
    )


STREAMS: dict[str, Callable[[Inbox, Warehouse], DataStreamWriter]] = {
    **{
        f"ingest-{entity.table}": partial(_build_ingest_stream, entity)
        for entity in ENTITIES
    },
    **{
        f"current-{entity.table}": partial(_build_current_state_stream, entity)
        for entity in ENTITIES
    },
    **{
        f"versions-of-{entity.table}": partial(_build_versions_stream, entity)
        for entity in ENTITIES
    },
    "fact": lambda inbox, warehouse: jobs.keep_fact(
        inbox(OPPORTUNITY), inbox(ACCOUNT), warehouse
    ),
    "stage-totals": lambda inbox, warehouse: jobs.keep_stage_totals(
        inbox(OPPORTUNITY), warehouse
    ),
    "load-monitor": lambda inbox, warehouse: jobs.monitor_loads(
        inbox(OPPORTUNITY), warehouse
    ),
}
