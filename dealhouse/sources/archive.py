"""Read an archive of Parquet tables holding previously extracted data and loader state."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.entities import Entity
from dealhouse.functions.instants import from_micros, instant
from dealhouse.operators.versions import latest_batch_per_key
from dealhouse.sources.pages import PAGE_SCHEMA, PageSource

# Default as-of timestamp for queries over an archive.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
# Default job run times when replaying an archive.
RUN_TIMES = (
    datetime(2024, 1, 16, tzinfo=UTC),
    datetime(2024, 1, 25, tzinfo=UTC),
    AS_OF,
)

SCHEMAS = {
    "api_pages": PAGE_SCHEMA,
    "object_describes": "sf_object string, field_list array<struct<name: string, type: string>>",
    "extract_watermarks": "sf_object string, last_systemmodstamp timestamp, updated_at timestamp",
    "transform_markers": "job_name string, last_raw_marker timestamp, updated_at timestamp",
    "opportunity_snapshots": (
        "opportunity_id string, snapshot_date date, stage_name string, amount decimal(18,2),"
        " probability decimal(5,2), close_date date, source_last_modified_at timestamp"
    ),
}


def get_upserted_rows(landed_df: DataFrame) -> DataFrame:
    """Return each id's rows from its latest batch, as if the batches were upserted in order."""
    return latest_batch_per_key(landed_df, "id", "extracted_at")


@dataclass(frozen=True)
class Archive:
    """Reader for tables stored at ``<folder>/<table>.parquet``, each a file or a directory.

    The archive holds the tables in ``SCHEMAS`` plus one ``landed_<table>`` per object, containing
    every extracted row in the raw schema. Rows with the same ``extracted_at`` form one batch.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def landed_path(self, entity: Entity) -> str:
        """Return the path of an entity's landed table."""
        return self.path(f"landed_{entity.table}")

    def landed(
        self, entity: Entity, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows extracted from ``start`` (inclusive) to ``end`` (exclusive)."""
        df = self.spark.read.schema(entity.raw_schema).parquet(self.landed_path(entity))
        if start is not None:
            df = df.filter(F.col("extracted_at") >= instant(start))
        if end is not None:
            df = df.filter(F.col("extracted_at") < instant(end))
        return df

    def first_pull(self, entity: Entity) -> datetime | None:
        """Return an entity's earliest ``extracted_at``, or None if it has no landed rows."""
        return from_micros(
            self.landed(entity).agg(F.unix_micros(F.min("extracted_at"))).first()[0]
        )

    def standing(
        self, entity: Entity, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the raw table state after upserting the batches in ``[start, end)`` in order."""
        return get_upserted_rows(self.landed(entity, start, end))

    def table(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def history(self) -> DataFrame:
        """Read the archived daily opportunity snapshots."""
        return self.table("opportunity_snapshots")

    def source(self) -> PageSource:
        """Return a source over the pending API response pages and their describe metadata."""
        return PageSource(self.table("api_pages"), self.table("object_describes"))
