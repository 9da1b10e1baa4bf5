"""Small state tables that track job progress.

Concurrent writes are safe, including from separate processes: jobs never overwrite each other's
rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from dealhouse.functions.instants import from_micros
from dealhouse.session import create_small_df
from dealhouse.storage.tables import Table
from dealhouse.storage.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class ProgressTable:
    """A state table with one progress timestamp and its update time per source object or job."""

    table: Table
    name_column: str
    instant_column: str

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return f"{self.name_column} string, {self.instant_column} timestamp, updated_at timestamp"

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        self.table.create_if_missing(self.schema)

    def get(self, name: str) -> datetime | None:
        """Return the timestamp stored for ``name``, or None if there is none."""
        return self.get_all([name]).get(name)

    def get_all(self, names: Collection[str]) -> dict[str, datetime | None]:
        """Return the stored timestamps by name, omitting names that have no row."""
        if not self.table.exists():
            return {}
        with self.table.lock:
            matched_df = self.table.read().filter(F.col(self.name_column).isin(*names))
            rows = matched_df.select(
                self.name_column, F.unix_micros(self.instant_column)
            ).collect()
        return {name: from_micros(micros) for name, micros in rows}

    def put(self, name: str, timestamp: datetime, updated_at: datetime) -> None:
        """Upsert the timestamp for ``name``."""
        self.put_all({name: timestamp}, updated_at)

    def put_all(
        self, timestamps: Mapping[str, datetime | None], updated_at: datetime
    ) -> None:
        """Upsert the timestamps for several names in one commit."""
        self._replace(
            timestamps, [(*entry, updated_at) for entry in timestamps.items()]
        )

    def clear(self, name: str) -> None:
        """Delete the timestamp for ``name``, so the next run starts from the beginning."""
        self._replace([name], [])

    def _replace(self, names: Collection[str], rows: list[tuple]) -> None:
        updates_df = create_small_df(self.table.warehouse.spark, rows, self.schema)
        is_unaffected = ~F.col(self.name_column).isin(*names)
        with self.table.lock:
            self.table.update(
                self.schema,
                lambda df: df.filter(is_unaffected).unionByName(updates_df).coalesce(1),
            )


def watermarks_table(warehouse: Warehouse) -> ProgressTable:
    """Return the table of extraction watermarks, one change timestamp per source object."""
    table = warehouse.table(Layer.RAW, "extract_watermarks")
    return ProgressTable(table, "sf_object", "last_systemmodstamp")


def markers_table(warehouse: Warehouse) -> ProgressTable:
    """Return the table that tracks the latest load time processed by each refresh job."""
    return ProgressTable(
        warehouse.table(Layer.RAW, "transform_markers"), "job_name", "last_raw_marker"
    )


def object_markers_table(warehouse: Warehouse) -> ProgressTable:
    """Return the table that tracks the latest load time processed per job and source object.

    Rows are keyed by ``<job>/<object>``. The marker is null if the object had no rows.
    """
    return ProgressTable(
        warehouse.table(Layer.RAW, "object_markers"), "job_object", "last_raw_marker"
    )
