"""A warehouse of tables and views under one root directory, with a catalog namespace per layer."""

from __future__ import annotations

from enum import StrEnum
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealhouse.functions.sql_text import to_sql_literal
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import get_checkpoint_dir
from dealhouse.storage.tables import (
    COMPACTION_THRESHOLD,
    DailyTable,
    PublishedTable,
    Table,
)


class Layer(StrEnum):
    """Warehouse layers, each mapped to a catalog namespace."""

    RAW = "raw"
    QUARANTINE = "quarantine"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MARTS = "marts"
    STREAMED = "streamed"
    AUDIT = "audit"


class Warehouse:
    """A collection of tables organized into layers under a root directory.

    ``prefix`` is prepended to each namespace, so several warehouses can share a catalog. Large
    merge targets are bucketed by their merge key, so merge-on-read needs no shuffle. ``buckets``
    sets the bucket count; if it is 0, ``estimate_sort_partitions`` chooses the count.
    ``fold_share`` is the compaction threshold (see ``Table``). An infinite value disables automatic
    compaction, so tables are compacted only by calling ``fold``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        buckets: int = 0,
        fold_share: float = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.files = Files(spark)
        self.root = self.files.absolute(root)
        self.prefix = prefix
        self.buckets = buckets
        self.fold_share = fold_share
        self._tables: dict[tuple[Layer, str], PublishedTable] = {}
        self._created: set[Layer] = set()
        self._lock = RLock()

    @classmethod
    def sandbox(
        cls, spark: SparkSession, fold_share: float = COMPACTION_THRESHOLD
    ) -> Warehouse:
        """Create an empty warehouse with isolated namespaces under the checkpoint directory."""
        name = f"sandbox_{uuid4().hex[:12]}"
        return cls(
            spark,
            f"{get_checkpoint_dir(spark)}/{name}",
            f"{name}_",
            fold_share=fold_share,
        )

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as a later run would get."""
        return Warehouse(
            self.spark, self.root, self.prefix, self.buckets, self.fold_share
        )

    def name_of(self, layer: Layer, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.prefix}{layer}.{name}"

    def create_namespaces(self, *layers: Layer) -> None:
        """Create the namespaces for the given layers if they do not exist."""
        with self._lock:
            for layer in set(layers) - self._created:
                location = to_sql_literal(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
                )
                self._created.add(layer)

    def table(self, layer: Layer, name: str) -> Table:
        """Return a table that supports overwrites and upserts. It need not exist yet."""
        with self._lock:
            return self._tables.setdefault((layer, name), Table(self, layer, name))

    def daily_table(self, layer: Layer, name: str, day_column: str) -> DailyTable:
        """Return a table that is overwritten by date partition. It need not exist yet."""
        with self._lock:
            return self._tables.setdefault(
                (layer, name), DailyTable(self, layer, name, day_column)
            )

    def publish_view(self, layer: Layer, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self.create_namespaces(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(layer, name)} AS {query}")
        return self.spark.table(self.name_of(layer, name))

    def unused_folders(self) -> list[str]:
        """List orphaned data directories that no table references.

        A run deletes only the files it wrote. Directories left by earlier runs are listed here so
        that an operator can clean them up while no job is writing.
        """
        return [
            path
            for layer in Layer
            for name in self.files.names(f"{self.root}/{layer}")
            for path in Table(self, layer, name).unused_folders()
        ]
