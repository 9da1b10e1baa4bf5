"""Bucketed, sorted Parquet tables that Spark can merge without a shuffle."""

from __future__ import annotations

import hashlib
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from dealhouse.session import settings
from dealhouse.storage.files import Files


class SortedTable:
    """An external table at ``path``, bucketed by ``key`` and sorted by it within each file.

    The catalog entry only declares this layout to Spark. Any session that opens the path with the
    same arguments recreates it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, buckets: int
    ) -> None:
        files = Files(spark)
        files.make_folder(path)
        location = files.absolute(path)
        self._spark = spark
        self._key = key
        self._buckets = buckets
        self._name = f"sorted_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        escaped = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{escaped}'"
        )

    def read(self) -> DataFrame:
        """Refresh the table and return its current rows."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def aligned(self) -> AbstractContextManager[None]:
        """Temporarily set shuffle partitions so that shuffles on the key match the buckets."""
        return settings(
            self._spark, {"spark.sql.shuffle.partitions": str(self._buckets)}
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's bucketing."""
        return df.repartition(self._buckets, self._key)

    def append(self, df: DataFrame) -> None:
        """Append rows. If ``df`` is partitioned by bucket, each bucket gains one sorted file."""
        df.write.insertInto(self._name)

    def close(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
