"""Tables stored as plain Parquet and registered in the Spark catalog.

Parquet files are immutable, and a directory cannot be overwritten while it is being read. Every
write therefore goes to a new directory, and the table points to it only once the write completes.
Readers see either the old or the new snapshot, and a job that fails mid-write changes nothing.

Each version is also recorded in a small manifest file next to the data, so a warehouse can be
reopened from its directory alone when the catalog is not persistent. A table supports one writer
at a time, unless all writers use ``Table.update``.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import date
from hashlib import sha256
from threading import RLock
from typing import TYPE_CHECKING
from uuid import uuid4
from weakref import WeakValueDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.functions.sql_text import to_sql_literal, quoted
from dealhouse.operators.sizes import fraction_fits_broadcast, estimate_sort_partitions
from dealhouse.operators.skew import find_hot_keys, apply_bloom_filter
from dealhouse.session import shuffle_partitions, create_small_df

if TYPE_CHECKING:
    from dealhouse.storage.warehouse import Layer, Warehouse

# Deltas are compacted into the preceding segment once they exceed this fraction of its size.
COMPACTION_THRESHOLD = 0.1
# A key that fills this fraction of a bucket in the source may fill a whole bucket in a subset.
_CANDIDATE_FRACTION = 0.25

# Instances of the same table share a lock because they share a catalog entry.
_LOCKS: WeakValueDictionary[str, RLock] = WeakValueDictionary()


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version: one directory per date, or a base directory keyed by ``""``.

    The base may be followed by delta directories, each overriding all earlier ones by ``key``.
    """

    number: int
    columns: str
    folders: dict[str, str]
    layout: str
    key: str = ""

    def to_text(self, table_dir: str) -> str:
        """Serialize to JSON with paths relative to ``table_dir``, so the warehouse can be moved."""
        paths = {
            day: path.removeprefix(f"{table_dir}/")
            for day, path in self.folders.items()
        }
        return json.dumps(asdict(self) | {"folders": paths}, indent=1)

    @classmethod
    def from_text(cls, text: str, table_dir: str) -> _Manifest:
        """Deserialize a manifest written by ``to_text``."""
        fields = json.loads(text)
        paths = {
            d: p if ":/" in p else f"{table_dir}/{p}"
            for d, p in fields["folders"].items()
        }
        return cls(**fields | {"folders": paths})


class PublishedTable(ABC):
    """Base class that manages a table's manifest and catalog entry.

    Threads must hold ``lock`` for the duration of a read-modify-write.
    """

    _PROPERTY = "dealhouse.pointer"

    def __init__(self, warehouse: Warehouse, layer: Layer, name: str) -> None:
        self.warehouse = warehouse
        self.layer = layer
        self.name = warehouse.name_of(layer, name)
        self.folder = f"{warehouse.root}/{layer}/{name}"
        self._spark = warehouse.spark
        self._files = warehouse.files
        self.lock = _LOCKS.setdefault(self.folder, RLock())
        self._pointer: _Manifest | None = None
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self._current() is not None

    def version(self) -> int:
        """Return the current version number, or 0 if the table has never been published."""
        manifest = self._current()
        return manifest.number if manifest else 0

    def read(self) -> DataFrame:
        """Read the latest published version."""
        if not self.exists():
            raise LookupError(f"{self.name} has not been built")
        return self._spark.table(self.name)

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0

    def stored_bytes(self) -> int:
        """Return the total size in bytes of the current version's data files."""
        return (
            sum(map(self._files.size, self._pointer.folders.values()))
            if self.exists()
            else 0
        )

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by superseded or aborted writes."""
        manifest = self._stored_pointer()
        if manifest is None:
            return []
        active_paths = set(manifest.folders.values())
        partition_roots = {
            path.rpartition("/")[0] for day, path in manifest.folders.items() if day
        }
        listed_paths = {
            f"{parent}/{name}"
            for parent in {self.folder} | partition_roots
            for name in self._files.names(parent)
            if not name.startswith(("_", "."))
        }
        return sorted(listed_paths - active_paths - partition_roots)

    def _pointer_path(self, version: int) -> str:
        return f"{self.folder}/_pointers/{version:010d}"

    def _stored_pointer(self) -> _Manifest | None:
        manifest = self._pointer
        if manifest is None:
            filenames = self._files.names(f"{self.folder}/_pointers")
            version = max(
                (int(name) for name in filenames if name.isdigit()), default=1
            )
        else:
            version = manifest.number + 1
        while text := self._files.read_text(self._pointer_path(version)):
            manifest = _Manifest.from_text(text, self.folder)
            version = version + 1
        return manifest

    def _current(self) -> _Manifest | None:
        with self.lock:
            stored_manifest = self._stored_pointer()
            if stored_manifest != self._pointer:
                self._register(stored_manifest)
                self._pointer = stored_manifest
            return stored_manifest

    def _publish(
        self,
        schema: str,
        paths: dict[str, str],
        layout: str = "",
        key: str = "",
        after: int | None = None,
    ) -> None:
        """Commit the next manifest. If ``after`` is given, it must still be the current version."""
        with self.lock:
            old = self._current()
            base_version = (old.number if old else 0) if after is None else after
            new = _Manifest(base_version + 1, schema, paths, layout, key)
            self._files.write_text(
                self._pointer_path(new.number), new.to_text(self.folder)
            )
            if old and (old.columns, old.layout, old.key) == (schema, layout, key):
                self._repoint(old.folders, new)
            else:
                self._register(new)
            self._pointer = new
            # Retain newly superseded directories for one more write, for in-flight readers.
            for path in self._superseded:
                self._files.discard(path)
            self._superseded = (
                set(old.folders.values()) - set(paths.values()) if old else set()
            )

    def _register(self, manifest: _Manifest) -> None:
        """Register the external table or view in the catalog, or refresh it if already current."""
        self.warehouse.create_namespaces(self.layer)
        if self._spark.catalog.tableExists(self.name):
            properties = dict(
                self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            registered_path = properties.get(self._PROPERTY, "")
            if registered_path == self._pointer_path(manifest.number):
                self._spark.catalog.refreshTable(self.name)
                return
            if not registered_path.startswith(f"{self.folder}/"):
                raise ValueError(
                    f"{self.name} is not a table of this warehouse; set a prefix"
                )
            is_view = self._spark.catalog.getTable(self.name).tableType == "VIEW"
            self._spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {self.name}")
        self._create(manifest)

    def _properties(self, manifest: _Manifest | None) -> str:
        path = self._pointer_path(manifest.number if manifest else 0)
        return f"TBLPROPERTIES ('{self._PROPERTY}' = {to_sql_literal(path)})"

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    @abstractmethod
    def _create(self, manifest: _Manifest) -> None:
        """Create the catalog entry."""

    @abstractmethod
    def _repoint(self, old_paths: dict[str, str], manifest: _Manifest) -> None:
        """Switch the catalog entry from ``old_paths`` to the manifest's data directories."""


class Table(PublishedTable):
    """A table that supports full overwrites and upserts by key.

    Rewriting a large table for a small batch is expensive, so upserts use merge-on-read: only the
    batch is written, as a delta segment, and the table becomes a view that applies the deltas to
    the base segment. Deltas are compacted into an older segment once they exceed the warehouse's
    ``fold_share`` of its size. This keeps the segment count low and the write volume proportional
    to the changes. Compaction never changes the table's contents.
    """

    def replace(
        self,
        df: DataFrame,
        bucket_by: str | None = None,
        unique: bool = False,
        skew_reference_df: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and read the result back.

        ``bucket_by`` is the key for later merges. Checking it for bucket skew evaluates ``df`` an
        extra time. That is skipped if the key is known to be ``unique``, or if there are no hot
        keys in ``skew_reference_df``, the stored data that ``df`` is selected from.
        """
        buckets = self._buckets(df, bucket_by, unique, skew_reference_df)
        layout = (
            f"CLUSTERED BY ({quoted(bucket_by)}) INTO {buckets} BUCKETS"
            if buckets
            else ""
        )
        path = self._write(df, bucket_by, buckets)
        # Keep an existing view as a view, so readers never find the catalog entry missing.
        is_view = bucket_by and self.exists() and self._pointer.key
        self._publish(_schema_ddl(df), {"": path}, layout, bucket_by if is_view else "")
        return self.read()

    def merge(
        self,
        batch_df: DataFrame,
        key: str,
        deletes_df: DataFrame | None = None,
        unique: bool = False,
        skew_reference_df: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically delete rows with a key in ``batch_df`` or ``deletes_df`` and insert the batch.

        The batch must have the table's columns and may have any number of rows per key. Null keys
        never match. ``unique`` and ``skew_reference_df`` work as in ``replace`` and also apply to
        the deleted keys. If the merge triggers a full compaction, a ``unique`` key is assumed to be
        unique across the whole table.
        """
        if not self.exists():
            return self.replace(batch_df, key, unique, skew_reference_df)
        delta_df = batch_df.select(
            *map(quoted, self.read().columns), F.lit(False).alias("_removed")
        )
        if deletes_df is not None:
            tombstones_df = deletes_df.select(key, F.lit(True).alias("_removed"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_part(
            list(self._pointer.folders.values()),
            delta_df,
            key,
            unique,
            skew_reference_df,
        )

        paths = list(self._pointer.folders.values())
        sizes = list(map(self._files.size, paths))
        start = len(paths) - 1
        while (
            start and sum(sizes[start:]) > self.warehouse.fold_share * sizes[start - 1]
        ):
            start -= 1
        if not start:
            return self.fold(unique)
        if len(paths[start:]) > 1:
            delta_queries = [
                f"SELECT * FROM {self._part(path)}" for path in paths[start:]
            ]
            compacted_df = self._spark.sql(
                _build_merge_on_read_sql(delta_queries, self._pointer)
            )
            self._add_part(paths[:start], compacted_df, key, unique)
        return self.read()

    def fold(self, unique: bool = False) -> DataFrame:
        """Compact any deltas into a new base segment. See ``replace`` for ``unique``."""
        df = self.read()
        has_deltas = len(self._pointer.folders) > 1
        return self.replace(df, self._pointer.key, unique) if has_deltas else df

    def recent(self) -> DataFrame | None:
        """Return the latest delta without tombstones, or None if the table is fully compacted."""
        *older_paths, latest_path = self._current().folders.values()
        if not older_paths:
            return None
        return (
            self._spark.table(self._part(latest_path))
            .filter("NOT _removed")
            .drop("_removed")
        )

    def placed(self) -> DataFrame:
        """Read the table with a physical row ID, ``place``, made of file path hash and row index.

        The ID distinguishes duplicate rows and is stable across scans.
        """
        row_id_expr = "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index) AS place"
        df = self.read()
        if not self._pointer.key:
            return df.selectExpr("*", row_id_expr)
        return self._spark.sql(self._view(self._pointer, row_id_expr))

    def matching(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Return stored rows with a key in the batch; a Bloom filter avoids shuffling the rest."""
        return apply_bloom_filter(self.read(), batch_df, [key]).join(
            batch_df.select(key), key, "left_semi"
        )

    def update(self, schema: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a small table by applying ``transform``, retrying on write conflicts."""
        while True:
            manifest = self._stored_pointer()
            if manifest is None:
                df = transform(create_small_df(self._spark, [], schema))
            else:
                df = transform(
                    self._spark.read.schema(manifest.columns).parquet(
                        manifest.folders[""]
                    )
                )
            with suppress(FileExistsError):
                paths = {"": self._write(df)}
                return self._publish(
                    _schema_ddl(df), paths, after=manifest.number if manifest else 0
                )

    def create_if_missing(self, schema: str) -> None:
        """Create an empty table, unless it exists or another job creates it concurrently."""
        with self.lock, suppress(FileExistsError):
            if not self.exists():
                empty_df = create_small_df(self._spark, [], schema)
                self._publish(
                    _schema_ddl(empty_df), {"": self._write(empty_df)}, after=0
                )

    def adopt(self, path: str, schema: str) -> DataFrame:
        """Point the table at existing Parquet data, which is never copied or modified."""
        self._publish(schema, {"": self._files.absolute(path)})
        return self.read()

    def _buckets(
        self,
        df: DataFrame,
        key: str | None,
        unique: bool,
        skew_reference_df: DataFrame | None,
    ) -> int:
        """Choose a bucket count that lets merge-on-read avoid a shuffle, or 0 for no bucketing.

        Bucketing is unnecessary while all delta keys can be broadcast. It is also skipped if a hot
        key would fill a whole bucket, since all its rows would go to one task. Unless the warehouse
        sets a fixed count, the count is then scaled so that each bucket can be sorted in memory.
        """
        buckets = self.warehouse.buckets
        if not key or not buckets and fraction_fits_broadcast(df, COMPACTION_THRESHOLD):
            return 0
        buckets = buckets or shuffle_partitions(self._spark)
        if not unique and _has_bucket_skew(df, key, buckets, skew_reference_df):
            return 0
        return self.warehouse.buckets or estimate_sort_partitions(df)

    def _write(self, df: DataFrame, key: str | None = None, buckets: int = 0) -> str:
        path = self._files.new_folder(self.folder)
        if buckets:
            self._write_buckets(df.repartition(buckets, key), path, key, buckets)
        else:
            df.write.parquet(path)
        return path

    def _write_buckets(self, df: DataFrame, path: str, key: str, buckets: int) -> None:
        # Spark supports bucketed writes only through the catalog. The temporary table is external,
        # so dropping it leaves the data files in place.
        temp_table = f"{self.name}_{uuid4().hex}"
        self.warehouse.create_namespaces(self.layer)
        df.write.bucketBy(buckets, key).saveAsTable(
            temp_table, format="parquet", path=path
        )
        self._spark.sql(f"DROP TABLE {temp_table}")

    def _add_part(
        self,
        older_paths: list[str],
        delta_df: DataFrame,
        key: str,
        unique: bool = False,
        skew_reference_df: DataFrame | None = None,
    ) -> None:
        """Write a delta with the base segment's bucketing and publish it after ``older_paths``."""
        schema = self._pointer.columns
        layout = self._pointer.layout
        buckets = int(layout.split()[-2]) if layout else 0
        if (
            buckets
            and not unique
            and _has_bucket_skew(delta_df, key, buckets, skew_reference_df)
        ):
            # Skip the shuffle so each task writes its rows for the hot key to a separate file.
            delta_path = self._files.new_folder(self.folder)
            self._write_buckets(delta_df, delta_path, key, buckets)
        else:
            delta_path = self._write(delta_df, key, buckets)
        paths = {
            str(index or ""): path
            for index, path in enumerate([*older_paths, delta_path])
        }
        self._publish(schema, paths, layout, key)

    def _part(self, path: str) -> str:
        """Return the catalog name of the base or delta segment stored at ``path``."""
        return f"{self.name}_{sha256(path.encode()).hexdigest()[:12]}"

    def _external(self, name: str, schema: str, layout: str, path: str) -> str:
        return (
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet {layout}"
            f" LOCATION {to_sql_literal(path)}"
        )

    def _view(self, manifest: _Manifest, *extra_exprs: str) -> str:
        """Register the table's segments in the catalog and return the merge-on-read query."""
        queries = []
        for is_delta, path in manifest.folders.items():
            name = self._part(path)
            schema = (
                f"{manifest.columns}, _removed boolean"
                if is_delta
                else manifest.columns
            )
            self._spark.sql(self._external(name, schema, manifest.layout, path))
            exprs = (
                [*extra_exprs, "*"]
                if is_delta
                else [*extra_exprs, "*", "false AS _removed"]
            )
            queries.append(f"SELECT {', '.join(exprs)} FROM {name}")
        return f"SELECT * EXCEPT (_removed) FROM ({_build_merge_on_read_sql(queries, manifest)}) WHERE NOT _removed"

    def _create(self, manifest: _Manifest) -> None:
        properties = self._properties(manifest)
        if manifest.key:
            self._spark.sql(
                f"CREATE VIEW {self.name} {properties} AS {self._view(manifest)}"
            )
        else:
            ddl = self._external(
                self.name, manifest.columns, manifest.layout, manifest.folders[""]
            )
            self._spark.sql(f"{ddl} {properties}")

    def _repoint(self, old_paths: dict[str, str], manifest: _Manifest) -> None:
        if not manifest.key:
            self._alter(f"SET LOCATION {to_sql_literal(manifest.folders[''])}")
            self._alter(f"SET {self._properties(manifest)}")
            return
        self._spark.sql(f"ALTER VIEW {self.name} AS {self._view(manifest)}")
        self._spark.sql(f"ALTER VIEW {self.name} SET {self._properties(manifest)}")
        for path in set(old_paths.values()) - set(manifest.folders.values()):
            self._spark.sql(f"DROP TABLE IF EXISTS {self._part(path)}")


def _has_bucket_skew(
    df: DataFrame, key: str, buckets: int, skew_reference_df: DataFrame | None
) -> bool:
    if skew_reference_df is not None and not find_hot_keys(
        skew_reference_df, [key], _CANDIDATE_FRACTION / buckets
    ):
        return False
    return bool(find_hot_keys(df, [key], share=1 / buckets))


def _build_merge_on_read_sql(segment_queries: list[str], manifest: _Manifest) -> str:
    """Build a query in which each of ``segment_queries`` overrides the earlier ones by key."""
    query, *delta_queries = segment_queries
    hint = "/*+ SHUFFLE_HASH(newer) */" if manifest.layout else ""
    for delta_query in delta_queries:
        query = (
            f"SELECT {hint} older.* FROM ({query}) AS older ANTI JOIN ({delta_query}) AS newer"
            f" ON older.{quoted(manifest.key)} = newer.{quoted(manifest.key)} UNION ALL {delta_query}"
        )
    return query


class DailyTable(PublishedTable):
    """A date-partitioned table whose partitions can be read, overwritten or dropped separately."""

    def __init__(
        self, warehouse: Warehouse, layer: Layer, name: str, day_column: str
    ) -> None:
        super().__init__(warehouse, layer, name)
        self.day_column = day_column

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(map(date.fromisoformat, self._day_folders()))

    def replace_days(self, df: DataFrame) -> DataFrame:
        """Overwrite the date partitions present in ``df``, leaving all others untouched."""
        path = self._files.new_folder(self.folder)
        df.write.partitionBy(self.day_column).parquet(path)
        partition_prefix = f"{self.day_column}="
        new_partitions = {
            date.fromisoformat(
                name.removeprefix(partition_prefix)
            ).isoformat(): f"{path}/{name}"
            for name in self._files.names(path)
            if name.startswith(partition_prefix)
        }
        layout = f"PARTITIONED BY ({quoted(self.day_column)})"
        self._publish(_schema_ddl(df), self._day_folders() | new_partitions, layout)
        return self.read()

    def drop_days(self, days: Iterable[date]) -> None:
        """Drop the given date partitions, deleting their files only if this run wrote them."""
        paths = self._day_folders()
        dropped_paths = [
            paths.pop(day) for day in map(date.isoformat, days) if day in paths
        ]
        if dropped_paths:
            self._publish(self._pointer.columns, paths, self._pointer.layout)
        for path in dropped_paths:
            self._files.discard(path)

    def _day_folders(self) -> dict[str, str]:
        manifest = self._current()
        return dict(manifest.folders) if manifest else {}

    def _create(self, manifest: _Manifest) -> None:
        # The catalog entry is marked as current only after its partitions are registered.
        self._spark.sql(
            f"CREATE TABLE {self.name} ({manifest.columns}) USING parquet {manifest.layout}"
            f" LOCATION {to_sql_literal(self.folder)} {self._properties(None)}"
        )
        self._repoint({}, manifest)

    def _repoint(self, old_paths: dict[str, str], manifest: _Manifest) -> None:
        new_paths = manifest.folders

        def partition_spec(day: str) -> str:
            return f"PARTITION ({quoted(self.day_column)} = '{day}')"

        if added_days := sorted(new_paths.keys() - old_paths.keys()):
            clauses = (
                f"{partition_spec(day)} LOCATION {to_sql_literal(new_paths[day])}"
                for day in added_days
            )
            self._alter(f"ADD {' '.join(clauses)}")
        for day in sorted(new_paths.keys() & old_paths.keys()):
            if new_paths[day] != old_paths[day]:
                self._alter(
                    f"{partition_spec(day)} SET LOCATION {to_sql_literal(new_paths[day])}"
                )
        if dropped_days := sorted(old_paths.keys() - new_paths.keys()):
            self._alter(f"DROP {', '.join(map(partition_spec, dropped_days))}")
        self._alter(f"SET {self._properties(manifest)}")


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in df.dtypes)
