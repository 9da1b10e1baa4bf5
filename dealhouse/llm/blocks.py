"""Helpers for processing text as NumPy arrays inside tasks, in blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import dealhouse
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TextBlock:
    """Texts in a contiguous byte buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte position, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Yield slices of whole texts totaling at most ``max_bytes``; a longer text gets its own."""
    bounds = TextBlock.of(texts).bounds
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20) -> Batches:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], max_bytes)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the workers."""

    def run_and_release_memory(batches: Batches) -> Batches:
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    share_library(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


@cache
def share_library(spark: SparkSession) -> None:
    """Ship this library to the session's Python workers, so they do not need it installed."""
    package = Path(dealhouse.__file__).parent
    if not package.is_dir():
        return  # Imported from an archive, which Spark has already distributed.
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    files = Files(spark)
    path = files.absolute(f"{files.new_folder(get_checkpoint_dir(spark))}.zip")
    files.write_bytes(path, content.getvalue())
    spark.sparkContext.addPyFile(path)
