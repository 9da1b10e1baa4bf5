"""An incremental corpus index made of a logarithmic number of sparse suffix arrays.

A full suffix array is several times larger than its text. To find matches of ``length`` bytes, it
is enough to index a content-defined sample of suffixes: in every window of that length, the suffix
whose leading bytes have the lowest hash (Grabowski and Raniszewski, "Sampling the Suffix Array with
Minimizers", 2015). Two equal windows select the same offset, so their suffixes share a prefix and
sort together. No match of at least ``length`` bytes is missed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, TextBlock, sliding_uint64, map_batches
from dealhouse.llm.documents import KEY_TYPE, with_document_key, reduce_disk_usage
from dealhouse.llm.sorted_tables import SortedTable
from dealhouse.session import shuffle_partitions, create_small_df, union_all
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import held

# A suffix starts at ``position`` and is the minimizer of the windows that start between
# ``most_back`` and ``least_back`` bytes before it.
_SUFFIX_SCHEMA = (
    f"prefix binary, doc {KEY_TYPE}, position int, most_back int, least_back int"
)
_MATCH_SCHEMA = f"doc {KEY_TYPE}, first int, last int"

_WINDOWS_PER_CHUNK = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixSample(NamedTuple):
    """A block's sampled suffixes: row, start offset, and first and last window selecting each."""

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _find_minimizers(data: np.ndarray, length: int, depth: int) -> np.ndarray:
    """Return each window's lowest-hash position among those with ``depth`` bytes in the window."""
    prefixes = sliding_uint64(data)[: len(data) - depth + 1] << np.uint64(
        8 * max(0, 8 - depth)
    )
    ranks = (prefixes * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
        len(prefixes), dtype=np.uint64
    )
    num_candidates, covered = length - depth + 1, 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return (ranks & _POSITION_MASK).view(np.int64)


def sample_suffixes(
    block: TextBlock, length: int, depth: int, at_once: int
) -> Iterator[SuffixSample]:
    """Yield the minimizer suffixes of windows within each text, in batches of about ``at_once``."""
    chunks: list[np.ndarray] = []
    num_buffered = 0
    for offset in range(0, len(block.data) - length + 1, _WINDOWS_PER_CHUNK):
        minimizers = _find_minimizers(
            block.data[offset : offset + _WINDOWS_PER_CHUNK + length - 1], length, depth
        )
        is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        low, high = np.searchsorted(block.bounds, [offset, offset + len(minimizers)])
        is_run_start[block.bounds[low:high] - offset] = True
        starts = np.flatnonzero(is_run_start)
        first = offset + starts
        row = block.rows_at(first)
        last = offset + np.append(starts[1:], len(minimizers)) - 1
        last = np.minimum(last, block.bounds[row + 1] - length)
        chunks.append(
            np.stack([row, offset + minimizers[starts], first, last])[:, first <= last]
        )
        num_buffered += chunks[-1].shape[1]
        if num_buffered >= at_once:
            yield SuffixSample(*np.concatenate(chunks, axis=1))
            chunks, num_buffered = [], 0
    if num_buffered:
        yield SuffixSample(*np.concatenate(chunks, axis=1))


def _build_suffix_batch(
    batch: pa.RecordBatch, block: TextBlock, prefixes: pa.Array, sample: SuffixSample
) -> pa.RecordBatch:
    offsets = {
        "position": sample.position - block.bounds[sample.row],
        "most_back": sample.position - sample.first,
        "least_back": sample.position - sample.last,
    }
    columns = {name: values.astype(np.int32) for name, values in offsets.items()}
    return pa.record_batch(
        {"prefix": prefixes, "doc": batch["doc"].take(sample.row), **columns}
    )


def _build_block_suffix_arrays(batches: Batches, length: int, depth: int) -> Batches:
    """Sort each block's suffixes and deduplicate them by prefix, keeping the first.

    Suffixes that share a prefix within a block are already matches. They are emitted as window
    ranges with a null prefix, so a passage is shuffled once per block however often it occurs.
    """
    for batch in batches:
        block = TextBlock.of(batch["text"])
        for sample in sample_suffixes(block, length, depth, at_once=200_000):
            prefixes = sliding_window_view(block.data, depth)[sample.position].view(
                f"S{depth}"
            )
            distinct, first_idx, inverse, counts = np.unique(
                prefixes.ravel(),
                return_index=True,
                return_inverse=True,
                return_counts=True,
            )
            buffers = [None, pa.py_buffer(distinct)]
            array = pa.Array.from_buffers(pa.binary(depth), len(first_idx), buffers)
            yield _build_suffix_batch(
                batch,
                block,
                array.cast(pa.binary()),
                SuffixSample(*(c[first_idx] for c in sample)),
            )

            row, _, first, last = (column[counts[inverse] > 1] for column in sample)
            if len(row):
                is_range_start = np.concatenate([[True], first[1:] != last[:-1] + 1])
                is_range_start[1:] |= row[1:] != row[:-1]
                ends = last[np.append(is_range_start[1:], True)]
                ranges = SuffixSample(
                    row[is_range_start], ends, first[is_range_start], ends
                )
                yield _build_suffix_batch(
                    batch, block, pa.nulls(len(ends), pa.binary()), ranges
                )


def _to_window_ranges(suffixes: DataFrame) -> DataFrame:
    return suffixes.selectExpr(
        "doc", "position - most_back AS first", "position - least_back AS last"
    )


def _union_suffix_arrays(arrays: list[DataFrame]) -> DataFrame:
    """Union suffix arrays, renaming ``prefix`` to ``run`` and adding the input index as ``array``.

    The arrays share the same bucketing, so each task merges one bucket from all of them without a
    shuffle. Spark only aligns the buckets if every branch of the union aliases its key.
    """
    return union_all(
        array.withColumnRenamed("prefix", "run").withColumn("array", F.lit(index))
        for index, array in enumerate(arrays)
    )


def merge_scan(new_df: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return all suffixes whose prefix occurs more than once, at least once in ``new_df``."""
    prefix_window = Window.partitionBy("run")
    is_match = (F.count("*").over(prefix_window) > 1) & (
        F.min("array").over(prefix_window) == 0
    )
    scanned = _union_suffix_arrays([new_df, *levels]).withColumn("matched", is_match)
    return (
        scanned.filter("matched")
        .withColumnRenamed("run", "prefix")
        .select(new_df.columns)
    )


def merge_levels(levels: list[DataFrame]) -> DataFrame:
    """Merge levels, keeping only the first suffix per prefix since matches are already recorded."""
    row_number = F.row_number().over(
        Window.partitionBy("run").orderBy("doc", "position")
    )
    merged = _union_suffix_arrays(levels).withColumn("place", row_number)
    return (
        merged.filter("place = 1")
        .withColumnRenamed("run", "prefix")
        .select(levels[0].columns)
    )


class SuffixIndex:
    """Suffix arrays and candidate duplicate ranges for all batches added so far.

    Each batch becomes a level, sorted by the first ``depth`` bytes of its suffixes. Levels whose
    sizes round down to the same power of two are compacted, so there are O(log n) levels and each
    suffix is rewritten O(log n) times. The index stores about one suffix per
    ``(length - depth) / 2`` bytes and does not store the texts.

    ``length``, ``depth`` and ``buckets`` are fixed when the index at ``path`` is created. Batches
    are added atomically, and only one job may write at a time. Compacted levels are deleted if
    this instance wrote them; those from earlier jobs remain on disk, unused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = 200,
        depth: int = 32,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = path
        self._files = Files(spark)
        self._state = {
            "length": length,
            "depth": min(depth, length),
            "buckets": buckets or shuffle_partitions(spark),
            "levels": [],
            "matches": [],
        }
        if versions := [
            name for name in self._files.names(f"{path}/states") if name.isdigit()
        ]:
            self._state = json.loads(
                self._files.read_text(f"{path}/states/{versions[-1]}")
            )

    @property
    def length(self) -> int:
        """The minimum match length, in bytes, that the index is guaranteed to find."""
        return self._state["length"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of input suffixes for each level, oldest first."""
        return [size for _, size in self._state["levels"]]

    def _level(self, path: str) -> SortedTable:
        return SortedTable(
            self._spark, path, _SUFFIX_SCHEMA, "prefix", self._state["buckets"]
        )

    def add(self, docs: DataFrame) -> None:
        """Index a batch, match it against existing levels, and compact levels of similar size."""
        build = partial(
            _build_block_suffix_arrays, length=self.length, depth=self._state["depth"]
        )
        arrays = map_batches(
            with_document_key(docs).select("doc", "text"), build, _SUFFIX_SCHEMA
        )
        level_path, matches_path = (
            self._files.new_folder(self._folder) for _ in range(2)
        )
        with reduce_disk_usage(self._spark):
            with held(arrays, size=F.count("prefix")) as (arrays, counts):
                new_level = self._level(level_path)
                new_level.append(new_level.dealt(arrays.filter("prefix IS NOT NULL")))
                existing_levels = [
                    self._level(path).read() for path, _ in self._state["levels"]
                ]
                _to_window_ranges(
                    merge_scan(new_level.read(), existing_levels)
                ).write.parquet(matches_path)
                _to_window_ranges(arrays.filter("prefix IS NULL")).write.parquet(
                    matches_path, mode="append"
                )
            levels, merged_paths = self._carry(
                [*self._state["levels"], [level_path, counts["size"]]]
            )

        state = {
            **self._state,
            "levels": levels,
            "matches": [*self._state["matches"], matches_path],
        }
        version = len(state["matches"])
        self._files.write_text(
            f"{self._folder}/states/{version:010}", json.dumps(state)
        )
        self._state = state
        for path in merged_paths:
            self._level(path).close()
            self._files.discard(path)

    def _carry(self, levels: list[list]) -> tuple[list[list], list[str]]:
        """Compact the newest levels by size tier; return the updated levels and merged paths."""
        start, size = len(levels) - 1, levels[-1][1]
        while start and levels[start - 1][1].bit_length() <= size.bit_length():
            start -= 1
            size += levels[start][1]
        merged_paths = [path for path, _ in levels[start:]]
        if len(merged_paths) == 1:
            return levels, []
        path = self._files.new_folder(self._folder)
        self._level(path).append(
            merge_levels([self._level(level).read() for level in merged_paths])
        )
        return [*levels[:start], [path, size]], merged_paths

    def matches(self) -> DataFrame:
        """Return candidate ranges (``doc``, ``first``, ``last``).

        Every duplicate window starts within one of these ranges.
        """
        if not self._state["matches"]:
            return create_small_df(self._spark, [], _MATCH_SCHEMA)
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(*self._state["matches"])
