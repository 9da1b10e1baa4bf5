"""Per-key deduplication and comparison of row versions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dealhouse.operators.sizes import estimate_sort_partitions
from dealhouse.operators.skew import (
    key_hash,
    apply_bloom_filter,
    apply_with_hot_key_isolation,
)

_SLICE_SECONDS = 60


def window_by_key(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, hash first for faster sorting; see ``key_hash``."""
    return Window.partitionBy(key_hash(keys), *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, treating null as a regular key value.

    Spark also applies the top-1 limit before the shuffle, so even a hot key shuffles only one row
    per input partition.
    """
    row_number = F.row_number().over(window_by_key(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def prefilter_latest(df: DataFrame, key: str, time_col: Column) -> DataFrame:
    """Return a superset of the rows with the maximum ``time_col`` per key. Nulls sort lowest.

    Only keys and times are shuffled, so most superseded rows are dropped map-side. See
    ``split_by_bloom_filter`` for the false positive rate.
    """
    timestamped_df = df.withColumn("_time", time_col)
    latest_df = timestamped_df.groupBy(key).agg(F.max("_time").alias("_time"))
    return apply_bloom_filter(timestamped_df, latest_df, [key, "_time"], layers=2).drop(
        "_time"
    )


def latest_batch_per_key(df: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Return all rows from each key's latest batch, plus all rows with a null key.

    This is equivalent to upserting the batches in order. Only candidate rows are shuffled, and by
    the key alone, so a bucketed write needs no second shuffle.
    """
    max_batch = F.max(batch_col)

    def with_latest_batch(subset_df: DataFrame, hot: bool) -> DataFrame:
        if hot:
            max_batch_df = subset_df.groupBy(key).agg(max_batch.alias("_last_batch"))
            return subset_df.join(F.broadcast(max_batch_df), key, "left")
        return subset_df.withColumn("_last_batch", max_batch.over(window_by_key(key)))

    candidates_df = prefilter_latest(
        df, key, F.when(F.col(key).isNotNull(), F.col(batch_col))
    )
    should_keep = F.col(key).isNull() | (F.col(batch_col) == F.col("_last_batch"))
    num_partitions = estimate_sort_partitions(df)
    annotated_df = apply_with_hot_key_isolation(
        candidates_df, key, with_latest_batch, skewed_like=df, partitions=num_partitions
    )
    return annotated_df.filter(should_keep).select(df.columns)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by key without a shuffle. Duplicates across batches remain.

    In streaming queries, Spark shuffles every row before dropping duplicates. This adds the missing
    map-side step, so that all duplicates of a hot key are not shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def with_previous_row(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str], hot: bool = False
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null if none.

    With ``hot``, each key is partitioned into one-minute slices, and only the first and last row of
    each slice are shuffled to a single task. This requires unique timestamps within each key.
    """
    values = F.struct(*columns)
    if not hot:
        return df.withColumn(
            "previous", F.lag(values).over(window_by_key(key).orderBy(time_col))
        )

    minute = F.floor(F.unix_seconds(time_col) / _SLICE_SECONDS)
    slice_window = window_by_key(key, "_slice").orderBy(time_col)
    sliced_df = df.withColumn("_slice", minute).withColumns(
        {
            "previous": F.lag(values).over(slice_window),
            "_next": F.lead(time_col).over(slice_window),
        }
    )
    # Move the boundary rows into one extra (null) slice, where lag() links the first row of each
    # slice to the last row of the preceding one.
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    return (
        sliced_df.withColumn("_slice", F.when(is_interior, F.col("_slice")))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(values).over(slice_window))
        )
        .drop("_slice", "_next")
    )
