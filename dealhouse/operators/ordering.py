"""Exact row numbers, ranks and medians without moving a table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, below the partition id.
_ROW_BITS = 33
# Median histogram resolution: values that differ by more than about 0.1% fall into different bins.
_BINS_PER_LOG_UNIT = 1_000


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers, starting at 1, in the given order.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. The input partition id is the last sort key, so large groups of ties are
    split too. Range bounds are sampled, so the sorted rows are materialized to keep them stable.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .withColumn(output_col, F.monotonically_increasing_id())
        .drop("_origin")
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(p, 0) for p in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )


def with_descending_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the SQL ``RANK`` by descending ``value_col``, which must be non-null."""
    numbered_df = with_row_number(df, [F.desc(value_col)], "_position")
    ranks_df = numbered_df.groupBy(value_col).agg(F.min("_position").alias(output_col))
    return lookup_join(numbered_df, ranks_df, [value_col], row_key="_position").select(
        *df.columns, output_col
    )


def summarize_with_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact ``count``, ``mean``, ``median`` and ``max`` of an integer column per group.

    Spark's built-in median holds all of a group's values in one task. Instead, a log-scale
    histogram locates the one or two bins containing each group's median, and only their distinct
    values are sorted. Null keys form their own group; null values are ignored.
    """
    value = F.col(value_col)
    bin_index = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    # Wrap the group key in a struct to make the join below null-safe.
    values_df = materialize(
        df.filter(value.isNotNull()).select(
            F.struct(group_col).alias("group"),
            bin_index.alias("bin"),
            value.alias("value"),
        )
    )
    group_window = Window.partitionBy("group")
    histogram_df = (
        values_df.groupBy("group", "bin")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("sum(CAST(value AS decimal(28,0))) AS total"),
            F.expr("max(value) AS top"),
        )
        .select(
            "group",
            "bin",
            "size",
            (F.sum("size").over(group_window.orderBy("bin")) - F.col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("count"),
            F.sum("total").over(group_window).alias("sum"),
            F.max("top").over(group_window).alias("max"),
        )
    )
    contains_median = "2 * below <= count AND count <= 2 * (below + size)"
    median_bins_df = histogram_df.filter(contains_median).drop("size")
    bin_window = Window.partitionBy("group", "bin").orderBy("value")
    return (
        lookup_join(values_df, median_bins_df, ["group", "bin"], "inner")
        .groupBy("group", "bin", "below", "count", "sum", "max", "value")
        .agg(F.expr("count(*) AS size"))
        .withColumn(
            "below", F.col("below") + F.sum("size").over(bin_window) - F.col("size")
        )
        .filter(contains_median)
        .groupBy("group", "count", "sum", "max")
        .agg(F.avg("value").alias("median"))
        .selectExpr(
            "group.*", "count", "CAST(sum AS double) / count AS mean", "median", "max"
        )
    )
