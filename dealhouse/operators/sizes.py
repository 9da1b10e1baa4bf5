"""Broadcast and partitioning decisions based on the query planner's size estimates."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from dealhouse.session import shuffle_partitions

# Spark's minimum file split size is 4 MB, so an input of this size gets at most three tasks.
_SMALL_BYTES = 12 * 2**20
_BYTES_PER_TASK = 256 * 2**10
# Sorting this much on-disk data takes a few hundred MB of memory.
_BYTES_PER_SORT = 16 * 2**20
# The size Spark reports for a table with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for a table, a large overestimate after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_plan_size_bytes(source: JavaObject) -> int:
    return int(str(source.computeStats().sizeInBytes()))


def _buckets(source: JavaObject) -> int:
    table = source.catalogTable()
    is_bucketed = table.isDefined() and table.get().bucketSpec().isDefined()
    return table.get().bucketSpec().get().numBuckets() if is_bucketed else 0


def fraction_fits_broadcast(df: DataFrame, fraction: float) -> bool:
    """Check whether ``fraction`` of the plan's total input size fits the broadcast threshold."""
    return fraction * sum(
        map(_get_plan_size_bytes, _get_plan_leaves(df))
    ) <= _get_broadcast_threshold(df)


def estimate_sort_partitions(df: DataFrame) -> int:
    """Estimate how many partitions or buckets are needed for each to be sorted in memory.

    The session's shuffle partition count is doubled until it is enough for the largest source
    table, so the result rarely changes as a table grows. It is never less than the bucket count of
    a bucketed source, so rows can stay in their buckets without a shuffle.
    """
    spark = df.sparkSession
    relations = [
        source
        for source in _get_plan_leaves(df)
        if source.nodeName() == "LogicalRelation"
    ]
    max_source_bytes = max(
        (
            size
            for size in map(_get_plan_size_bytes, relations)
            if size < _UNKNOWN_BYTES
        ),
        default=0,
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_partitions = max([shuffle_partitions(spark), *map(_buckets, relations)])
    while (
        num_partitions * _BYTES_PER_SORT < max_source_bytes
        and 2 * num_partitions <= max_buckets
    ):
        num_partitions *= 2
    return num_partitions


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, so it is parsed in parallel."""
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes <= _SMALL_BYTES
        else df
    )
