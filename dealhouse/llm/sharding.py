"""Assign documents to shards of bounded size, keeping each group in a single shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.best_fit import best_fit_decreasing, best_fit_into_bins
from dealhouse.llm.blocks import Batches, map_batches
from dealhouse.llm.documents import id_sort_key, reduce_disk_usage, text_or_empty
from dealhouse.operators.ordering import with_row_number
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import held, materialize

# Per-record overhead in a shard, in addition to the text.
RECORD_BYTES = 8


def _assign_groups_to_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign each ``group`` to a ``shard`` based on its ``weight``.

    Only the weight histogram is collected to the driver: n bytes in total allow fewer than sqrt(2n)
    distinct weights. The broadcast plan has about one entry per weight plus one per shard.
    """
    histogram = (
        groups.groupBy("weight").count().toArrow().sort_by([("weight", "descending")])
    )
    weights, counts = (column.to_numpy() for column in histogram.columns)
    if shards is None:
        plan = best_fit_decreasing(weights, counts, capacity)
    else:
        plan = best_fit_into_bins(weights, counts, shards)
    broadcast_plan = groups.sparkSession.sparkContext.broadcast(
        (np.array(plan.ends, np.int64), np.array(plan.bins, np.int32))
    )

    def lookup_shards(batches: Batches) -> Batches:
        ends, bins = broadcast_plan.value
        for batch in batches:
            shard_ids = bins[np.searchsorted(ends, batch["rank"].to_numpy())]
            yield pa.record_batch({"group": batch["group"], "shard": shard_ids})

    ranked = with_row_number(groups, [F.desc("weight"), "group"], "rank")
    return map_batches(ranked, lookup_shards, "group binary, shard int")


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
    record: Column | None = None,
) -> DataFrame:
    """Pack groups by best-fit decreasing; return ``shard``, ``slot``, ``size``, ``record`` per row.

    Pass ``capacity`` in bytes to use as few shards as the heuristic can, or ``shards`` to get at
    most that many of nearly equal size. A document's ``size`` is its UTF-8 byte length plus
    ``RECORD_BYTES``. Rows with the same ``group`` always share a shard, with null treated as empty.
    A group that exceeds the capacity gets its own shard. Groups of equal weight are ordered by
    digest.

    ``slot`` is the 0-based row number within a shard, ordered by id. Every input row gets its own
    slot, including duplicates and rows with null ids. ``record`` is the payload to pass through,
    by default a struct of all columns. No stage collects a group or a shard into a single task, so
    ``.write.partitionBy("shard")`` writes each shard in parallel.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_key = F.col(group) if isinstance(group, str) else group
    rows = docs.select(
        F.unhex(F.sha2(F.coalesce(group_key.cast("string"), F.lit("")), 256)).alias(
            "group"
        ),
        (F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES).alias("size"),
        id_sort_key().alias("id"),
        (F.struct("*") if record is None else record).alias("record"),
    )
    with reduce_disk_usage(docs.sparkSession), held(rows) as (rows, _):
        with held(rows.groupBy("group").agg(F.sum("size").alias("weight"))) as (
            groups,
            _,
        ):
            assignments = materialize(
                _assign_groups_to_shards(groups, capacity, shards)
            )
        ranked = with_row_number(
            lookup_join(rows, assignments, ["group"]).drop("group"),
            ["shard", "id"],
            "place",
        )
        shard_offsets = materialize(
            ranked.groupBy("shard").agg(F.min("place").alias("start"))
        )
    return lookup_join(ranked, shard_offsets, ["shard"], row_key="place").selectExpr(
        "shard", "place - start AS slot", "size", "record"
    )
