"""Exact deduplication of incoming batches against a persistent digest index."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.documents import (
    id_sort_key,
    id_from_sort_key,
    reduce_disk_usage,
    text_or_empty,
)
from dealhouse.llm.sorted_tables import SortedTable
from dealhouse.operators.skew import lookup_join
from dealhouse.session import shuffle_partitions
from dealhouse.storage.files import Files
from dealhouse.storage.scratch import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def compute_text_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``digest``, the SHA-256 of the text with whitespace runs collapsed.

    Each input row yields one row, with a unique row id in ``place`` to distinguish duplicates.
    This is the only step that reads texts, and it needs no shuffle.
    """
    digest = F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " "), 256)
    )
    row_id = F.monotonically_increasing_id()
    return materialize(
        docs.select("doc_id", digest.alias("digest"), row_id.alias("place"))
    )


class DigestIndex:
    """A persistent mapping from each text digest seen so far to the id of the retained document.

    The index is stored in ``folder``, bucketed and sorted by digest, and is never shuffled or
    rewritten. ``buckets`` is fixed at creation; aim for about ten million digests per bucket.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        files = Files(spark)
        stored_buckets = files.read_text(f"{folder}/buckets")
        if stored_buckets is None:
            stored_buckets = str(buckets or shuffle_partitions(spark))
            files.write_text(f"{folder}/buckets", stored_buckets)
        schema = "digest binary, keep_id long"
        self._table = SortedTable(
            spark, f"{folder}/digests", schema, "digest", int(stored_buckets)
        )

    def entries(self) -> DataFrame:
        """Return ``digest`` and ``keep_id``, one row per distinct text."""
        return self._table.read()

    def add(self, digests: DataFrame) -> None:
        """Append new ``compute_text_digests`` digests, each with its minimum id.

        New digests are found with a sort-merge anti-join. Adding a batch is idempotent: a retry
        changes nothing, or completes an interrupted attempt.
        """
        min_ids = digests.groupBy("digest").agg(
            id_from_sort_key(F.min(id_sort_key())).alias("keep_id")
        )
        with self._table.aligned():
            self._table.append(
                min_ids.join(self.entries().hint("merge"), "digest", "left_anti")
            )

    def verdicts(self, digests: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

        The digests must already be indexed. ``group_size`` counts the input rows with that text.
        Large groups are pre-aggregated before the shuffle and salted in the join.
        """
        id_counts = digests.groupBy("digest", "doc_id").agg(
            F.count("*").alias("rows"), F.min("place").alias("first")
        )
        duplicates = materialize(
            id_counts.filter("rows > 1").select(
                "digest", id_sort_key().alias("id"), "first"
            )
        )
        group_sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
        with self._table.aligned():
            groups = materialize(
                group_sizes.join(self.entries().hint("merge"), "digest")
            )
        keyed_digests = digests.withColumn("id", id_sort_key())
        joined = lookup_join(
            keyed_digests, duplicates, ["digest", "id"], row_key="place"
        )
        return lookup_join(
            joined, groups, ["digest"], row_key="place", skewed_like=digests
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND place = coalesce(first, place) AS kept",
            "digest",
        )


def deduplicate(docs: DataFrame, index: DigestIndex, num_batches: int = 1) -> DataFrame:
    """Add documents to the index and return their ``DigestIndex.verdicts``.

    An already indexed text keeps its existing document; otherwise the smallest id is kept, with
    null ids last. Null and empty texts are equal. Each input row yields one output row, and exactly
    one is marked ``kept`` for each new text, even if that row is duplicated.

    A large backlog can be split into ``num_batches`` ascending id ranges, each written before the
    next starts. The result is the same.
    """
    with reduce_disk_usage(docs.sparkSession):
        digests = compute_text_digests(docs)
        quantiles = [i / num_batches for i in range(1, num_batches)]
        bounds = (
            digests.agg(F.percentile_approx(id_sort_key(), quantiles)).first()[0]
            if quantiles
            else None
        )
        for low, high in pairwise([None, *(bounds or []), None]):
            batch = digests if low is None else digests.filter(id_sort_key() > low)
            index.add(batch if high is None else batch.filter(id_sort_key() <= high))
        return index.verdicts(digests)
