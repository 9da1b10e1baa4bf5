"""Helpers for keying documents in narrow tables and joining results back to their texts."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.operators.skew import split_by_bloom_filter
from dealhouse.session import settings

KEY_TYPE = "struct<id: long, variant: long>"
_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def id_from_sort_key(sort_key: Column | str) -> Column:
    """Convert an ``id_sort_key`` back to the original id."""
    return F.nullif(sort_key, F.lit(_MAX_ID))


def document_key() -> Column:
    """Build a document key from its ``id_sort_key`` and a text hash that disambiguates shared ids.

    Keys sort by id. Rows with the same id and text have the same key. The hash has 64 bits because
    in a source without ids, all texts share one id.
    """
    return F.struct(
        id_sort_key().alias("id"), F.xxhash64(text_or_empty()).alias("variant")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` key and ``text``, with all input columns in the ``row`` struct.

    Nesting keeps the caller's columns from colliding with any that an operator adds.
    """
    return docs.select(
        document_key().alias("doc"),
        text_or_empty().alias("text"),
        F.struct("*").alias("row"),
    )


def join_document_results(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``with_document_key`` rows to materialized per-document ``results`` on ``doc``.

    Documents that the Bloom filter rules out bypass the join, so their texts are not shuffled.
    """
    candidates, unmatched = split_by_bloom_filter(keyed_docs, results, ["doc"])
    return candidates.join(results, "doc", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row even if a lambda in ``func`` reads it."""
    return F.transform(F.array(value), func)[0]


def reduce_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and shuffle file cleanup after each write.

    Otherwise shuffle files remain until the session runs garbage collection, and a multi-step job
    keeps all its shuffles on disk at once.
    """
    return settings(
        spark,
        {
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )
