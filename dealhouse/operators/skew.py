"""Skew-aware joins and per-key transformations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.sizes import fits_broadcast
from dealhouse.session import shuffle_partitions, create_small_df

# Session config for the row count at or below which a key is never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.dealhouse.hotKeyRows"
_DEFAULT_HOT_ROWS = 400
_HOT_SHARE_OF_PARTITION = 0.25
_SAMPLES_PER_HOT_KEY = 12
_SPLITS_PER_HOT_THRESHOLD = 4
# Maximum number of rows in the Bloom filter table. Each row holds one 64-bit word per layer.
_SCREEN_WORDS = 2**20


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns.

    Spark's sort compares an eight-byte key prefix before the full row, and record ids share a
    common prefix. Sorting by the hash first resolves nearly every comparison in that cheap step.
    """
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], share: float | None = None
) -> dict[int, int]:
    """Return a mapping from each hot key's ``key_hash`` to its number of salt buckets.

    A key is hot if its fraction of the rows exceeds ``share``, by default a quarter of an average
    shuffle partition. This gives fewer than four hot keys and twenty salt buckets per partition,
    regardless of table size. Counts are estimated from a sample and only affect load balancing: a
    missed or misclassified key is still processed correctly.
    """
    spark = df.sparkSession
    share = share or _HOT_SHARE_OF_PARTITION / shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sample_df = df.select(key_hash(keys).alias("hash")).sample(sample_fraction, seed=0)
    counts_df = sample_df.groupBy("hash").count()
    threshold = F.greatest(
        F.lit(min_rows * sample_fraction),
        counts_df.agg(F.sum("count")).scalar() * share,
    )
    hot_keys_df = counts_df.select(
        "hash", (F.col("count") / threshold).alias("heat")
    ).filter("heat > 1")
    return {
        hashed_key: math.ceil(_SPLITS_PER_HOT_THRESHOLD * skew_ratio)
        for hashed_key, skew_ratio in hot_keys_df.collect()
    }


def repartition_by_key(df: DataFrame, key: str, partitions: int = 0) -> DataFrame:
    """Repartition by key, using ``partitions`` if it exceeds the session's shuffle partitions."""
    if partitions > shuffle_partitions(df.sparkSession):
        return df.repartition(partitions, key)
    return df.repartition(key)


def apply_with_hot_key_isolation(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    skewed_like: DataFrame | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Apply a per-key ``transform`` to regular and hot keys separately, and union the results.

    Regular rows are repartitioned by key once, so later steps can reuse the partitioning. For hot
    rows, ``transform`` is passed True and must salt or pre-aggregate them. See ``lookup_join`` for
    ``skewed_like`` and ``repartition_by_key`` for ``partitions``.
    """
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, [key])
    if not hot_keys:
        return transform(repartition_by_key(df, key, partitions), False)
    is_hot = key_hash([key]).isin(list(hot_keys))
    regular_df = transform(
        repartition_by_key(df.filter(~is_hot), key, partitions), False
    )
    return regular_df.unionByName(transform(df.filter(is_hot), True))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], layers: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``keys_df`` and the rest.

    The keys in ``keys_df``, including null, populate a fixed-size Bloom filter that is broadcast
    regardless of the key count. One million keys give a 1.5% false positive rate, leaving little
    for an exact join to shuffle. Hundreds of millions saturate the filter, leaving all the work to
    that join.

    A row must match in all ``layers`` (at most five). Two layers square the false positive rate.
    """
    hashed_key = key_hash(keys)
    word_index = F.pmod(F.shiftright(hashed_key, 6), F.lit(_SCREEN_WORDS)).alias(
        "_word"
    )
    masks = {
        f"_bits{layer}": _bit_mask(F.shiftright(hashed_key, -8 * layer % 64))
        for layer in range(layers)
    }
    bloom_df = keys_df.groupBy(word_index).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    probed_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    might_contain = reduce(
        and_, (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    )
    candidates_df = probed_df.filter(might_contain)
    unmatched_df = probed_df.filter(~might_contain.eqNullSafe(True))
    return candidates_df.drop("_word", *masks), unmatched_df.drop("_word", *masks)


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], layers: int = 1
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives; see ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys_df, keys, layers)[0]


def _row_origin(df: DataFrame) -> Column:
    """Return the Parquet row index, or else the partition id, to distinguish exact duplicates."""
    try:
        row_index = df.metadataColumn("_metadata")["row_index"]
        df.select(row_index)
    except AnalysisException:
        return F.spark_partition_id()
    return row_index


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    row_key: str | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must have one row per join key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled: hot
    keys, including null, are salted, and only their lookup rows are replicated.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The salt is derived from
    ``row_key``, a column that distinguishes rows, or else from the row index or partition id. It is
    never random, so a retried task produces the same salts. ``skewed_like`` is sampled for hot keys
    in place of ``df``, which helps when ``df`` is expensive to compute twice.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    df, lookup_df = (
        side_df.withColumn("_hash", key_hash(keys)) for side_df in (df, lookup_df)
    )
    hot_keys = find_hot_keys(df if skewed_like is None else skewed_like, keys)
    if not hot_keys:
        return df.join(lookup_df, ["_hash", *keys], how).drop("_hash")

    salt_counts_df = F.broadcast(
        create_small_df(df.sparkSession, hot_keys.items(), "_hash long, _pieces long")
    )
    num_salts = F.coalesce("_pieces", F.lit(1))
    df = df.withColumn("_salt", F.xxhash64(row_key or _row_origin(df)))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(salt_counts_df, "_hash", "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    joined_df = add_salt(df, F.pmod("_salt", num_salts)).join(
        replicated_df, ["_hash", *keys, "_salt"], how
    )
    return joined_df.drop("_hash", "_salt")
