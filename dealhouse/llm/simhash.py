"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, map_batches, split_batches
from dealhouse.llm.documents import (
    KEY_TYPE,
    with_document_key,
    id_from_sort_key,
    reduce_disk_usage,
    join_document_results,
)
from dealhouse.llm.golay import compute_fuzzy_keys
from dealhouse.operators.graphs import connected_components
from dealhouse.operators.skew import (
    lookup_join,
    apply_bloom_filter,
    apply_with_hot_key_isolation,
)
from dealhouse.session import shuffle_partitions
from dealhouse.storage.scratch import held, materialize, materialize_with_metrics

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_TABLE_OFFSETS = 256 * np.arange(8)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit fingerprint by strict bitwise majority of the shingles' XXH64.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text shorter than a shingle forms one shingle; one with no words returns zero.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    # Building a histogram for each of the eight bytes is faster than counting 64 individual bits.
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_TABLE_OFFSETS
    byte_counts = np.bincount(bin_indices.ravel(), minlength=8 * 256)
    bit_counts = byte_counts.reshape(8, 256).astype(float) @ _BYTE_TO_BITS
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches, 2**22):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [simhash(text, shingle_words) for text in texts], pa.int64()
        )
        yield pa.record_batch({"doc": batch["doc"], "fingerprint": fingerprints})


def _explode_fuzzy_keys(batches: Batches) -> Batches:
    for batch in batches:
        rows, keys = compute_fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch(
            {"key": keys, "fingerprint": batch["fingerprint"].take(rows)}
        )


def _find_shared_keys(keys: DataFrame, hot: bool, crowd: int) -> DataFrame:
    """Keep rows whose key has multiple fingerprints. Hot keys are marked ``crowded`` uncounted."""
    if hot:
        return keys.withColumn("crowded", F.lit(True))
    with_counts = keys.withColumn(
        "members", F.count("*").over(Window.partitionBy("key"))
    )
    return with_counts.filter("members > 1").selectExpr(
        *keys.columns, f"members > {crowd} AS crowded"
    )


def _build_neighbour_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connectivity as all-pairs matching, using 65 rows per fingerprint.

    Fingerprints within one bit of the same ``hub`` value are within two bits of each other, so
    linking each to one representative is enough. For a distance of one, the representative must be
    the hub value itself.
    """
    bit_masks = F.expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    neighbours = fingerprints.select(
        "fingerprint", F.explode(bit_masks).alias("flip")
    ).selectExpr("fingerprint AS a", "fingerprint ^ flip AS hub")
    candidate = F.col("a") if max_distance == 2 else F.expr("if(a = hub, a, NULL)")
    return neighbours.select(
        "a", F.min(candidate).over(Window.partitionBy("hub")).alias("b")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = 8
) -> DataFrame:
    """Build edges (``a``, ``b``) connecting all fingerprints within ``max_distance`` (0-2) bits.

    Distinct fingerprints are self-joined on the keys from ``compute_fuzzy_keys`` and verified by
    Hamming distance. Fingerprints in buckets larger than ``crowd`` are connected through their
    one-bit neighbours instead, which is still exact and scales linearly on large clusters.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("Golay keys find fingerprints that differ in at most two bits")
    distinct = fingerprints.select("fingerprint").distinct()
    if not max_distance:
        return distinct.selectExpr("fingerprint AS a", "fingerprint AS b").filter(
            "false"
        )
    # Exploded keys take far more space than fingerprints, so don't size partitions by the input.
    repartitioned = distinct.repartition(shuffle_partitions(distinct.sparkSession))
    keys = map_batches(repartitioned, _explode_fuzzy_keys, "key long, fingerprint long")
    with held(
        apply_with_hot_key_isolation(
            keys, "key", partial(_find_shared_keys, crowd=crowd)
        )
    ) as (shared_keys, _):
        small_buckets = shared_keys.filter("NOT crowded")
        pairs = (
            small_buckets.selectExpr("key", "fingerprint AS a")
            .join(small_buckets.selectExpr("key", "fingerprint AS b"), "key")
            .filter(f"a > b AND bit_count(a ^ b) <= {max_distance}")
        )
        large_bucket_members = (
            shared_keys.filter("crowded").select("fingerprint").distinct()
        )
        edges = pairs.drop("key").union(
            _build_neighbour_edges(large_bucket_members, max_distance)
        )
        return materialize(edges.filter("a <> b").distinct())


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc``, ``fingerprint`` and ``first``, the connected component's smallest ``doc``."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    texts = with_document_key(docs).select("doc", "text")
    with reduce_disk_usage(docs.sparkSession):
        fingerprints = materialize(
            map_batches(texts, fingerprint_fn, f"doc {KEY_TYPE}, fingerprint long")
        )
        components = connected_components(
            build_fingerprint_edges(fingerprints, max_distance)
        )
        component_lookup = components.withColumnRenamed("node", "fingerprint")
        members = materialize(
            lookup_join(fingerprints, component_lookup, ["fingerprint"]).withColumn(
                "component", F.coalesce("component", "fingerprint")
            )
        )
        representatives = materialize(
            members.groupBy("component")
            .agg(F.min("doc").alias("first"), F.count("*").alias("size"))
            .filter("size > 1")
        )
    return lookup_join(members, representatives, ["component"]).selectExpr(
        "doc", "fingerprint", "coalesce(first, doc) AS first"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (its ``simhash``) and ``component_id`` per input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. Texts without
    words, including nulls, have fingerprint zero and are linked like any others. Identical
    fingerprints share one node, so exact duplicates generate no candidate pairs.
    """
    return _find_components(docs, shingle_words, max_distance).select(
        id_from_sort_key("doc.id").alias("doc_id"),
        "fingerprint",
        id_from_sort_key("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then arbitrarily
    among rows with the same id and text.
    """
    groups = _find_components(docs, shingle_words, max_distance)
    doc_counts = groups.groupBy("doc", F.expr("doc = first AS stays")).count()
    duplicates, metrics = materialize_with_metrics(
        doc_counts.filter("NOT stays OR count > 1").drop("count"),
        repeated=F.count_if("stays"),
    )
    rows = with_document_key(docs).select("doc", "row")
    deduplicated = (
        join_document_results(rows, duplicates).filter("stays IS NULL").select("row")
    )
    if metrics["repeated"]:
        repeated_keys = duplicates.filter("stays")
        candidates = apply_bloom_filter(rows, repeated_keys, ["doc"]).dropDuplicates(
            ["doc"]
        )
        deduplicated = deduplicated.union(
            candidates.join(repeated_keys, "doc").select("row")
        )
    return deduplicated.select("row.*")
