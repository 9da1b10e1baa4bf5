"""Benchmark contamination detection using only built-in Spark functions.

A short item inside a long document has near-zero Jaccard similarity with it, so equal-length
MinHash signatures would rarely match. Instead, containment is estimated from how many of the
item's minimum hashes occur in the document (Broder, "On the Resemblance and Containment of
Documents", 1997).

Items are bucketed by size. Each bucket's signature length is slightly more than the number of
shingles its largest item may be missing, so a contained item always gets enough signature hits and
there are no false negatives. Documents keep only hashes up to the maximum in any signature.
Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.llm.documents import (
    with_document_key,
    evaluate_once,
    id_from_sort_key,
    reduce_disk_usage,
    text_or_empty,
    join_document_results,
)
from dealhouse.operators.skew import lookup_join, apply_bloom_filter
from dealhouse.storage.scratch import held, materialize

# Minimum number of signature hits for a contained item, provided it has that many hashes.
_GUARANTEED_HITS = 2


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_shingles(
    words: Column, width: Column | int, encode: Callable[[Column], Column]
) -> Column:
    """Apply ``encode`` to each sliding window of ``width`` words."""
    count = F.size(words) - width + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array())
    return F.transform(starts, lambda start: encode(F.slice(words, start, width)))


def _build_document_shingles(
    widths: Sequence[int], encode: Callable[[Column], Column]
) -> Column:
    return evaluate_once(
        _words(F.col("text")),
        lambda words: F.concat(
            *(_build_shingles(words, width, encode) for width in widths)
        ),
    )


def _join_words(words: Column) -> Column:
    return F.concat_ws(" ", words)


def _hash_words(words: Column) -> Column:
    return F.xxhash64(_join_words(words))


def _min_required_shingles(size: Column, threshold: float) -> Column:
    """Return how many of an item's ``size`` shingles must match to reach ``threshold``."""
    return F.ceil(size * F.lit(str(threshold)).cast("decimal(10,9)"))


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct ``item`` that has words, with its ``width`` and distinct ``shingles``."""
    words = F.col("words")
    width = F.least(F.size(words), F.lit(shingle_words))
    return (
        benchmark.select("item_id", _words(text_or_empty()).alias("words"))
        .filter(F.size(words) > 0)
        .distinct()
        .select(
            F.struct("item_id", F.xxhash64(words).alias("variant")).alias("item"),
            width.alias("width"),
            F.array_distinct(_build_shingles(words, width, _join_words)).alias(
                "shingles"
            ),
        )
    )


def _build_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Return each ``item``'s minimum hashes and the number of ``hits`` a candidate requires.

    Shingles shared by many items, such as question boilerplate, rank last. Otherwise every such
    item would become a candidate for every document containing that boilerplate.
    """
    hashes = items.selectExpr(
        "item", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    hashes = hashes.select("item", "size", F.xxhash64("shingle").alias("hash"))
    size = F.col("size")
    bucket_max = F.pow(2, F.ceil(F.log2(size))).cast("long")
    length = F.least(
        size,
        bucket_max - _min_required_shingles(bucket_max, threshold) + _GUARANTEED_HITS,
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    return (
        lookup_join(hashes, hashes.groupBy("hash").count(), ["hash"], row_key="item")
        .withColumn("place", rank)
        .filter(F.col("place") <= length)
        .select(
            "hash",
            "item",
            (length - (size - _min_required_shingles(size, threshold))).alias("hits"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, widths: Sequence[int], threshold: float
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs with enough matching signature hashes."""
    with held(_build_signatures(items, threshold), ceiling=F.max("hash")) as (
        signatures,
        stats,
    ):
        hashes = texts.select(
            "doc",
            F.explode(_build_document_shingles(widths, _hash_words)).alias("hash"),
        )
        sketches = hashes.filter(F.col("hash") <= F.lit(stats["ceiling"]))
        # With both sides materialized, Spark can split join partitions skewed by a common hash.
        with held(apply_bloom_filter(sketches, signatures, ["hash"]).distinct()) as (
            sketches,
            _,
        ):
            hits = (
                sketches.join(signatures, "hash").groupBy("doc", "item", "hits").count()
            )
            return materialize(hits.filter("count >= hits").select("doc", "item"))


def _count_shared_shingles(
    texts: DataFrame, items: DataFrame, widths: Sequence[int], candidates: DataFrame
) -> DataFrame:
    """Count how many of the item's ``size`` shingles occur in the document, per candidate pair."""
    shingles = F.explode(
        F.array_distinct(_build_document_shingles(widths, _join_words))
    ).alias("shingle")
    doc_shingles = apply_bloom_filter(texts, candidates, ["doc"]).select(
        "doc", shingles
    )
    filtered_shingles = apply_bloom_filter(
        doc_shingles, items.selectExpr("explode(shingles) AS shingle"), ["shingle"]
    )
    return (
        lookup_join(candidates, items, ["item"], "inner", row_key="doc")
        .selectExpr(
            "doc", "item", "size(shingles) AS size", "explode(shingles) AS shingle"
        )
        .join(filtered_shingles.distinct(), ["doc", "shingle"])
        .groupBy("doc", "item", "size")
        .count()
    )


def _detect_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Generate and verify candidate pairs in two passes, neither of which shuffles the texts."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a share above 0 and up to 1")
    texts = with_document_key(docs).select("doc", "text")
    with held(
        _shingle_benchmark_items(benchmark, shingle_words),
        widths=F.collect_set("width"),
    ) as (items, stats):
        widths = sorted(stats["widths"]) or [shingle_words]
        candidates = _find_candidate_pairs(texts, items, widths, threshold)
        overlaps = _count_shared_shingles(texts, items, widths, candidates)
        return materialize(
            overlaps.filter(
                F.col("count") >= _min_required_shingles(F.col("size"), threshold)
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each benchmark item in a document.

    ``benchmark`` has ``item_id`` and ``text``, and may be of any size. Containment is the exact
    fraction of the item's distinct shingles that occur anywhere in the document, and must reach
    ``threshold``. Words are lowercased runs of letters and digits, so matching ignores punctuation,
    case and whitespace. An item shorter than a shingle must occur in full.

    Null texts and texts without words never match. Duplicate rows are reported once, null ids are
    reported as null, and different texts with the same id are evaluated separately.
    """
    with reduce_disk_usage(docs.sparkSession):
        return _detect_contamination(docs, benchmark, shingle_words, threshold).select(
            id_from_sort_key("doc.id").alias("doc_id"),
            "item.item_id",
            (F.col("count") / F.col("size")).alias("containment"),
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, keeping all input columns."""
    with reduce_disk_usage(docs.sparkSession):
        matches = _detect_contamination(docs, benchmark, shingle_words, threshold)
        contaminated = materialize(matches.groupBy("doc").count())
    joined = join_document_results(
        with_document_key(docs).select("doc", "row"), contaminated
    )
    return joined.filter("count IS NULL").select("row.*")
