"""Exact substring deduplication by extending suffix index matches byte by byte."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealhouse.llm.blocks import Batches, TextBlock, map_batches, split_batches
from dealhouse.llm.documents import (
    KEY_TYPE,
    with_document_key,
    id_from_sort_key,
    reduce_disk_usage,
    join_document_results,
)
from dealhouse.llm.suffix_index import SuffixIndex, sample_suffixes
from dealhouse.operators.skew import (
    lookup_join,
    apply_bloom_filter,
    apply_with_hot_key_isolation,
)
from dealhouse.session import union_all
from dealhouse.storage.scratch import held, materialize

# A context holds the bytes of consecutive windows that share a core (their minimizer substring).
# The core starts at byte offset ``lead`` within the context.
_CONTEXT_SCHEMA = (
    f"doc {KEY_TYPE}, start int, end int, repeated boolean, lead int, context binary"
)
_SPAN_SCHEMA = f"doc {KEY_TYPE}, start int, end int"
_NUM_PASSES = 2


def _core_length(length: int) -> int:
    return (length + 1) // 2


def _contexts(batches: Batches, length: int) -> Batches:
    """Extract contexts from each text's candidate ranges. Equal windows get equal cores.

    Identical contexts within a block are known duplicates, so only the first keeps its bytes.
    """
    for batch in split_batches(batches, 2**23):
        block = TextBlock.of(batch["text"])
        content = block.data.tobytes()
        ranges = batch["stretches"].flatten()
        offsets = block.bounds[pc.list_parent_indices(batch["stretches"]).to_numpy()]
        firsts, lasts = (
            np.sort(offsets + ranges.field(n).to_numpy()) for n in ("first", "last")
        )
        for sample in sample_suffixes(
            block, length, _core_length(length), at_once=100_000
        ):
            num_started = np.searchsorted(firsts, sample.last, side="right")
            overlaps_range = num_started > np.searchsorted(lasts, sample.first)
            row, core, start, last = (column[overlaps_range] for column in sample)
            end = last + length
            contexts = pa.array(
                map(content.__getitem__, map(slice, start, end)), pa.binary()
            )
            codes = contexts.dictionary_encode().indices.to_numpy()
            _, first_idx, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row),
                    "start": (start - block.bounds[row]).astype(np.int32),
                    "end": (end - block.bounds[row]).astype(np.int32),
                    "repeated": counts[codes] > 1,
                    "lead": (core - start).astype(np.int32),
                    "context": pc.if_else(
                        first_idx[codes] == np.arange(len(row)), contexts, None
                    ),
                }
            )


def _build_prefix_classes(strings: np.ndarray) -> Callable[[int], np.ndarray]:
    """Return a function that gives rows the same class ID if their first ``n`` bytes match."""
    order = np.argsort(
        np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    )
    differs = strings[order[1:]] != strings[order[:-1]]
    lcp = np.append(
        0, np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
    )
    rank = np.argsort(order)
    return lambda n: np.cumsum(lcp < n)[rank]


def _compare_contexts(contexts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the span of each context covered by windows that also occur in another context.

    Two windows are equal if they match both to the left and to the right of the core's start.
    All windows of a context overlap in its core, so the duplicate windows form a single span.
    """
    block = TextBlock.of(contexts["context"])
    lead = contexts["lead"].to_numpy().astype(np.int64)
    num_windows = np.diff(block.bounds) - length + 1
    padded_windows = sliding_window_view(np.pad(block.data, length), length)
    left_ids = _build_prefix_classes(padded_windows[block.bounds[:-1] + lead][:, ::-1])
    right_ids = _build_prefix_classes(padded_windows[block.bounds[:-1] + lead + length])

    first = np.full(len(block), length)
    last = np.full(len(block), -1)
    for offset in range(length - _core_length(length) + 1):
        rows = np.flatnonzero((offset <= lead) & (lead - offset < num_windows))
        window_keys = (
            left_ids(offset)[rows] * (len(block) + 1) + right_ids(length - offset)[rows]
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        rows = rows[counts[inverse] > 1]
        first[rows] = lead[rows] - offset
        last[rows] = np.maximum(last[rows], first[rows])

    start = contexts["start"].to_numpy()
    bounds = {"start": start + first, "end": start + last + length}
    columns = {name: values.astype(np.int32) for name, values in bounds.items()}
    return pa.record_batch({"doc": contexts["doc"], **columns}).filter(last >= 0)


def _compare_sorted_contexts(batches: Batches, length: int) -> Batches:
    """Run ``_compare_contexts`` on batches sorted by ``core``, keeping each core group intact."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        cores = batch["core"].to_numpy()
        last_group_start = int(np.searchsorted(cores, cores[-1]))
        if last_group_start:
            yield _compare_contexts(batch[:last_group_start], length)
        pending = batch[last_group_start:]
    if pending is not None:
        yield _compare_contexts(pending, length)


def _verify_candidates(contexts: DataFrame, hot: bool, length: int) -> DataFrame:
    """Return verified duplicate spans. Hot-key contexts are exploded into windows and counted."""
    if not hot:
        compare = partial(_compare_sorted_contexts, length=length)
        return map_batches(contexts.sortWithinPartitions("core"), compare, _SPAN_SCHEMA)
    offsets = F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - length))
    windows = materialize(
        contexts.withColumn("shift", offsets).selectExpr(
            f"struct(doc, start + shift AS start, start + shift + {length} AS end) AS span",
            f"unhex(sha2(substring(context, shift + 1, {length}), 256)) AS digest",
        )
    )
    repeated = windows.groupBy("digest").count().filter("count > 1").select("digest")
    return lookup_join(
        windows, repeated, ["digest"], "left_semi", row_key="span"
    ).select("span.*")


def _verify_candidates_in_passes(contexts: DataFrame, length: int) -> DataFrame:
    """Run ``_verify_candidates`` on all contexts in multiple passes, sharded by core hash.

    Contexts overlap, so their shuffle is several times larger than the text they cover. Each pass
    frees its shuffle data before the next begins. Equal windows share a core, so they are always
    processed in the same pass.
    """
    core_hash = F.expr(
        f"xxhash64(substring(context, lead + 1, {_core_length(length)}))"
    )
    keyed = contexts.withColumn("core", core_hash)
    shards = (
        keyed.filter(F.pmod("core", F.lit(_NUM_PASSES)) == i)
        for i in range(_NUM_PASSES)
    )
    verify = partial(_verify_candidates, length=length)
    return union_all(
        materialize(apply_with_hot_key_isolation(shard, "core", verify))
        for shard in shards
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def find_repeated_spans(corpus: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the ``doc`` key and maximal byte ``spans`` of documents with duplicate substrings."""
    length = index.length
    ranges_agg = F.collect_set(F.struct("first", "last")).alias("stretches")
    ranges = index.matches().groupBy("doc").agg(ranges_agg)
    with reduce_disk_usage(corpus.sparkSession), held(ranges) as (ranges, _):
        matched = apply_bloom_filter(
            with_document_key(corpus).drop("row"), ranges, ["doc"]
        ).join(ranges, "doc")
        extracted = map_batches(
            matched, partial(_contexts, length=length), _CONTEXT_SCHEMA
        )
        with held(extracted) as (contexts, _):
            verified = _verify_candidates_in_passes(
                contexts.filter("context IS NOT NULL"), length
            )
            known_duplicates = contexts.filter("repeated").select(verified.columns)
            return materialize(
                _merge_spans(known_duplicates.distinct().unionByName(verified))
            )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, 2**22):
        deduped = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            deduped.append(
                b"".join(text[start:end] for start, end in zip(starts, ends))
            )
        yield batch.drop_columns("text").append_column(
            "kept", pa.array(deduped, pa.binary())
        )


def remove_repeated_strings(corpus: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every substring of ``index.length`` bytes that occurs more than once in the corpus.

    ``corpus`` must hold the rows of all indexed batches. For each row, returns ``doc_id``,
    ``n_bytes``, the removed ``spans`` (``start`` and ``end`` as UTF-8 byte offsets) and ``kept``,
    the remaining bytes, which may begin or end in the middle of a character.

    All occurrences are removed, including the first. Duplicates are detected on the original
    input. They may overlap or occur within one document, but never cross document boundaries.
    Null, empty and short texts are unchanged. Duplicate rows are treated like any other duplicate
    text, and null IDs do not affect matching.
    """
    docs_with_spans = join_document_results(
        with_document_key(corpus).drop("row"), find_repeated_spans(corpus, index)
    ).select(
        id_from_sort_key("doc.id").alias("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.col("text").cast("binary"),
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return map_batches(docs_with_spans, _remove_spans, schema)
