"""Corpus-wide deduplication of consecutive lines using a sliding window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.documents import (
    with_document_key,
    evaluate_once,
    reduce_disk_usage,
    join_document_results,
)
from dealhouse.operators.skew import lookup_join
from dealhouse.storage.scratch import held, materialize

_TRIM_CHARS = " \t\x0b\x0c\r"


def _hash_line_windows(lines: Column, width: int) -> Column:
    """Return a ``digest`` and the line ``numbers`` for each window of ``width`` non-blank lines."""
    numbered_lines = F.transform(
        lines,
        lambda line, n: F.struct(
            n.alias("n"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        ),
    )

    def hash_window(window: Column) -> Column:
        digest = F.substring(
            F.unhex(F.sha2(F.array_join(window["line"], "\n"), 256)), 1, 16
        )
        return F.struct(digest.alias("digest"), window["n"].alias("numbers"))

    def hash_sliding_windows(nonblank: Column) -> Column:
        starts = F.when(
            F.size(nonblank) >= width,
            F.sequence(F.lit(1), F.size(nonblank) - width + 1),
        )
        return F.transform(
            starts, lambda start: hash_window(F.slice(nonblank, start, width))
        )

    return evaluate_once(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""),
        hash_sliding_windows,
    )


def find_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return the ``doc`` key and ``removed``, the sorted 0-based line numbers of duplicate windows.

    Digests are shuffled instead of text. An aggregation finds each window's first occurrence, and
    the join back to the other occurrences is salted to handle skew from very common windows.
    """
    windows = with_document_key(docs).select(
        "doc", F.inline(_hash_line_windows(F.split("text", "\n"), width))
    )
    position = F.struct("doc", F.col("numbers")[0].alias("line"))
    with reduce_disk_usage(docs.sparkSession), held(windows) as (windows, _):
        first_occurrences = (
            windows.groupBy("digest")
            .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
            .select("digest", "first")
        )
        with held(first_occurrences) as (first_occurrences, _):
            occurrences = windows.withColumn("place", position)
            return materialize(
                lookup_join(
                    occurrences, first_occurrences, ["digest"], "inner", row_key="place"
                )
                .filter("place <> first")
                .select("doc", F.explode("numbers").alias("number"))
                .groupBy("doc")
                .agg(F.sort_array(F.collect_set("number")).alias("removed"))
            )


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Keep only the first occurrence of every window of ``width`` consecutive lines.

    For each input row, returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and
    the original columns in the struct ``row``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace. Blank lines are skipped
    and never removed. Windows overlap and are computed on the original text. The first occurrence
    is the one with the smallest id, then the earliest line. Every line covered by a later
    occurrence is removed, even within the same document. Different texts with the same id are
    ordered by hash. Duplicate rows count as one document and get the same result. A text that is
    null, empty or shorter than a window is left unchanged.
    """
    removed = F.col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(line_numbers, lambda n: lines[n]), "\n")

    lines = F.split("text", "\n")
    text = F.when(removed.isNull(), F.col("row.text")).otherwise(
        evaluate_once(lines, join_remaining_lines)
    )
    return (
        join_document_results(
            with_document_key(docs).drop("text"), find_repeated_lines(docs, width)
        )
        .withColumn("text", F.col("row.text"))
        .select(
            "row.doc_id",
            text.alias("text"),
            F.when(F.col("text") != "", F.size(lines)).otherwise(0).alias("n_lines"),
            F.coalesce(F.array_size(removed), F.lit(0)).alias("n_removed"),
            "row",
        )
    )
