"""Test suffix-array deduplication against a brute-force count of every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.llm.blocks import TextBlock
from dealhouse.llm.sorted_tables import SortedTable
from dealhouse.llm.substring_dedup import remove_repeated_strings
from dealhouse.llm.suffix_index import (
    SuffixIndex,
    merge_levels,
    merge_scan,
    sample_suffixes,
)
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def deduplicate_brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, index):
    actual = collect_tuples(
        remove_repeated_strings(create_documents_df(spark, rows), index)
    )
    normalized = [
        (*row[:2], tuple(tuple(span.values()) for span in row[2]), row[3])
        for row in actual
    ]
    assert Counter(normalized) == Counter(deduplicate_brute_force(rows, index.length))


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40), max_size=5),
    st.integers(1, 12),
    st.integers(1, 12),
)
def test_samples_one_suffix_per_window_at_same_offset_for_equal_windows(
    texts, length, depth
):
    depth = min(depth, length)
    block = TextBlock.of(pa.array(texts, pa.string()))
    window_starts, offsets = [], {}
    for sample in sample_suffixes(block, length, depth, at_once=3):
        for _, suffix_start, first, last in zip(*sample):
            for pos in range(first, last + 1):
                window_starts.append(pos)
                offset = offsets.setdefault(
                    block.data[pos : pos + length].tobytes(), suffix_start - pos
                )
                assert 0 <= offset == suffix_start - pos <= length - depth
    spans = zip(block.bounds, block.bounds[1:])
    assert window_starts == [
        pos for start, end in spans for pos in range(start, end - length + 1)
    ]


def test_finds_duplicate_passages_across_batches_and_restarts(spark, tmp_path):
    passage = generate_text("passage", 200).replace("é", "e")
    rows = [
        (1, f"<{passage[:199]}>"),
        (2, f"[{passage[:199]}]"),
        (3, f"<{passage[300:500]}>"),
        (4, f"[{passage[300:500]}]"),
        (5, passage[600:720]),
        (6, passage[720:840]),
        (7, passage[600:840]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, f"é{passage[900:1150]}è and ũ{passage[900:1150]}ê"),
        (11, "ab" * 40_000),
        *EDGE_CASE_ROWS,
    ]
    for batch in range(3):
        SuffixIndex(spark, str(tmp_path), buckets=2).add(
            create_documents_df(spark, rows[batch::3])
        )
    assert_matches_brute_force(spark, rows, SuffixIndex(spark, str(tmp_path), length=7))


@pytest.mark.usefixtures("as_if_large")
def test_frequent_passage_and_random_repeats_match_brute_force_after_level_merges(
    spark, tmp_path
):
    rng = random.Random(1)

    def generate_noise(size):
        return "".join(rng.choices("ab\0", k=size))

    rows = [
        (n, generate_noise(9) + "0123456789ABCD" + generate_noise(9))
        for n in range(400)
    ]
    rows += [(n, generate_noise(60)) for n in range(400, 420)]
    index = SuffixIndex(spark, str(tmp_path), length=20, depth=6, buckets=2)
    levels = []
    for batch in range(4):
        index.add(create_documents_df(spark, rows[batch::4]))
        levels.append([size.bit_length() for size in index.level_sizes])
    assert all(ranks == sorted(set(ranks), reverse=True) for ranks in levels)
    assert len(levels[-1]) <= 2
    assert_matches_brute_force(spark, rows, index)


def test_empty_and_sample_corpora_match_brute_force(spark, data_dir, tmp_path):
    index = SuffixIndex(spark, str(tmp_path), buckets=2)
    index.add(create_documents_df(spark, []))
    assert_matches_brute_force(spark, [], index)
    rows = collect_tuples(
        pq.read_table(
            data_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    index.add(create_documents_df(spark, rows))
    assert_matches_brute_force(spark, rows, index)


def test_levels_are_scanned_and_merged_without_a_shuffle(spark, tmp_path):
    schema = "prefix binary, doc long, position int"
    tables = [
        SortedTable(spark, f"{tmp_path}/{n}", schema, "prefix", 3) for n in range(3)
    ]
    for n, table in enumerate(tables):
        ids_df = spark.range(10 * n, 10 * n + 15)
        table.append(
            table.dealt(ids_df.selectExpr("binary(string(id)) AS prefix", "id", "0"))
        )
    levels = [table.read() for table in tables]
    for df, expected_count in (
        (merge_scan(levels[0], levels[1:]), 10),
        (merge_levels(levels), 35),
    ):
        assert "Exchange" not in get_physical_plan(df)
        assert len(df.collect()) == expected_count
