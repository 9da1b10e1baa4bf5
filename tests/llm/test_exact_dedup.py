"""Test the digest index across batches, restarts and retries."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from dealhouse.llm.exact_dedup import DigestIndex, deduplicate, compute_text_digests
from dealhouse.llm.sorted_tables import SortedTable
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("steps", [1, 3])
def test_keeps_smallest_id_among_duplicates(spark, tmp_path, steps):
    variants = ["a b", "a\tb", "a \r\n\x0b\x0c b", " a b", "a\u00a0b", "A b"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants * 10),
        (None, "a b"),
        *[(70, "hot")] * 40,
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).digest()
        ].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), position == ids.index(keep_id), digest)
        for digest, ids in ids_by_digest.items()
        for keep_id in [min({*ids} - {None}, default=None)]
        for position, doc_id in enumerate(ids)
    ]
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    assert_rows(deduplicate(create_documents_df(spark, rows), index, steps), expected)


def test_reopened_index_retains_digests_and_is_append_only(spark, tmp_path):
    def add_batch(rows, buckets):
        result_df = deduplicate(
            create_documents_df(spark, rows), DigestIndex(spark, str(tmp_path), buckets)
        )
        return result_df.select("doc_id", "keep_id", "kept")

    assert_rows(add_batch([], 2), [])
    add_batch([(n, f"text {n}") for n in range(10, 30)], 5)
    files_before = set(tmp_path.rglob("*.parquet"))
    for _ in range(2):
        assert_rows(
            add_batch([(1, "text 10"), (2, "new")], 7), [(1, 10, False), (2, 2, True)]
        )

    files_after = set(tmp_path.rglob("*.parquet"))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in files_after
    ]
    assert files_before < files_after and sum(map(len, digests_per_file)) == 21
    assert all(digests == sorted(digests) for digests in digests_per_file)


def test_only_the_batch_is_shuffled(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    plans = []
    monkeypatch.setattr(
        SortedTable, "append", lambda _, df: plans.append(get_physical_plan(df))
    )
    index.add(compute_text_digests(create_documents_df(spark, [(1, "a")])))
    (plan,) = plans
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("hashpartitioning") == 1
