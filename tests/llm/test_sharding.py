"""Test shard assignment against a sequential best-fit-decreasing reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.llm.best_fit import best_fit_decreasing, best_fit_into_bins
from dealhouse.llm.queries import document_shards
from dealhouse.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text

SIZES = st.lists(st.integers(1, 60), max_size=80)


def reference_best_fit_decreasing(sizes, capacity):
    free_space = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        if not candidates:
            free_space.append(capacity)
        bin_id = min(candidates)[1] if candidates else len(free_space) - 1
        free_space[bin_id] -= size
        yield bin_id


def histogram(sizes):
    return (
        column[::-1] for column in np.unique(np.array(sizes, int), return_counts=True)
    )


@settings(deadline=None)
@given(SIZES, st.integers(1, 100))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    plan = best_fit_decreasing(*histogram(sizes), capacity)
    bins = [plan.bins[i] for i in np.searchsorted(plan.ends, range(1, len(sizes) + 1))]
    assert bins == list(reference_best_fit_decreasing(sizes, capacity))


@settings(deadline=None)
@given(SIZES, st.integers(1, 12))
def test_bin_limit_is_never_exceeded(sizes, max_bins):
    plan = best_fit_into_bins(*histogram(sizes), max_bins)
    assert plan.opened <= max_bins and sum(plan.ends[-1:]) == len(sizes)


@pytest.mark.usefixtures("as_if_large")
def test_groups_are_not_split_and_slots_are_contiguous(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n % 30, 3 * (n % 30))) for n in range(50)),
    ]
    rows += [(n, "hot") for n in range(100, 200)]
    assignments = assign_shards(
        create_documents_df(spark, rows), capacity=2_000
    ).collect()
    assert Counter(
        (row.record.doc_id, row.record.text) for row in assignments
    ) == Counter(rows)

    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    group_sizes = Counter()
    shard_sizes = Counter()
    for shard, slot, size, record in assignments:
        text = record.text or ""
        assert size == len(text.encode()) + 8
        shards_by_text[text].add(shard)
        slots_by_shard[shard].append(slot)
        group_sizes[text] += size
        shard_sizes[shard] += size
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = sorted(group_sizes.values(), reverse=True)
    assert shard_sizes == dict(
        enumerate(np.bincount(list(reference_best_fit_decreasing(sizes, 2_000)), sizes))
    )


def test_corpus_shards_are_balanced(spark, sample):
    shard_sizes = dict(
        document_shards(spark, sample).groupBy("shard").sum("size").collect()
    )
    assert shard_sizes.keys() == set(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_handles_empty_input_and_requires_shard_count_or_capacity(spark):
    assert assign_shards(create_documents_df(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_documents_df(spark, []))
