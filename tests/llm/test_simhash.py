"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dealhouse.llm.golay import compute_fuzzy_keys
from dealhouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from dealhouse.session import create_small_df
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    id_order,
    generate_words,
)

BITS = [1 << bit for bit in range(63)] + [-(1 << 63)]


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        BITS[b] for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


@settings(deadline=None)
@given(st.text("aAÉ \t\n\x0b\x1c\u00a0", max_size=30))
def test_fingerprints_match_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@settings(max_examples=20, deadline=None)
@given(st.integers(-(2**63), 2**63 - 1))
def test_fingerprints_within_hamming_distance_two_share_a_key(fingerprint):
    neighbours = [
        fingerprint,
        *(fingerprint ^ a ^ b for a, b in combinations([0, *BITS], 2)),
    ]
    rows, keys = compute_fuzzy_keys(np.array(neighbours))
    assert set(rows[np.isin(keys, keys[rows == 0])]) == set(range(len(neighbours)))
    assert np.bincount(rows).max() <= 33


@pytest.mark.parametrize(
    ("distance", "crowd", "hot_rows"),
    [
        (2, 8, 400),
        (2, 10**6, 400),
        (1, 2, 400),
        (0, 8, 400),
        (2, 10**6, 20),
        (1, 10**6, 20),
    ],
)
def test_edges_produce_same_components_as_brute_force(
    spark, monkeypatch, distance, crowd, hot_rows
):
    monkeypatch.setattr("dealhouse.operators.skew._DEFAULT_HOT_ROWS", hot_rows)
    monkeypatch.setattr("dealhouse.operators.skew._HOT_SHARE_OF_PARTITION", 0.001)
    rng = random.Random(2)
    fingerprints = set()
    for spread in (8, 16, 64):
        centre = rng.getrandbits(63)
        for _ in range(150):
            fingerprints.add(
                centre ^ sum(rng.sample(BITS[-spread:], rng.randint(1, 4)))
            )
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_tuples(build_fingerprint_edges(fingerprints_df, distance, crowd))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


@pytest.mark.usefixtures("as_if_large")
def test_groups_near_duplicates_and_keeps_lowest_id(spark):
    base_words = generate_words("base", 900)
    rows = [
        (n, " ".join([*base_words[:n], "edit", *base_words[n:]]))
        for n in range(10, 800, 40)
    ]
    rows += [
        *((n, "A copy") for n in range(1_000, 1_040)),
        (None, "a  COPY"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 2)
    )
    assert max(map(len, components.values())) > 2
    min_ids = {
        members: min(
            (
                doc_id
                for (doc_id, _), value in zip(rows, fingerprints)
                if value in members
            ),
            key=id_order,
        )
        for members in components.values()
    }
    docs_df = create_documents_df(spark, rows)
    expected = [
        (doc_id, value, min_ids[components[value]])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert_rows(find_near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), list(zip(min_ids.values())))


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicate_groups(create_documents_df(spark, [])), [])
