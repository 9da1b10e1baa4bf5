"""Check roots, subtree sums, connected components and random walks against brute-force results."""

from __future__ import annotations

import random
from unittest.mock import Mock
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from dealhouse.operators import walks
from dealhouse.operators.graphs import find_roots, connected_components, sum_subtrees
from dealhouse.operators.walks import compute_hitting_probabilities
from dealhouse.session import create_small_df
from tests.helpers import assert_rows, collect_tuples


def _make_cycle(prefix: str, length: int) -> dict[str, str]:
    return {f"{prefix}{n}": f"{prefix}{(n + 1) % length}" for n in range(length)}


def _make_chain(
    prefix: str, length: int, root_parent: str | None
) -> dict[str, str | None]:
    return dict(pairwise([*(f"{prefix}{n}" for n in range(length)), root_parent]))


def _random_parents(num_nodes: int) -> dict[str, str | None]:
    rng = random.Random(1)
    return {
        str(n): rng.choice([*map(str, range(num_nodes + 1)), None])
        for n in range(num_nodes)
    }


GRAPH_CASES = {
    "empty": {},
    "deep and broken chains": _make_chain("a", 70, None)
    | _make_chain("b", 9, "gone")
    | {"": "a3"},
    "loops with tails": _make_cycle("s", 1)
    | _make_cycle("e", 8)
    | _make_cycle("l", 37)
    | _make_chain("t", 21, "e3"),
    "a long loop alone": _make_cycle("l", 19),
    "random with a hub": _random_parents(150) | {f"child{n}": "5" for n in range(80)},
}


def _get_ancestors(parents: dict, node: str) -> list[str]:
    seen = []
    while node in parents and node not in seen:
        seen.append(node)
        node = parents[node]
    return seen


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_find_roots_matches_parent_traversal(spark, parents):
    def get_expected_row(node: str) -> tuple:
        *path_to_root, root = _get_ancestors(parents, node)
        if parents[root] in parents:
            return node, None, None, None
        return node, root, len(path_to_root), parents[root] is not None

    nodes_df = create_small_df(spark, parents.items(), "node string, parent string")
    assert_rows(find_roots(nodes_df), [get_expected_row(node) for node in parents])


@pytest.mark.parametrize("parents", GRAPH_CASES.values(), ids=GRAPH_CASES)
def test_sum_subtrees_counts_each_node_once_per_ancestor(spark, parents):
    rows = [
        (node, parent, n * n + 1) for n, (node, parent) in enumerate(parents.items())
    ]
    expected = Counter()
    for node, _, value in rows:
        expected.update(dict.fromkeys(_get_ancestors(parents, node), value))
    nodes_df = create_small_df(spark, rows, "node string, parent string, value bigint")
    assert_rows(sum_subtrees(nodes_df, ["value"]), list(expected.items()))


def test_connected_components_handles_long_paths_and_stars(spark):
    rng = random.Random(2)
    path = rng.sample(range(1_000, 1_200), 200)
    edges = [*pairwise(path), *((999, n) for n in range(500, 600)), (7, 7), (8, None)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in (edge for edge in edges if None not in edge):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    assert_rows(
        connected_components(create_small_df(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_hitting_probabilities_match_transition_matrix_limit(spark):
    edges = [
        ("a", "b", 3),
        ("a", "dead", 1),
        ("b", "a", 1),
        ("b", "won", 5_000),
        ("won", "a", 9),
    ]
    edges += [("b", "x", 2_000), ("x", "y", 1), ("y", "x", 1)]
    nodes = ["won", "a", "b", "dead", "x", "y"]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[0] = np.eye(6)[0]
    expected = np.linalg.matrix_power(
        weights / weights.sum(1, keepdims=True).clip(1), 1_000
    )[:, 0]
    edges_df = create_small_df(
        spark, edges, "source string, target string, weight bigint"
    )
    assert dict(
        collect_tuples(compute_hitting_probabilities(edges_df, "won"))
    ) == pytest.approx(
        {
            node: probability
            for node, probability in zip(nodes, expected)
            if probability
        },
        rel=1e-10,
    )


def test_slowly_absorbing_random_walk_is_solved_in_few_passes(spark, monkeypatch):
    # This symmetric random walk takes about 90,000 steps from the midpoint to reach either end.
    # Its hitting probability is proportional to the starting position.
    edges = [(str(n), str(n + step), 1) for n in range(1, 600) for step in (-1, 1)]
    edges_df = create_small_df(
        spark, edges, "source string, target string, weight bigint"
    )
    monkeypatch.setattr(walks, "held", materialize_spy := Mock(wraps=walks.held))
    probabilities = dict(collect_tuples(compute_hitting_probabilities(edges_df, "600")))
    assert probabilities == pytest.approx(
        {str(n): n / 600 for n in range(1, 601)}, rel=1e-10
    )
    assert materialize_spy.call_count <= 20
