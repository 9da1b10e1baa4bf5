"""Best-fit-decreasing bin packing on a histogram of sizes.

Items of equal size are placed in bulk: the best-fit bin for one item remains the best fit until no
more fit. The result matches placing items one by one, but the running time depends only on the
number of distinct sizes and bins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Relative tolerance at which the search for the minimum capacity stops.
_CAPACITY_TOLERANCE = 1e-4


class _Node(NamedTuple):
    """A node in an AVL tree of non-full bins, keyed by (free space, bin id)."""

    key: tuple[int, int]
    left: _Node | None
    right: _Node | None
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating if the difference is two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.left, left.key, _make_node(inner, key, right))
        new_left = _make_node(left.left, left.key, inner.left)
        return _make_node(new_left, inner.key, _make_node(inner.right, key, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(_make_node(left, key, inner), right.key, right.right)
        new_right = _make_node(inner.right, right.key, right.right)
        return _make_node(_make_node(left, key, inner.left), inner.key, new_right)
    return _make_node(left, key, right)


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(
    tree: _Node | None, size: int
) -> tuple[_Node | None, tuple[int, int] | None]:
    """Pop the bin with the least free space that still fits ``size``, if there is one."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        right, found = _pop_best_fit(tree.right, size)
        return _rebalance(tree.left, tree.key, right), found
    left, found = _pop_best_fit(tree.left, size)
    if found:
        return _rebalance(left, tree.key, tree.right), found
    right, successor = _pop_best_fit(tree.right, 0)
    return _rebalance(left, successor, right) if successor else left, tree.key


@dataclass
class Placement:
    """Bin assignments, largest item first: the run ending at ``ends[i]`` goes into ``bins[i]``."""

    ends: list[int] = field(default_factory=list)
    bins: list[int] = field(default_factory=list)
    opened: int = 0

    def place(self, count: int, bin_id: int) -> None:
        """Assign the next ``count`` items to ``bin_id``."""
        if self.bins[-1:] == [bin_id]:
            self.ends[-1] += count
        else:
            self.ends.append(sum(self.ends[-1:]) + count)
            self.bins.append(bin_id)
        self.opened = max(self.opened, bin_id + 1)


def best_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> Placement:
    """Pack ``counts[i]`` items of size ``sizes[i]``. Sizes must be positive and decreasing.

    Ties go to the lowest bin id. An item larger than the capacity gets its own bin.
    """
    placement, tree = Placement(), None
    for size, count in zip(map(int, sizes), map(int, counts)):
        while count:
            tree, found = _pop_best_fit(tree, size)
            free_space, bin_id = found or (capacity, placement.opened)
            num_placed = max(1, min(count, free_space // size))
            placement.place(num_placed, bin_id)
            count -= num_placed
            if free_space > num_placed * size:
                tree = _insert(tree, (free_space - num_placed * size, bin_id))
    return placement


def best_fit_into_bins(
    sizes: np.ndarray, counts: np.ndarray, max_bins: int
) -> Placement:
    """Run ``best_fit_decreasing`` at roughly the minimum capacity that fits in ``max_bins`` bins."""
    # An item larger than the average bin load gets its own bin; the rest share the remaining bins.
    total = int(sizes @ counts)
    remaining_bins = max_bins
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * remaining_bins <= total or size * count == total:
            break
        total = total - size * count
        remaining_bins = remaining_bins - count

    lower_bound = (total - 1) // remaining_bins
    step = precision = max(1, int(lower_bound * _CAPACITY_TOLERANCE))
    while (
        best := best_fit_decreasing(sizes, counts, lower_bound + step)
    ).opened > max_bins:
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        candidate = best_fit_decreasing(sizes, counts, lower_bound + step)
        if candidate.opened > max_bins:
            lower_bound += step
        else:
            best = candidate
    return best
