"""Best-fit-decreasing bin packing, in logarithmic time per item.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import numpy as np


class OpenBins:
    """Open bins, indexed by free space in a max segment tree.

    Leaf ``r`` holds ``r`` if some bin has exactly that much free space, and 0 otherwise. Each
    internal node holds the maximum of its children. The tree's size depends on the capacity, not on
    the number of bins.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with the given free space."""
        self._with_room[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and free space, or None if none fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._first_leaf
        bin_id = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Items of equal size are placed in input order."""
    if len(sizes) and not 1 <= sizes.min() <= sizes.max() <= capacity:
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bins, offsets
