"""Vectorized NumPy random forest training for small series, run inside a Spark task.

Follows Breiman ("Random Forests", Machine Learning 45, 2001): bootstrap sampling, Gini splits over
a random feature subset, and fully grown trees. A series has about a hundred rows, so trees from
several series are trained together, level by level, without looping over trees, nodes or rows.

Nodes are represented as bitsets for short series and as runs of sorted samples for long ones.
Both implementations use the same random numbers and produce identical trees.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

LEAF = -1

# Bitset cost grows with the row count, and a node's squared weight must fit in 16 bits.
MAX_BITSET_ROWS = 192
# Batch sizes: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
TREES_AT_ONCE, ENTRIES_AT_ONCE = 2500, 40_000


class Forest(NamedTuple):
    """Trees stored as flat arrays: all roots first, then the two children of each split."""

    labels: np.ndarray
    feature: np.ndarray  # per node: split feature index, or LEAF
    threshold: np.ndarray  # per split: greater values go to the second child
    n_classes: np.ndarray  # per node: number of entries in class_index and class_weight
    class_index: np.ndarray
    class_weight: np.ndarray

    @property
    def n_trees(self) -> int:
        """Number of trees, computed as the node count minus two children per split."""
        return len(self.feature) - 2 * len(self.threshold)

    def probabilities(self, x: np.ndarray, max_depth: int = 0) -> np.ndarray:
        """Predict class probabilities averaged over trees. ``max_depth=0`` means no depth limit."""
        n_trees = self.n_trees
        split_nodes = (self.feature != LEAF).nonzero()[0]
        # Leaves point to themselves and have an infinite threshold, so traversal stays there.
        child = np.arange(len(self.feature))
        threshold = np.full(len(self.feature), np.inf)
        child[split_nodes], threshold[split_nodes] = (
            child[n_trees::2].copy(),
            self.threshold,
        )
        row, node = np.indices((len(x), n_trees)).reshape(2, -1)
        active = np.arange(len(node))
        current = node
        offset = row * x.shape[1]
        for depth in range(1, (max_depth or len(self.feature)) + 1):
            current = child[current] + (
                x.take(offset + self.feature[current]) > threshold[current]
            )
            if depth % 4 == 0:
                node[active], internal = (
                    current,
                    (self.feature[current] != LEAF).nonzero()[0],
                )
                active = active[internal]
                current = current[internal]
                offset = offset[internal]
                if not len(active):
                    break
        node[active] = current

        starts = _offsets(self.n_classes)
        counts = self.n_classes[node]
        entry = np.repeat(starts[node] - _offsets(counts), counts) + np.arange(
            counts.sum()
        )
        weight = self.class_weight[entry]
        leaf_proba = weight / np.repeat(
            np.add.reduceat(weight, _offsets(counts)), counts
        )
        flat_index = np.repeat(row, counts) * len(self.labels) + self.class_index[entry]
        votes = np.bincount(flat_index, leaf_proba, len(x) * len(self.labels))
        return votes.reshape(len(x), len(self.labels)) / self.n_trees

    def impurity_decrease(self, n_features: int) -> np.ndarray:
        """Return the total sample-weighted decrease in Gini impurity for each feature."""
        weight = self.class_weight.astype(float)
        starts = _offsets(self.n_classes)
        purity = np.add.reduceat(weight**2, starts) / np.add.reduceat(weight, starts)
        is_split = self.feature != LEAF
        gain = purity[self.n_trees :].reshape(-1, 2).sum(axis=1) - purity[is_split]
        gain[gain < 1e-9] = 0.0  # treat floating-point noise as zero gain
        return np.bincount(self.feature[is_split], gain, n_features).astype(float)


class _Samples(NamedTuple):
    """In-bag samples at one tree level, sorted by node and then by class."""

    node: np.ndarray
    row: np.ndarray
    weight: np.ndarray  # bootstrap count of the row in its tree

    def take(self, index: np.ndarray) -> "_Samples":
        return _Samples(self.node[index], self.row[index], self.weight[index])


class _Entries(NamedTuple):
    """Presorted index for equal-length series: each feature's rows in descending value order.

    Rows at a feature's minimum are below every threshold, so their entries are left out of all
    bitsets. A node is an entry bitset followed by a row bitset, both packed into 64-bit words.
    """

    feature: np.ndarray  # per entry, shared by all series
    row: np.ndarray  # per series and entry
    value: np.ndarray  # per series and entry
    of_row: np.ndarray  # per series and row: node bitset containing only that row
    sides: (
        np.ndarray
    )  # per series and entry: node bitsets for the rows after it and for the rest
    differing: (
        np.ndarray
    )  # per word, feature, series and row: bitset of rows with another value
    of_features: (
        np.ndarray
    )  # per group of eight features and subset of it: bitset of its entries

    @classmethod
    def of(cls, x: np.ndarray) -> "_Entries":
        (n_series, n_rows, n_features), columns = x.shape, x.transpose(0, 2, 1).copy()
        order = np.argsort(-columns)
        values = np.take_along_axis(columns, order, axis=2)
        is_entry = values > values[:, :, -1:]
        mask = is_entry.any(axis=0)
        (feature, rank), row, rows = (
            mask.nonzero(),
            order[:, mask],
            np.arange(n_rows)[:, None],
        )
        entries = _pack_bitsets(np.where(is_entry[:, mask], row, -1)[:, None] == rows)
        of_row = np.dstack(
            [entries, np.tile(_pack_bitsets(rows == rows.T), (n_series, 1, 1))]
        )

        # Per-row bitsets are disjoint, so their sum equals their union.
        row_bits = of_row[np.arange(n_series)[:, None], row]
        above = row_bits.cumsum(axis=1)
        above -= (above - row_bits).take(np.arange(len(rank)) - rank, axis=1)
        sides = np.stack([~above, above], axis=2).reshape(-1, 2, of_row.shape[2])
        differing = _pack_bitsets(columns[..., None] != columns[:, :, None]).transpose(
            3, 1, 0, 2
        )
        differing = differing.reshape(-1, n_features, n_series * n_rows)
        in_group = feature // 8 == np.arange(-(-n_features // 8))[:, None, None]
        lookup = _pack_bitsets(
            in_group & (np.arange(256)[:, None] >> feature % 8 & 1 > 0)
        )
        return cls(
            feature,
            row.ravel(),
            values[:, mask].ravel(),
            of_row,
            sides,
            differing,
            lookup,
        )

    def is_constant(self, nodes: np.ndarray, series: np.ndarray) -> np.ndarray:
        """Return, per node and feature, whether all rows have the same value as the first row."""
        rows = nodes[:, -len(self.differing) :].T.copy()
        differing = self.differing.take(
            series * self.of_row.shape[1] + _lowest_set_bit(rows), axis=2
        )
        differing &= rows[:, None]
        return (np.bitwise_or.reduce(differing) == 0).T

    def tried(self, nodes: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        """Return each node's entry bitset, restricted to its candidate split features."""
        bit = 1 << np.arange(is_candidate.shape[1], dtype=np.uint8)[:, None] % 8
        groups = np.split(is_candidate.T * bit, range(8, len(bit), 8))
        bitsets = (
            lookup.take(np.bitwise_or.reduce(g), 0)
            for lookup, g in zip(self.of_features, groups)
        )
        return sum(bitsets) & nodes[:, : -len(self.differing)]


class _BootstrapSamples(NamedTuple):
    """Bootstrap samples for a batch of equal-length series.

    Class weights are packed into a 64-bit word with one bit field per class, so a single addition
    updates the counts of all classes.
    """

    weight: np.ndarray  # per tree and row: bootstrap count
    shift: np.ndarray  # per series and entry: bit offset of its class's field
    mask: np.ndarray  # per series and entry: bit mask (maximum value) of that field


def grow(
    x: np.ndarray, label: np.ndarray, n_trees: int, split_features: int, seed: int
) -> Forest:
    """Train a forest. The result is deterministic for a given seed, regardless of row order."""
    return next(grow_batched([(x, label, seed)], n_trees, split_features))[1]


def grow_batched(
    series: Sequence[tuple[np.ndarray, np.ndarray, int]],
    n_trees: int,
    split_features: int,
) -> Iterator[tuple[int, Forest]]:
    """Yield ``(index, forest)`` for each ``(x, label, seed)``, batching series of similar length.

    Each series has its own random generator, so its forest is independent of the other series.
    """
    by_length = sorted(range(len(series)), key=lambda index: len(series[index][0]))
    for indexes in batched(by_length, max(1, TREES_AT_ONCE // n_trees)):
        bitset_batch = []
        for index in indexes:
            x, label, seed = series[index]
            rng = np.random.default_rng(seed % 2**64)
            order = np.lexsort((*x.T, label))
            labels, y = np.unique(label[order], return_inverse=True)
            x = x[order]
            y = y.astype(np.min_scalar_type(len(labels)))
            times_drawn = _bootstrap(len(x), n_trees, rng)
            if _can_use_bitsets(x, y, times_drawn):
                bitset_batch.append((index, labels, rng, (x, y, times_drawn)))
            else:
                levels = _grow_levels_with_sorting(
                    x, y, times_drawn, split_features, rng
                )
                yield index, Forest(
                    labels, *(np.concatenate(parts) for parts in zip(*levels))
                )
        if bitset_batch:
            indexes, all_labels, rngs, samples = zip(*bitset_batch)
            forests = _grow_levels_with_bitsets(
                *_pad_to_equal_length(samples), split_features, *rngs
            )
            for index, labels, arrays in zip(indexes, all_labels, forests):
                yield index, Forest(labels, *arrays)


def _can_use_bitsets(x: np.ndarray, y: np.ndarray, times_drawn: np.ndarray) -> bool:
    if len(x) > MAX_BITSET_ROWS or not np.isfinite(x).all():
        return False
    return (
        _field_widths(np.add.reduceat(times_drawn, _find_runs(y)[0], axis=1)).sum() < 64
    )


def _field_widths(class_weight: np.ndarray) -> np.ndarray:
    """Return the number of bits needed to store each class's maximum weight across trees."""
    return np.frexp(class_weight.max(axis=0))[1].astype(np.int64)


def _pad_to_equal_length(
    samples: Sequence[tuple[np.ndarray, ...]],
) -> Iterator[np.ndarray]:
    """Concatenate ``x``, ``y`` and ``times_drawn``, padding with zero-weight last-row copies."""
    rows = np.arange(max(len(x) for x, _, _ in samples))
    padded = []
    for x, y, times_drawn in samples:
        row = np.minimum(rows, len(x) - 1)
        padded.append((x[row], y[row], times_drawn.take(row, axis=1) * (rows == row)))
    return map(np.concatenate, zip(*padded))


def _grow_levels_with_bitsets(
    x: np.ndarray,
    y: np.ndarray,
    times_drawn: np.ndarray,
    max_features: int,
    *rngs: np.random.Generator,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the forest arrays for each series. The inputs hold one equal-length series per RNG.

    A node's bitset lists its rows presorted by every feature, so no re-sorting is needed.
    """
    n_series = len(rngs)
    n_rows = times_drawn.shape[1]
    n_features = x.shape[1]
    x = x.reshape(n_series, n_rows, -1)
    y = y.reshape(n_series, -1)
    by_series = times_drawn.reshape(n_series, -1, n_rows)
    entries = _Entries.of(x)
    n_trees = by_series.shape[1]
    n_entries = len(entries.feature)
    shifts, masks, packed_counts, sums = zip(*map(_init_root_nodes, y, by_series))
    classes = np.take_along_axis(y, entries.row.reshape(n_series, n_entries), axis=1)
    fields = (
        np.concatenate(list(map(np.take, part, classes))) for part in (shifts, masks)
    )
    bootstrap = _BootstrapSamples(times_drawn.ravel(), *fields)
    packed_counts = np.hstack(packed_counts)
    sums = np.hstack(sums)

    tree = np.arange(len(times_drawn))
    nodes = ((by_series > 0) @ entries.of_row).reshape(len(tree), -1)
    impure = _find_impure_nodes(sums)
    n_nodes = 0
    levels = [(tree, packed_counts)]
    splits = [np.empty((3, 0), int)]
    nodes = nodes.take(impure, axis=0)
    while len(impure):
        node_ids = n_nodes + impure
        n_nodes = n_nodes + len(tree)
        tree = tree[impure]
        packed_counts = packed_counts[impure]
        sums = sums[impure]
        series = tree // n_trees
        counts = np.diff(series.searchsorted(np.arange(n_series + 1)))
        order = np.vstack(
            [
                _random_feature_order(n, n_features, rng)
                for n, rng in zip(counts, rngs)
                if n
            ]
        )
        priority = _feature_priorities(
            order, entries.is_constant(nodes, series), n_features, max_features
        )
        candidates = entries.tried(nodes, priority < 1)
        n_candidates = int(np.bitwise_count(candidates).sum())
        if not n_candidates:
            break

        node_arrays = (
            candidates,
            priority,
            packed_counts,
            sums,
            series * n_entries,
            tree * n_rows,
        )
        step, best_splits = -(-len(tree) // -(-n_candidates // ENTRIES_AT_ONCE)), []
        for start in range(0, len(tree), step):
            node_idx, *split_info = _best_bitset_splits(
                entries, bootstrap, *(arr[start : start + step] for arr in node_arrays)
            )
            best_splits.append((start + node_idx, *split_info))
        split, low, high, counts_above, sums = map(np.concatenate, zip(*best_splits))

        parent = split.repeat(2)
        impure = _find_impure_nodes(sums)
        tree = tree[parent]
        packed_counts = packed_counts[parent]
        packed_counts[::2] -= counts_above
        packed_counts[1::2] = counts_above
        side = 2 * high[impure >> 1] + (impure & 1)
        nodes = nodes.take(parent[impure], axis=0)
        nodes &= entries.sides.reshape(-1, nodes.shape[1]).take(side, axis=0)
        levels.append((tree, packed_counts))
        splits.append((node_ids[split], low, high))

    tree, packed_counts = map(np.concatenate, zip(*levels))
    split, low, high = map(np.concatenate, zip(*splits))
    feature = np.full(len(tree), LEAF)
    threshold = np.zeros(len(tree))
    series = tree // n_trees
    feature[split] = np.tile(entries.feature, n_series)[high]
    min_value = x.min(axis=1)[:, entries.feature].ravel()[high]
    threshold[split] = _midpoint(
        np.where(low < 0, min_value, entries.value[low]), entries.value[high]
    )
    series_order = series.argsort(kind="stable")
    for series_nodes, shift, mask in zip(
        np.split(series_order, np.bincount(series).cumsum()), shifts, masks
    ):
        weights = (packed_counts[series_nodes] >> shift[:, None]).astype(
            np.uint8
        ) & mask.astype(np.uint8)[:, None]
        n_classes = (weights > 0).sum(axis=0, dtype=np.uint8)
        weights = weights.T.ravel()
        present = (weights > 0).nonzero()[0]
        features = feature[series_nodes]
        classes = np.tile(np.arange(len(shift), dtype=y.dtype), len(series_nodes))[
            present
        ]
        split_thresholds = threshold[series_nodes[(features != LEAF).nonzero()[0]]]
        yield features, split_thresholds, n_classes.astype(int), classes, weights[
            present
        ].astype(int)


def _init_root_nodes(y: np.ndarray, times_drawn: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each class's bit shift and mask, and each root's packed class counts and ``sums``.

    ``sums`` packs a node's total weight into the low 16 bits, and the sum of its squared class
    weights into the bits above.
    """
    class_weight = np.add.reduceat(times_drawn, _find_runs(y)[0], axis=1)
    width = _field_widths(class_weight)
    shift = _offsets(width)
    sums = (class_weight + (class_weight**2 << 16)).sum(axis=1)
    return shift, (1 << width) - 1, (class_weight << shift).sum(axis=1), sums


def _find_impure_nodes(sums: np.ndarray) -> np.ndarray:
    """Return the indices of nodes that contain more than one class."""
    return (sums >> 16 < (sums & 0xFFFF) ** 2).nonzero()[0]


def _best_bitset_splits(
    entries: _Entries,
    bootstrap: _BootstrapSamples,
    candidates: np.ndarray,
    turn: np.ndarray,
    packed_counts: np.ndarray,
    sums: np.ndarray,
    entry_offset: np.ndarray,
    weight_offset: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Find the best split for each splittable node. ``turn`` holds the feature priorities.

    Returns the node index, the entries below and above the threshold, the packed class counts
    above it, and both children's ``sums``. The lower entry is -1 if it is the feature's minimum.
    """
    node_idx, entry = _unpack_bitsets(candidates)
    scan_id = (entries.feature * len(candidates))[entry] + node_idx
    entry += entry_offset[node_idx]
    starts, length = _find_runs(scan_id)

    # Each scan moves rows above the threshold one by one. Both children's sums share a 64-bit word.
    weight = bootstrap.weight[weight_offset[node_idx] + entries.row[entry]]
    shift = bootstrap.shift[entry]
    mask = bootstrap.mask[entry]
    counts_above = _segmented_cumsum(weight << shift, starts, length)
    deltas = (2 * (counts_above >> shift & mask) - weight) * (2**48 + 2**16)
    deltas -= (packed_counts[node_idx] >> shift & mask) << 17
    deltas += 2**32 - 1
    deltas *= weight
    deltas[starts] += sums[node_idx[starts]]
    child_sums = _segmented_cumsum(deltas, starts, length)

    # A valid threshold separates two distinct values and leaves nonzero weight below it.
    value = entries.value[entry]
    ends = starts + length - 1
    is_valid = np.empty(len(entry), bool)
    np.not_equal(value[:-1], value[1:], out=is_valid[:-1])
    is_valid[ends] = child_sums[ends] & 0xFFFF
    valid = is_valid.nonzero()[0]
    fields = child_sums[valid].view(np.uint16).astype(float)
    purities = fields[1::2] / fields[::2]
    best = valid[
        _argmax_purity(
            node_idx[valid],
            purities[1::2] + purities[::2],
            turn.T.ravel()[scan_id[valid]],
        )
    ]
    high = entry[best]
    entry[starts] = -1
    low = entry.take(best + 1, mode="wrap")
    return (
        node_idx[best],
        low,
        high,
        counts_above[best],
        child_sums[best].view(np.uint32),
    )


def _pack_bitsets(is_member: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    *shape, n_bits = is_member.shape
    padded = np.zeros((*shape, n_bits + -n_bits % 64), bool)
    padded[..., :n_bits] = is_member
    return (
        np.packbits(padded, bitorder="little")
        .view(np.uint64)
        .reshape(*shape, -(-n_bits // 64))
    )


def _unpack_bitsets(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitset index and bit position of every set bit, in order."""
    byte_view = bitsets.ravel().view(np.uint8)
    n_bits = 64 * bitsets.shape[1]
    nonzero_bytes = (byte_view != 0).nonzero()[0]
    bit = (
        np.unpackbits(byte_view[nonzero_bytes], bitorder="little")
        .view(bool)
        .nonzero()[0]
    )
    byte_idx = bit >> 3
    bit_offset = nonzero_bytes << 3
    bitset_idx = bit_offset // n_bits
    return bitset_idx[byte_idx], (bit_offset - bitset_idx * n_bits)[byte_idx] + (
        bit & 7
    )


def _grow_levels_with_sorting(
    x: np.ndarray,
    y: np.ndarray,
    times_drawn: np.ndarray,
    max_features: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the forest arrays level by level. Memory is linear in rows for any label count."""
    (values, rank), n_labels = _rank_features(x), int(y[-1]) + 1
    samples = _Samples(*times_drawn.nonzero(), times_drawn[times_drawn > 0])
    while len(samples.node):
        classes = y[samples.row]
        starts, length = _find_runs(samples.node * n_labels + classes)
        class_weight = np.add.reduceat(samples.weight, starts)
        n_classes = np.bincount(samples.node[starts])
        feature = np.full(len(n_classes), LEAF)
        threshold = np.zeros(len(n_classes))

        in_impure_node = (n_classes > 1)[samples.node].nonzero()[0]
        samples = samples.take(in_impure_node)
        if len(samples.node):
            ranks = rank.take(samples.row, axis=0)
            priority = _sample_split_features(
                samples.node, ranks, x.shape[1], max_features, rng
            )
            class_totals = class_weight.repeat(length)[in_impure_node]
            node, best, low, high = _best_sorted_splits(
                samples, ranks, y[samples.row], class_totals, priority
            )
            feature[node], threshold[node] = best, _midpoint(
                values[best, low], values[best, high]
            )
        split_thresholds = threshold[feature != LEAF]
        yield feature, split_thresholds, n_classes, classes[starts], class_weight
        samples = _route_to_children(samples, x, feature, threshold)


def _rank_features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's sorted values, and each row's ranks padded to whole 64-bit words."""
    values, (n_rows, n_features) = np.sort(x.T), x.shape
    rank = np.zeros((n_rows, n_features + -n_features % 8), np.min_scalar_type(n_rows))
    for feature, column in enumerate(x.T):
        rank[:, feature] = values[feature].searchsorted(column)
    return values, rank


def _bootstrap(n_rows: int, n_trees: int, rng: np.random.Generator) -> np.ndarray:
    """Sample rows with replacement and return the counts per tree and row."""
    draws = (
        rng.integers(n_rows, size=(n_trees, n_rows))
        + n_rows * np.arange(n_trees)[:, None]
    )
    return np.bincount(draws.ravel(), minlength=draws.size).reshape(draws.shape)


def _sample_split_features(
    node: np.ndarray,
    rank: np.ndarray,
    n_features: int,
    max_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute ``_feature_priorities`` for nodes stored as sorted samples."""
    words, (starts, _) = rank.view(np.uint64), _find_runs(node)
    differing = np.bitwise_or.reduceat(words, starts) ^ np.bitwise_and.reduceat(
        words, starts
    )
    order = _random_feature_order(len(starts), n_features, rng)
    return _feature_priorities(
        order, differing.view(rank.dtype) == 0, n_features, max_features
    ).copy()


def _random_feature_order(
    n_nodes: int, n_features: int, rng: np.random.Generator
) -> np.ndarray:
    return rng.random((n_nodes, n_features + -n_features % 8), dtype=np.float32)


def _feature_priorities(
    order: np.ndarray, is_constant: np.ndarray, n_features: int, max_features: int
) -> np.ndarray:
    """Return a priority per node and feature. Values below 1 mark the candidate split features.

    A node considers the first ``max_features`` features in the random ``order``. If all of them
    are constant, it falls back to the next non-constant feature.
    """
    order = order.T[: is_constant.shape[1]].copy()
    priority = np.add(order, is_constant.T, order="C")
    if max_features < n_features:
        rank = np.zeros(order.shape, np.min_scalar_type(n_features))
        for other in order[:n_features]:
            rank += (other < order).view(np.uint8)
        priority += (rank >= max_features) & (priority > priority.min(axis=0))
    return priority.T


def _best_sorted_splits(
    samples: _Samples,
    rank: np.ndarray,
    y: np.ndarray,
    class_weight: np.ndarray,
    turn: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return each splittable node, its best feature, and the ranks below and above the threshold.

    ``class_weight`` holds, for each sample, the total weight of its class within its node.
    ``turn`` holds the feature priorities.
    """
    (starts, length), weight = _find_runs(samples.node), samples.weight
    local_node = np.arange(len(starts)).repeat(length)
    width = rank.shape[1]

    # Scan each candidate feature in descending order. Rows at its minimum are always below the
    # threshold and are skipped, which makes binary indicator features cheap.
    cell = np.flatnonzero((turn < 1).repeat(length, axis=0) & (rank != 0))
    sample = cell // width
    scan_id = cell + (local_node[sample] - sample) * width
    cell_rank = rank.take(cell)
    order = np.argsort((scan_id << 32) - cell_rank)
    sample = sample[order]
    scan_id = scan_id[order]
    cell_rank = cell_rank[order]
    cell_weight = weight[sample]
    classes = y[sample]
    node_idx = local_node[sample]

    # Track each side's weight and sum of squared class weights as samples cross the threshold.
    by_class = classes.argsort(kind="stable")
    class_above = np.empty_like(cell_weight)
    class_above[by_class] = _segmented_cumsum(
        cell_weight[by_class], *_find_runs((scan_id << 32 | classes)[by_class])
    )
    scan_runs = _find_runs(scan_id)
    above = _segmented_cumsum(cell_weight, *scan_runs)
    below = np.add.reduceat(weight, starts)[node_idx] - above
    squares_above = _segmented_cumsum(
        cell_weight * (2 * class_above - cell_weight), *scan_runs
    )
    cross_term = _segmented_cumsum(cell_weight * class_weight[sample], *scan_runs)
    squares_below = (
        np.add.reduceat(weight * class_weight, starts)[node_idx]
        - 2 * cross_term
        + squares_above
    )

    # A valid threshold separates two distinct values. Maximizing purity minimizes Gini impurity.
    next_rank = np.zeros_like(cell_rank)
    next_rank[:-1] = cell_rank[1:] * (scan_id[1:] == scan_id[:-1])
    valid = np.flatnonzero((next_rank != cell_rank) & (below > 0))
    purity = squares_above[valid] / above[valid] + squares_below[valid] / below[valid]
    best = valid[_argmax_purity(node_idx[valid], purity, turn.take(scan_id[valid]))]
    return (
        samples.node[sample[best]],
        scan_id[best] % width,
        next_rank[best],
        cell_rank[best],
    )


def _argmax_purity(
    node: np.ndarray, purity: np.ndarray, turn: np.ndarray
) -> np.ndarray:
    """Return the index of each node's best split. Ties go to the first-sampled feature."""
    purity = purity - 1e-9 * turn
    max_purity = np.zeros(node.max(initial=0) + 1)
    np.maximum.at(max_purity, node, purity)
    best = (purity == max_purity[node]).nonzero()[0]
    return best[_find_runs(node[best])[0]]


def _lowest_set_bit(bitsets: np.ndarray) -> np.ndarray:
    """Return the position of the lowest set bit in each bitset."""
    position, *higher_words = np.bitwise_count(~bitsets & (bitsets - 1))
    for word, trailing_zeros in enumerate(higher_words, 1):
        position += trailing_zeros * (position == 64 * word)
    return position


def _midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the midpoint, or ``low`` if the two values are adjacent doubles."""
    middle = low / 2 + high / 2
    return np.where(middle < high, middle, low)


def _route_to_children(
    samples: _Samples, x: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> _Samples:
    """Assign samples in split nodes to their child nodes, and drop samples in leaves."""
    node = samples.node
    is_split = feature != LEAF
    sentinel = 2 * len(feature)
    is_above = x.take(samples.row * x.shape[1] + feature[node]) > threshold[node]
    child = np.where(is_split, 2 * is_split.cumsum() - 2, sentinel)[node] + is_above
    # Downcast because NumPy sorts narrow integer types in linear time.
    order = child.astype(np.min_scalar_type(sentinel + 1)).argsort(kind="stable")
    return samples._replace(node=child).take(
        order[: np.count_nonzero(child < sentinel)]
    )


def _find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, length: np.ndarray
) -> np.ndarray:
    total = values.cumsum()
    return total - (total[starts] - values[starts]).repeat(length)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths.cumsum(dtype=np.int64) - lengths
