"""Pairwise document comparison within one tile of a similarity join.

A tile has a bounded number of rows, with ``doc_id``, ``n_shingles``, ``bitmap``, ``block`` and the
current ``component_id``. If it contains two blocks, only cross-block pairs are compared.

The bitmap bound is from Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2020).
"""

import numpy as np
import pyarrow as pa

from shelfgap.llm.arrays import (
    search_sorted,
    from_list_array,
    parent_indices,
    run_start_mask,
)
from shelfgap.llm.shingle_sets import SimilarityConfig

LINK_SCHEMA = "doc_id long, other_id long, jaccard double"
COUNT_SCHEMA = "doc_id long, n_links long"
# Maximum shingles per matrix product, which bounds memory use and keeps float32 sums exact.
_PRODUCT_SHINGLES = 4096


def filter_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the rows that pass the bitmap filter with at least one other row."""
    return tile.filter(_candidate_pair_mask(tile, similarity).any(axis=1))


def find_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of verified links. The rows also need ``shingles``.

    Documents already in the same component are not compared, so ``n`` near-duplicates cost about
    ``n`` intersections and yield ``n - 1`` links.
    """
    tile = tile.sort_by("doc_id")
    is_candidate = _candidate_pair_mask(tile, similarity)
    values, offsets = from_list_array(tile["shingles"])
    sets = np.split(values.to_numpy().view(np.uint64), offsets[1:-1])
    doc_ids = tile["doc_id"].to_pylist()
    component_ids = tile["component_id"].to_numpy().copy()
    links = []
    for row in range(1, tile.num_rows):
        candidates = np.flatnonzero(is_candidate[row, :row])
        while len(
            candidates := candidates[component_ids[candidates] != component_ids[row]]
        ):
            other, candidates = candidates[0], candidates[1:]
            overlap = search_sorted(sets[other], sets[row])[0].sum()
            total_size = len(sets[other]) + len(sets[row])
            if similarity.is_reached(overlap, total_size):
                component_ids[component_ids == component_ids[row]] = component_ids[
                    other
                ]
                pair = {"doc_id": doc_ids[row], "other_id": doc_ids[other]}
                links.append(pair | {"jaccard": overlap / (total_size - overlap)})
    return pa.Table.from_pylist(links)


def count(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """For each row, sum ``n_copies`` over all rows linked to it.

    The rows also need ``shingles``, the ``partner`` block to compare against, and ``in_own_band``.
    A pair may appear in several bands, and is counted only in the larger set's own band.
    """
    columns = "block", "partner", "in_own_band", "n_copies"
    block, partner, in_own_band, n_copies = (tile[name].to_numpy() for name in columns)
    is_eligible = np.equal.outer(block, partner) & np.logical_or.outer(
        in_own_band, in_own_band
    )
    np.fill_diagonal(is_eligible, False)
    values, offsets = from_list_array(tile["shingles"])
    overlaps = _intersection_sizes(values.to_numpy(), offsets)
    sizes = np.diff(offsets)
    n_links = (
        is_eligible & similarity.is_reached(overlaps, np.add.outer(sizes, sizes))
    ) @ n_copies
    return pa.table({"doc_id": tile["doc_id"], "n_links": n_links}).filter(n_links > 0)


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of shared shingles for every pair of different sets.

    Bitmaps prune few pairs within a component, so all pairs are intersected at once by multiplying
    the set-by-shingle incidence matrix by its transpose.
    """
    order = np.argsort(shingles)
    n_sets = len(offsets) - 1
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, _PRODUCT_SHINGLES):
        stop = min(start + _PRODUCT_SHINGLES, n_columns)
        chunk = slice(*np.searchsorted(columns, [start, stop]))
        incidence = np.zeros((n_sets, stop - start), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _candidate_pair_mask(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return a mask of the row pairs still to be compared that pass the size and bitmap filters.

    Each bit in which two bitmaps differ implies a shingle that is in only one of the sets.
    """
    sizes, block, component_ids = (
        tile[c].to_numpy() for c in ("n_shingles", "block", "component_id")
    )
    total_sizes = np.add.outer(sizes, sizes)
    min_sizes = np.minimum.outer(sizes, sizes)
    is_candidate = np.not_equal.outer(
        component_ids, component_ids
    ) & similarity.is_reached(min_sizes, total_sizes)
    if block.min() < block.max():
        is_candidate &= np.not_equal.outer(block, block)
    bitmaps = _fold_bitmaps(tile["bitmap"])
    for row in range(1, tile.num_rows):
        candidates = np.flatnonzero(is_candidate[row, :row])
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlaps = (total_sizes[row, candidates] - hamming_distances) // 2
        passes_filter = similarity.is_reached(
            max_overlaps, total_sizes[row, candidates]
        )
        is_candidate[row, candidates] = is_candidate[candidates, row] = passes_filter
    return is_candidate


def _fold_bitmaps(bitmaps: pa.ChunkedArray) -> np.ndarray:
    """Return the bitmaps as a matrix, XOR-folding wider ones to the narrowest width."""
    values, offsets = from_list_array(bitmaps)
    min_width = np.diff(offsets).min()
    chunks = values.to_numpy().view(np.uint64).reshape(-1, min_width)
    return np.bitwise_xor.reduceat(chunks, offsets[:-1] // min_width)
