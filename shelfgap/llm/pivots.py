"""Select each word's rarest bigrams as its prefix, and two disjoint ones among them as pivots.

Based on Deng, Li and Feng, "A Pivotal Prefix Based Filtering Algorithm for String Similarity
Search" (2014). Bigrams are ordered by frequency in the vocabulary, and a word's three rarest form
its prefix. A single edit cannot affect two disjoint bigrams, so for two words at edit distance 1,
the one whose prefix ends earlier in that order has a pivot that appears in the other's prefix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    list_sums,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches

GRAM, N_PIVOTS, PREFIX_GRAMS = 2, 2, 3
MIN_LENGTH = PREFIX_GRAMS + GRAM - 1

# Each Latin-1 bigram has a unique id. Other bigrams collide with these, which only adds candidates.
_N_GRAMS = 1 << 16


def choose_pivots(words: DataFrame) -> DataFrame:
    """Compute the prefix and pivot bigrams of each ``word``.

    Words must be distinct and have at least ``MIN_LENGTH`` code points. ``prefix`` and ``pivots``
    hold 0-based start positions, with pivots ordered left to right. ``last_rank`` is the frequency
    rank (rarest first) of the last prefix bigram.
    """
    texts = words.select(F.col("word").alias("text"))
    counts = _count_grams(texts)
    ranks = np.argsort(np.argsort(counts, kind="stable"))

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        bigrams, starts, offsets = _extract_bigrams(batch["text"])
        word_idx = parent_indices(offsets)
        rank_order = np.argsort(word_idx * _N_GRAMS + ranks[bigrams], kind="stable")
        prefix_idx = rank_order[offsets[:-1, None] + np.arange(PREFIX_GRAMS)]
        last_rank = ranks[bigrams[prefix_idx[:, -1]]]
        # An edit creates at most two new bigrams, so keep up to two extra repeats of the last one.
        in_prefix = (ranks[bigrams[rank_order]] <= last_rank[word_idx]) & (
            starts < PREFIX_GRAMS + GRAM
        )
        prefix_idx.sort(axis=1)
        pivots = select_min_cost_disjoint(
            starts[prefix_idx], counts[bigrams[prefix_idx]], N_PIVOTS
        )
        prefix_offsets = counts_to_offsets(list_sums(in_prefix, offsets))
        return {
            "word": batch["text"],
            "last_rank": last_rank,
            "prefix": to_list_array(starts[rank_order[in_prefix]], prefix_offsets),
            "pivots": to_list_array(
                pivots.ravel(), np.arange(len(pivots) + 1) * N_PIVOTS
            ),
        }

    schema = "word string, last_rank int, prefix array<int>, pivots array<int>"
    return map_text_batches(texts, compute_signatures, schema)


def select_min_cost_disjoint(
    starts: np.ndarray, costs: np.ndarray, n_selected: int
) -> np.ndarray:
    """Return the start positions of the ``n_selected`` disjoint bigrams with minimum total cost.

    Each row of ``starts`` must be ascending. Uses dynamic programming, vectorized over rows: after
    ``k`` steps, ``min_cost[row, j]`` is the minimum cost of ``k + 1`` disjoint bigrams ending with
    bigram ``j``.
    """
    can_precede = starts[:, :, None] + GRAM <= starts[:, None, :]
    min_cost, predecessors = costs.astype(float), []
    for _ in range(n_selected - 1):
        prev_costs = np.where(can_precede, min_cost[:, :, None], np.inf)
        min_cost = prev_costs.min(axis=1) + costs
        predecessors.append(prev_costs.argmin(axis=1))
    selected = [min_cost.argmin(axis=1, keepdims=True)]
    for predecessor in reversed(predecessors):
        selected.insert(0, np.take_along_axis(predecessor, selected[0], axis=1))
    return np.take_along_axis(starts, np.hstack(selected), axis=1)


def _count_grams(texts: DataFrame) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(
                ["gram", "n"],
                np.unique(_extract_bigrams(batch["text"])[0], return_counts=True),
            )
        )

    totals = (
        map_text_batches(texts, count_batch, "gram int, n long")
        .groupBy("gram")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_N_GRAMS, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return bigram ids, their start positions within each word, and per-word list offsets."""
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy()
    positions = concat_ranges(counts_to_offsets(lengths)[:-1], lengths - 1)
    bigrams = (code_points[positions] * 256 + code_points[positions + 1]) % _N_GRAMS
    return (
        bigrams,
        concat_ranges(np.zeros_like(lengths), lengths - 1),
        counts_to_offsets(lengths - 1),
    )
