"""Distributed suffix array construction and repeat detection over many symbol sequences.

The input has one row per symbol: ``doc_id``, ``position``, ``symbol`` (a non-negative number) and
``stop``, the position at which its sequence ends. A document may contain several sequences. A
suffix runs to the end of its sequence, and "earlier" means a smaller ``(doc_id, position)``.

The array is built by prefix doubling (Manber and Myers, "Suffix Arrays", 1993), with two doublings
per sort as Dementiev et al. advise in "Better External Memory Suffix Array Construction" (2008).
Repeats are derived from it as in Crochemore and Ilie, "Computing Longest Previous Factor" (2008).
"""

from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.sources.scratch import release_staged, stage, staged

# A rank holds the sorted partition's id in its high bits, and the row number in these low bits.
_ROW_BITS = 33
# The rank used for positions past the end of a sequence.
_END_SENTINEL = -1
# After two doublings, a prefix consists of four prefixes from the previous round.
_DOUBLINGS_PER_SORT = 2
_PART_COLUMNS = [f"part_{i}" for i in range(2**_DOUBLINGS_PER_SORT)]
# Each search round merges sixteen blocks. Shifting out all rank bits leaves a single block.
_MERGE_BITS, _RANK_BITS = 4, 63


@staged
def longest_previous_factors(symbols: DataFrame, block_bits: int = 13) -> DataFrame:
    """For each position, find the longest substring starting there that also starts earlier.

    Returns ``doc_id``, ``position``, ``stop``, ``length`` and ``source_doc_id``, a document with
    an earlier occurrence. Positions without one are omitted. ``2 ** block_bits`` adjacent suffixes
    are searched together, which affects only the cost and which of several sources is reported.
    """
    suffixes_df, levels = rank_suffixes(symbols)
    first_occurrences_df = suffixes_df.groupBy("rank").agg(
        F.min(F.struct("doc_id", "position")).alias("first")
    )
    entries_df = (
        common_prefix_lengths(levels)
        .join(first_occurrences_df, "rank")
        .select("rank", "lcp", "first.*")
    )
    matches_df = _search_intervals(entries_df, block_bits).withColumnsRenamed(
        {"doc_id": "first_doc_id", "position": "first_position"}
    )
    is_first = "doc_id = first_doc_id AND position = first_position"
    return (
        suffixes_df.join(matches_df, "rank")
        .selectExpr(
            "doc_id",
            "position",
            "stop",
            f"IF({is_first}, length, stop - position) AS length",
            f"IF({is_first}, source_doc_id, first_doc_id) AS source_doc_id",
        )
        .filter("length > 0")
    )


def rank_suffixes(symbols: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each position the ``rank`` of its suffix. Equal suffixes have equal ranks.

    Each round ranks longer prefixes by the ranks of their parts. Only distinct prefixes are sorted,
    so a heavily duplicated sequence causes no skew. The second return value lists each round's
    table of ranks and their parts.
    """
    max_length = symbols.agg(F.max(F.col("stop") - F.col("position"))).first()[0] or 0
    sequence_window = Window.partitionBy("doc_id", "stop").orderBy("position")
    ranked_df = symbols.select(
        "doc_id", "position", "stop", F.col("symbol").alias("rank")
    )
    levels, stale_dfs, prefix_length = [], [], 1
    while prefix_length < max_length or not levels:
        parts = (
            F.lead("rank", i * prefix_length, _END_SENTINEL).over(sequence_window)
            for i in range(len(_PART_COLUMNS))
        )
        prefixes_df = stage(
            ranked_df.withColumns(dict(zip(_PART_COLUMNS, parts))).drop("rank"),
            "prefixes",
        )
        release_staged(*stale_dfs)
        sorted_df = prefixes_df.select(_PART_COLUMNS).distinct().orderBy(_PART_COLUMNS)
        levels.append(
            stage(
                sorted_df.withColumn("rank", F.monotonically_increasing_id()), "ranks"
            )
        )
        ranked_df = prefixes_df.join(levels[-1], _PART_COLUMNS).drop(*_PART_COLUMNS)
        stale_dfs, prefix_length = [prefixes_df], prefix_length << _DOUBLINGS_PER_SORT
    return stage(ranked_df, "suffixes"), levels


def common_prefix_lengths(levels: list[DataFrame]) -> DataFrame:
    """Return each final ``rank`` with ``lcp``, its common prefix length with the previous rank.

    Each pair of ranks is expanded into its parts, level by level. The parts before the first
    mismatch are shared, and the mismatching part is expanded next. A pair is complete once either
    suffix ends.
    """
    pairs_df = _add_previous_rank(levels[-1].select("rank"))
    pairs_df = pairs_df.selectExpr(
        "rank", "previous AS one", "rank AS other", "0 AS lcp"
    )
    mismatch_cases = (
        f"WHEN of_one[{i}] != of_other[{i}] THEN {i}" for i in range(len(_PART_COLUMNS))
    )
    n_equal = F.expr(f"CASE {' '.join(mismatch_cases)} END")
    for level, ranks_df in reversed(list(enumerate(levels))):
        for side in ("one", "other"):
            parts_df = ranks_df.select(
                F.col("rank").alias(side), F.array(_PART_COLUMNS).alias(f"of_{side}")
            )
            pairs_df = pairs_df.join(parts_df, side, "left")
        pairs_df = pairs_df.withColumn("n_equal", n_equal).selectExpr(
            "rank",
            "of_one[n_equal] AS one",
            "of_other[n_equal] AS other",
            f"lcp + zeroifnull(n_equal) * {len(_PART_COLUMNS) ** level} AS lcp",
        )
    return stage(pairs_df.select("rank", "lcp"), "common-prefixes")


def _add_previous_rank(ranks_df: DataFrame) -> DataFrame:
    """Add each rank's predecessor. The global window sees only one row per sorted partition."""
    with_partition_df = ranks_df.withColumn("slice", F.shiftright("rank", _ROW_BITS))
    bounds_df = with_partition_df.groupBy("slice").agg(
        F.min("rank").alias("rank"), F.max("rank").alias("last")
    )
    prev_partition_max = (
        F.lag("last", 1, _END_SENTINEL).over(Window.orderBy("slice")).alias("last")
    )
    prev_rank = F.coalesce("last", F.col("rank") - 1).alias("previous")
    return ranks_df.join(
        bounds_df.select("rank", prev_partition_max), "rank", "left"
    ).select("rank", prev_rank)


def _search_intervals(entries_df: DataFrame, block_bits: int) -> DataFrame:
    """For each suffix, find the depth of the deepest LCP interval that also holds an earlier one.

    An interval may span a third of the array, so the search starts within blocks. Among suffixes
    that have the same LCP with a block boundary, only the earliest can match, or is needed as a
    match for, a suffix outside the block. A block of any size therefore leaves at most two suffixes
    unresolved (``is_open``) per symbol of the longest sequence. These are searched in progressively
    wider blocks, and all together once they fit in one.
    """
    entries_df = entries_df.selectExpr(
        "*", "0 AS length", "doc_id AS source_doc_id", "true AS is_open"
    )
    resolved_dfs = []
    for bits in range(block_bits, _RANK_BITS, _MERGE_BITS):
        searched_df = _search_blocks(entries_df, bits)
        resolved_dfs.append(searched_df.filter("NOT is_open"))
        entries_df = searched_df.filter("is_open")
        if entries_df.count() <= 1 << block_bits:
            break
    final_pass_df = _search_blocks(entries_df, _RANK_BITS)
    return reduce(DataFrame.unionByName, resolved_dfs, final_pass_df).drop(
        "lcp", "is_open"
    )


def _search_blocks(entries_df: DataFrame, bits: int) -> DataFrame:
    blocks = entries_df.groupBy(F.shiftright("rank", bits).alias("block"))
    return stage(blocks.applyInArrow(_search_block, entries_df.schema), "intervals")


def _search_block(block: pa.Table) -> pa.Table:
    """Match each suffix with the nearest earlier one on either side of it in the suffix array."""
    block = block.sort_by("rank")
    columns = block.to_pydict()
    n_rows = block.num_rows
    locations = list(zip(columns["doc_id"], columns["position"]))
    lengths = columns["length"]
    source_ids = columns["source_doc_id"]
    is_open = np.zeros(n_rows, bool)

    def scan(order: Iterable[int], lcp_with_prev: list[int]) -> None:
        stack, earliest_by_depth = [], {}
        for row in order:
            depth = lcp_with_prev[row]
            while stack and locations[stack[-1][0]] > locations[row]:
                depth = min(depth, stack.pop()[1])
            if not stack:
                earliest_by_depth[depth] = row
            elif (-depth, locations[stack[-1][0]][0]) < (
                -lengths[row],
                source_ids[row],
            ):
                lengths[row], source_ids[row] = depth, locations[stack[-1][0]][0]
            stack.append((row, depth))
        is_open[[row for depth, row in earliest_by_depth.items() if depth]] = True

    scan(range(n_rows), columns["lcp"])
    scan(reversed(range(n_rows)), [*columns["lcp"][1:], np.iinfo(np.int32).max])

    # Unresolved suffixes become adjacent in the next round, so recompute the LCP between them.
    lcp = np.array(columns["lcp"])
    open_rows = np.flatnonzero(is_open)
    lcp[open_rows] = np.minimum.reduceat(lcp, np.append(0, open_rows[:-1] + 1))
    return pa.table(columns | {"lcp": lcp, "is_open": is_open}, block.schema)
