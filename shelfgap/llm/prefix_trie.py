"""Build a prefix trie of conversations and compute the tokens saved by prefix sharing.

Each node is a distinct sequence of leading turns. Its id is the sum of the SHA-256 digests of those
turns, each hashed with its position and truncated to 128 bits. Because the id is a running total,
it is computed for all depths at once, even for a conversation too long for one task. Text is hashed
map-side and never shuffled. All conversations sharing a node must agree on its parent, so hash
collisions are detected.

Subtree aggregates use an Euler tour, so the number of steps is independent of trie depth.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.euler_tour import EulerTour
from shelfgap.llm.list_ranking import BLOCK_ITEMS
from shelfgap.operators.ranking import RunningTotalsFn, apply_with_skew_handling
from shelfgap.sources.scratch import release_staged, sized_like, stage, staged

# Node ids are split into four 32-bit lanes so that each lane's sum fits in a bigint.
_LANE_COLUMNS = [f"lane_{lane_idx}" for lane_idx in range(4)]
# Number of consecutive turns of a conversation that are co-located when ranking the Euler tour.
_BRANCH_TURNS = 256
# Conversation ids are sorted and serialized in ranges of this many bits before hashing.
_ID_RANGE_BITS = 12


class PrefixTrie(NamedTuple):
    """The result of ``build_prefix_trie``.

    ``nodes`` has ``node`` and ``parent`` (node ids), ``depth``, ``conv_id`` (the smallest id with
    this prefix), ``parent_conv_id``, ``n_convs`` (conversations with this prefix), ``n_children``
    and ``n_tokens`` (of the last turn). It also has two subtree aggregates: ``n_leaves``, and
    ``saved_tokens``, the tokens that need no reprocessing if conversations share their prefixes.

    ``ends`` maps each ``conv_id`` to its terminal ``node``. Conversations with the same terminal
    node are duplicates.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    block_arcs: int = BLOCK_ITEMS,
) -> PrefixTrie:
    """Build the trie from ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_ids`` lists additional conversations; those without turns belong only to the root.
    ``n_tokens`` is the size of a turn and defaults to the UTF-8 byte length of its text.

    A null role or text is treated as empty, and text is never truncated. Turns are ordered by
    ``turn``, nulls first, with ties broken by a digest of role and text. Duplicate rows count as
    separate turns, and rows with a null ``conv_id`` are dropped. Other columns are ignored. With no
    conversations, the trie is empty and has no root. ``block_arcs`` sets the task size for the
    Euler tour and only affects performance.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_size = F.octet_length(text) if n_tokens is None else F.zeroifnull(n_tokens)
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    digest = F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))
    turn_digests = turns.select(
        conv_id, "turn", digest.alias("digest"), turn_size.alias("n_tokens")
    )
    turn_digests = stage(turn_digests, "turn-digests")

    # Prepend a sentinel row with a null digest to each conversation to represent the root.
    root_rows = turn_digests.select("conv_id")
    if conv_ids is not None:
        root_rows = root_rows.union(conv_ids.select(conv_id))
    steps = turn_digests.unionByName(
        root_rows.distinct(), allowMissingColumns=True
    ).dropna(subset="conv_id")
    with sized_like(turn_digests):
        paths = stage(
            apply_with_skew_handling(steps, ["conv_id"], _hash_prefixes), "paths"
        )
        release_staged(turn_digests)
        nodes = _measure_nodes(paths, block_arcs)
    return PrefixTrie(nodes, paths.filter("is_end").select("conv_id", "node"))


def digest_terminal_ids(ends: DataFrame) -> DataFrame:
    """Return the SHA-256 of the sorted, comma-separated conversation ids ending at each ``node``.

    The hash must consume its input in order. Ids are sorted and serialized by range across the
    cluster, and the resulting strings are streamed into the hash, so a node's full id list is never
    held in memory.
    """

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        rows_by_node = groupby(rows, itemgetter("node"))
        digests = (
            {"node": node, "ends_sha256": _sha256(id_ranges)}
            for node, id_ranges in rows_by_node
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(digests, 10_000)
        )

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    by_range = ends.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    )
    serialized_ranges = by_range.agg(ids.alias("ids"))
    sorted_ranges = serialized_ranges.repartition("node").sortWithinPartitions(
        "node", "range"
    )
    return sorted_ranges.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _hash_prefixes(steps: DataFrame, totals: RunningTotalsFn) -> DataFrame:
    """Compute the ``node`` and ``parent`` ids for every prefix of every conversation."""
    numbered = totals(steps, ["conv_id"], ["turn", "digest"], {"steps": F.lit(1)})
    depth = F.col("steps_before")
    positional_hash = F.sha2(
        F.concat(depth.cast("string"), F.lit(":"), F.hex("digest")), 256
    )
    lanes = {
        lane: F.zeroifnull(
            F.conv(F.substring("placed", 8 * i + 1, 8), 16, 10).cast("long")
        )
        for i, lane in enumerate(_LANE_COLUMNS)
    }
    hashed = (
        numbered.withColumn("placed", positional_hash)
        .withColumns(lanes)
        .drop("placed", "digest")
    )
    prefix_sums = totals(
        hashed, ["conv_id"], [depth], {lane: F.col(lane) for lane in _LANE_COLUMNS}
    )
    return prefix_sums.select(
        "conv_id",
        depth.alias("depth"),
        _encode_node_id(f"{lane}_before + {lane}" for lane in _LANE_COLUMNS).alias(
            "node"
        ),
        F.when(
            depth > 0, _encode_node_id(f"{lane}_before" for lane in _LANE_COLUMNS)
        ).alias("parent"),
        F.zeroifnull("n_tokens").cast("long").alias("n_tokens"),
        (depth + 1 == F.col("steps_total")).alias("is_end"),
    )


def _encode_node_id(lane_sums: Iterable[str]) -> Column:
    hex_exprs = (f"lpad(hex(({total}) % {2**32}), 8, '0')" for total in lane_sums)
    return F.expr(f"unhex(concat({', '.join(hex_exprs)}))")


@staged
def _measure_nodes(paths: DataFrame, block_arcs: int) -> DataFrame:
    collision_error = F.raise_error("Two different prefixes have one name.")
    is_consistent = F.min("parent").eqNullSafe(F.max("parent")) & (
        F.min("depth") == F.max("depth")
    )
    nodes = paths.groupBy("node").agg(
        F.when(is_consistent, F.min("parent"))
        .otherwise(collision_error)
        .alias("parent"),
        *(F.min(name).alias(name) for name in ("depth", "conv_id", "n_tokens")),
        F.count("*").alias("n_convs"),
    )
    branch_key = F.struct("conv_id", F.floor(F.col("depth") / _BRANCH_TURNS))
    node_stats = EulerTour(nodes, branch_key, "conv_id", block_arcs).subtree_sums(
        n_leaves=F.col("n_children") == 0,
        saved_tokens=F.expr("(n_convs - 1) * n_tokens"),
    )
    stat_cols = ("parent_conv_id", "n_children", "n_leaves", "saved_tokens")
    return node_stats.select(*nodes.columns, *stat_cols)


def _sha256(id_ranges: Iterable[dict]) -> str:
    digest = hashlib.sha256()
    for i, row in enumerate(id_ranges):
        digest.update(f"{',' if i else ''}{row['ids']}".encode())
    return digest.hexdigest()
