"""Distributed list ranking for linked lists too large for a single machine.

The list is contracted in rounds. Each task takes a block of items and collapses every contiguous
sublist in it into its last item, weighted by the sublist's length. Once one item remains, the
rounds are unwound with joins. Total work is linear in the list length, whereas pointer jumping
would shuffle the whole list O(log n) times.

From the second round on, each item is assigned to a block by the minimum of its own hash and its
predecessor's. An item whose hash is a local minimum therefore shares a block with its successor,
so each round removes at least about a third of the items, regardless of how they are linked.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import search_sorted
from shelfgap.sources.scratch import stage, staged

BLOCK_ITEMS = 1 << 16

_NO_ITEM = -1
_CONTRACTED_SCHEMA = "item long, previous long, weight long, is_last boolean"


@staged
def rank_list(links: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Return the 1-based ``position`` of each ``item`` in a single linked list.

    ``links`` has a non-negative ``item``, its ``previous`` item (null for the head), and its
    first-round ``block``. These blocks must be small and should co-locate adjacent items.
    Blocks in later rounds hold about ``block_items`` items.
    """
    if block_items < 2:
        raise ValueError("A block must hold at least two items.")
    rounds = [
        _contract(links.fillna({"previous": _NO_ITEM}).withColumn("weight", F.lit(1)))
    ]
    while (n_remaining := rounds[-1].filter("is_last").count()) > 1:
        hashes = (F.xxhash64(name, F.lit(len(rounds))) for name in ("item", "previous"))
        block = F.pmod(F.least(*hashes), F.lit(ceil(n_remaining / block_items)))
        rounds.append(
            _contract(rounds[-1].filter("is_last").withColumn("block", block))
        )

    positions = rounds.pop().selectExpr("item", "weight AS position")
    for contracted in reversed(rounds):
        joined = contracted.join(
            positions.toDF("previous", "reached"), "previous", "left"
        )
        positions = joined.selectExpr(
            "item", "zeroifnull(reached) + weight AS position"
        )
    return positions


def _contract(links: DataFrame) -> DataFrame:
    blocks = links.select("block", "item", "previous", "weight").groupBy("block")
    return stage(
        blocks.applyInArrow(_contract_block, _CONTRACTED_SCHEMA), "contracted-list"
    )


def _contract_block(block: pa.Table) -> pa.Table:
    """Link each item to the predecessor of its sublist, with the distance from it as the weight."""
    block = block.sort_by("item")
    items = block["item"].to_numpy()
    previous, weights = (
        block[name].to_numpy().astype(np.int64) for name in ("previous", "weight")
    )
    linked, predecessor_indices = search_sorted(items, previous)
    is_last = np.ones(len(items), bool)
    is_last[predecessor_indices] = False
    while len(predecessor_indices):
        weights[linked] += weights[predecessor_indices]
        previous[linked] = previous[predecessor_indices]
        linked, predecessor_indices = search_sorted(items, previous)
    return pa.table(
        {"item": items, "previous": previous, "weight": weights, "is_last": is_last}
    )
