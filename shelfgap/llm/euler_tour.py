"""Subtree sums for a tree of any depth and fan-out, using the Euler tour technique.

Based on Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm" (1985). The tour
enters each node, visits its children and exits it. Each arc's predecessor is derived from the
node's parent, siblings and children, and list ranking then assigns each arc its position. A subtree
lies between its root's enter and exit arcs, so its sum is the difference of two prefix sums.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.llm.list_ranking import BLOCK_ITEMS, rank_list
from shelfgap.operators.ranking import running_totals
from shelfgap.sources.scratch import stage


class EulerTour:
    """The Euler tour of one tree, given as ``nodes`` with ``node`` and ``parent`` (null for the root).

    ``partition_key`` should co-locate connected nodes without creating very large groups. It
    determines which nodes are ranked in the same task, so it affects only performance.

    ``self.nodes`` holds the input nodes plus ``n_children`` and the parent's value of the column
    ``inherited_col``, as ``parent_<inherited_col>``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        partition_key: Column,
        inherited_col: str,
        block_arcs: int = BLOCK_ITEMS,
    ):
        nodes = stage(
            nodes.withColumn("enter", 2 * F.monotonically_increasing_id()), "nodes"
        )
        n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_blocks = max(n_partitions, ceil(2 * nodes.count() / block_arcs))
        bucketed_nodes = nodes.withColumn(
            "block", F.pmod(F.xxhash64(partition_key), F.lit(n_blocks))
        )
        self.nodes = stage(_add_adjacent_arcs(bucketed_nodes, inherited_col), "tree")
        arcs_expr = """stack(2,
            enter, coalesce(elder_exit, parent_enter),
            enter + 1, coalesce(youngest_exit, enter)) AS (item, previous)"""
        self._positions = rank_list(
            self.nodes.selectExpr("block", arcs_expr), block_arcs
        )

    def subtree_sums(self, **measures: Column) -> DataFrame:
        """Return the nodes with each named measure summed over the node and its descendants."""
        measure_cols = (
            measure.cast("long").alias(name) for name, measure in measures.items()
        )
        enter_arcs = self.nodes.select(F.col("enter").alias("item"), *measure_cols)
        arcs = self._positions.join(enter_arcs, "item", "left").fillna(0)
        prefix_sums = running_totals(
            arcs, [], ["position"], **{name: F.col(name) for name in measures}
        )
        is_exit = F.col("item") % 2
        signed_sums = {
            name: (2 * is_exit - 1) * F.col(f"{name}_before") for name in measures
        }
        by_node = prefix_sums.groupBy((F.col("item") - is_exit).alias("enter"))
        sums = by_node.agg(
            *(F.sum(signed_sum).alias(name) for name, signed_sum in signed_sums.items())
        )
        return self.nodes.join(sums, "enter")


def _add_adjacent_arcs(nodes: DataFrame, inherited_col: str) -> DataFrame:
    """Add the arcs of each node's parent, previous sibling and last child.

    Fan-out can be heavily skewed: one node may be the parent of a third of all nodes. Siblings are
    therefore ordered within their blocks, and only one row per (parent, block) group is joined to
    the parent.
    """
    group_keys = ["parent", "block"]
    exit_arc = F.col("enter") + 1
    parents = nodes.selectExpr(
        "node AS parent",
        "enter AS parent_enter",
        f"{inherited_col} AS parent_{inherited_col}",
    )
    sibling_groups = (
        nodes.groupBy(group_keys)
        .agg(F.max(exit_arc).alias("last_exit"), F.count("*").alias("size"))
        .join(parents, "parent")
        .withColumn(
            "exit_before", F.lag("last_exit").over(_ordered_window(["parent"], "block"))
        )
    )
    sibling_groups = stage(sibling_groups, "broods")
    child_stats = sibling_groups.groupBy(F.col("parent").alias("node")).agg(
        F.sum("size").alias("n_children"),
        F.max_by("last_exit", "block").alias("youngest_exit"),
    )
    prev_sibling_exit = F.coalesce(
        F.lag(exit_arc).over(_ordered_window(group_keys, "enter")), "exit_before"
    )
    return (
        nodes.join(sibling_groups.drop("last_exit", "size"), group_keys, "left")
        .withColumn("elder_exit", prev_sibling_exit)
        .drop("exit_before")
        .join(child_stats, "node", "left")
        .fillna({"n_children": 0})
    )


def _ordered_window(partition_cols: list[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(partition_cols).orderBy(order_col)
