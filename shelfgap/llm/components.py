"""Connected components of a graph of documents.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Even long chains converge in few iterations, and the edge count
never grows. Neighbours are aggregated to their minimum rather than collected into lists, so very
large components are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_back
from shelfgap.sources.scratch import release_staged, stage


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for a graph of (``doc_id``, ``other_id``) edges.

    A component's id is its smallest ``doc_id``. That document is omitted from the output.
    """
    ordered_pairs = pairs.filter("doc_id != other_id").select(
        F.greatest("doc_id", "other_id").alias("larger"),
        F.least("doc_id", "other_id").alias("smaller"),
    )
    edges = stage(ordered_pairs.distinct(), "edges")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stage(_small_star(_large_star(edges)), "edges")
        release_staged(previous_edges)
    return edges.select(
        F.col("larger").alias("doc_id"), F.col("smaller").alias("component_id")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("larger").agg(F.min("smaller").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("larger", "smaller")
    new_smaller = F.coalesce("least", "smaller").alias("smaller")
    return (
        join_back(edges, min_neighbours, ["smaller"])
        .select("larger", new_smaller)
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    new_larger = F.when(F.col("smaller") == F.col("least"), F.col("larger")).otherwise(
        F.col("smaller")
    )
    joined = join_back(edges, _get_min_neighbours(edges), ["larger"])
    return joined.select(
        new_larger.alias("larger"), F.col("least").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, larger, true, smaller, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_larger").alias("leaf"), F.count("*").alias("n")
    )
    return nodes.filter("leaf AND n > 1").count() == 0
