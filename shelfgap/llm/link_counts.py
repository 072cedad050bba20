"""How many documents each one links with, which tells a template's core from its fringe.

Every link lies within a component of the Jaccard join, so only the size bands of each component are
tiled. A tile returns one sum per document and never its pairs, and equal sets are compared once.
Memory is bounded by the tile, but time grows with the square of the distinct sets in a band of one
component. That is why the counts are a step of their own, which deduplication does without.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import tiles
from shelfgap.llm.documents import distinct_documents, texts_of
from shelfgap.llm.shingle_sets import Similarity, whole_sets
from shelfgap.llm.size_bands import into_bands, is_in_own_band, with_block_sizes
from shelfgap.operators.joins import join_back
from shelfgap.sources.scratch import stage, staged

_GROUP = ["component_id", "band"]


@staged
def count_links(
    docs: DataFrame,
    members: DataFrame,
    similarity: Similarity = Similarity(),
    block_docs: int = 256,
) -> DataFrame:
    """Add ``n_links`` to the ``members`` that ``jaccard_join`` found with the same arguments.

    This is the exact number of other documents that reach the similarity, copies included. It is 0
    for a null or empty text. Null and repeated ids are settled as in the join, other columns of
    ``docs`` are ignored, and no rows give no rows.
    """
    copies = members.groupBy("representative_id", "component_id", "n_shingles").count()
    copies = stage(
        copies.toDF("doc_id", "component_id", "n_shingles", "n_copies"), "copies"
    )
    banded = into_bands(copies.filter("n_shingles > 0"), similarity)
    grouped = stage(with_block_sizes(banded, _GROUP, block_docs), "banded")
    texts = distinct_documents(texts_of(docs)).join(grouped, "doc_id", "left_semi")
    totals = (
        _all_tiles(grouped.join(whole_sets(texts, similarity), "doc_id"))
        .groupBy("tile")
        .applyInArrow(lambda tile: tiles.count(tile, similarity), tiles.COUNT_SCHEMA)
        .unionByName(copies.selectExpr("doc_id", "n_copies - 1 AS n_links"))
        .groupBy(F.col("doc_id").alias("representative_id"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    return join_back(members.drop("n_links"), totals, ["representative_id"])


def _all_tiles(grouped: DataFrame) -> DataFrame:
    """A tile for each block with each ``partner`` block of its group."""
    n_blocks = F.ceil(F.col("n_members") / F.col("block_size"))
    tile = F.concat_ws(
        ":", *_GROUP, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        grouped.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns({"tile": tile, "in_own_band": is_in_own_band()})
        .select(
            "tile", "block", "partner", "in_own_band", "doc_id", "n_copies", "shingles"
        )
    )
