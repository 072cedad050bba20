"""Groups of near duplicates, by an exact Jaccard join on word shingles.

Documents with equal sets share one representative. Representatives are compared in tiles, each of
which holds a bounded number of sets from one band of sizes. Bitmaps go to the tiles first, and
their bit counts rule out most pairs. Only the documents that are left fetch their sorted arrays
for an exact intersection.

Tiling a whole band would take time quadratic in the corpus. Linked sets must have a shingle in
common among their rarest few, so each band is first split into groups by those. No link is lost.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import tiles
from shelfgap.llm.components import connected_components
from shelfgap.llm.documents import distinct_documents, texts_of
from shelfgap.llm.shingle_sets import ShingleSets, Similarity
from shelfgap.llm.size_bands import into_bands, with_block_sizes
from shelfgap.operators.joins import join_back
from shelfgap.sources.scratch import release, sized_like, stage, staged

_GROUP = ["anchor_id", "band"]
_MEMBER = ["doc_id", "n_shingles", "bitmap", "component_id", "block"]
# Taking all prefixes again costs about as much as this many tile rows for each document.
_RESTART_TILE_ROWS = 2


class NearDuplicates(NamedTuple):
    """The result of ``jaccard_join``.

    ``members`` has a row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``representative_id`` (the smallest with the very same set).

    ``links`` has ``doc_id``, ``other_id`` and ``jaccard`` for verified pairs of representatives:
    enough to connect every component, and not the square of its size. ``link_counts.count_links``
    gives each member its number of links.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_docs: int = 256,
    counter_bits: int = 21,
) -> NearDuplicates:
    """Connect the documents whose sets of shingles are similar.

    Words end at ASCII white space and have A-Z in lower case. A text with fewer words than a
    shingle is one shingle. A null or empty text has none and is a component by itself. A very
    long one counts with all its shingles, in tiles that hold fewer documents. Null and repeated ids
    are settled by ``distinct_documents``, other columns are ignored, and no rows give no rows.

    The last two arguments change only the cost. A tile holds two blocks of about ``block_docs``
    documents. With more counters, more boilerplate is told from rare text without counting it
    exactly; each task needs 8 bytes for each of the ``2 ** counter_bits``.
    """
    sets = ShingleSets(distinct_documents(texts_of(docs)), similarity, counter_bits)
    summaries = stage(sets.summaries(), "set-summaries")
    with sized_like(summaries):
        distinct = _distinct_sets(summaries)
        copies = stage(_name_representatives(summaries, distinct), "representatives")
        release(summaries)
        links, components = _connect(distinct, sets, block_docs)
    members = _with_components(copies, components, "representative_id")
    columns = "doc_id", "n_shingles", "component_id", "representative_id"
    return NearDuplicates(members.select(*columns), links.distinct())


def _connect(
    distinct: DataFrame, sets: ShingleSets, block_docs: int
) -> tuple[DataFrame, ...]:
    """Links and components from the first tiles, and then from the pairs that those leave open.

    A large group that the first tiles do not connect has formed around a common passage which the
    counters took for rare. If comparing its pairs would cost more than starting again, the shingles
    of such groups are counted exactly and the frequent ones are demoted first.
    """
    cost_of_restart = _RESTART_TILE_ROWS * distinct.count()
    links, components, blocks = _first_pass(distinct, sets, block_docs)
    if (n_rows := _n_tile_rows(blocks)) > cost_of_restart:
        sets.demote_frequent(blocks.select("doc_id"), min_count=block_docs)
        release(links, blocks)
        links, components, blocks = _first_pass(
            _distinct_sets(sets.summaries()), sets, block_docs
        )
        n_rows = _n_tile_rows(blocks)
    if n_rows:
        more_links = _link_tiles(_remaining_tiles(blocks), sets)
        known = components.withColumnRenamed("component_id", "other_id")
        components = connected_components(known.unionByName(more_links.drop("jaccard")))
        links = links.unionByName(more_links)
    release(blocks)
    return links, components


def _first_pass(
    distinct: DataFrame, sets: ShingleSets, block_docs: int
) -> tuple[DataFrame, ...]:
    """Use up the distinct sets for the first links, their components and the blocks left open."""
    grouped = _group_by_band(distinct, sets.similarity, block_docs)
    release(distinct)
    links = _link_tiles(_first_tiles(grouped), sets)
    components = connected_components(links)
    large = _with_components(grouped.filter("n_members > block_size"), components)
    blocks = stage(_open_blocks(large), "open-blocks")
    release(grouped)
    return links, components, blocks


@staged
def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """The summary of each set that is not empty, under the smallest id that has it."""
    same_set = summaries.filter("n_shingles > 0").groupBy(
        "digest.low", "digest.high", "n_shingles"
    )
    return same_set.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("n_copies"),
        *(F.any_value(part).alias(part) for part in ("bitmap", "prefix")),
    )


def _name_representatives(summaries: DataFrame, distinct: DataFrame) -> DataFrame:
    sets = summaries.select("doc_id", "n_shingles", "digest.*")
    same_set = ["low", "high", "n_shingles"]
    copied = distinct.filter("n_copies > 1").selectExpr(*same_set, "doc_id AS first_id")
    representative = F.coalesce("first_id", "doc_id").alias("representative_id")
    return join_back(sets, copied, same_set).select(
        "doc_id", "n_shingles", representative
    )


@staged
def _group_by_band(
    distinct: DataFrame, similarity: Similarity, block_docs: int
) -> DataFrame:
    """The members of each group. Two documents that link are together in at least one.

    The documents with a shingle in their prefix form a group, named by the first of them: its
    anchor. Near copies share many shingles but few anchors, so they do not meet again and again.
    Most groups fall apart by size, so bitmaps are fetched only for those that are left.
    """
    postings = distinct.select("doc_id", F.explode("prefix").alias("shingle"))
    shared = (
        postings.groupBy("shingle")
        .agg(F.min("doc_id").alias("anchor_id"), F.count("*").alias("n_docs"))
        .filter("n_docs > 1")
    )
    anchors = stage(shared.drop("n_docs"), "anchors")
    anchored = (
        postings.join(anchors, "shingle")
        .select("anchor_id", "doc_id")
        .distinct()
        .join(distinct.select("doc_id", "n_shingles"), "doc_id")
    )
    banded = stage(into_bands(anchored, similarity), "banded")
    bitmaps = distinct.select("doc_id", "bitmap")
    return with_block_sizes(banded, _GROUP, block_docs).join(bitmaps, "doc_id")


def _first_tiles(grouped: DataFrame) -> DataFrame:
    """One tile for a small group, which settles it. A large one is dealt out twice at random.

    The tiles of a large group thus overlap, and a mass of near copies connects at linear cost.
    """
    n_tiles = F.ceil(F.col("n_members") / F.col("block_size"))
    deals = F.array(
        *(F.pmod(F.xxhash64("doc_id", *_GROUP, F.lit(n)), n_tiles) for n in (1, 2))
    )
    return (
        grouped.withColumns({"component_id": F.col("doc_id"), "block": F.lit(0)})
        .withColumn("tile", F.explode(F.array_distinct(deals)))
        .select(*_GROUP, "tile", *_MEMBER)
    )


def _open_blocks(large: DataFrame) -> DataFrame:
    """Blocks whose tiles cover all pairs of a large group but those within its largest component.

    The other members fill the first blocks, and each of these has every block as a partner.
    """
    leaders = (
        large.groupBy(*_GROUP, "component_id")
        .count()
        .groupBy(_GROUP)
        .agg(F.max(F.struct("count", "component_id")).alias("leader"))
    )
    n_settled = F.ceil(F.col("leader.count") / F.col("block_size"))
    n_open = F.ceil((F.col("n_members") - F.col("leader.count")) / F.col("block_size"))
    is_settled = F.col("component_id") == F.col("leader.component_id")
    dealt = F.xxhash64("doc_id")
    block = F.when(is_settled, n_open + F.pmod(dealt, n_settled)).otherwise(
        F.pmod(dealt, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    return (
        join_back(large, leaders, _GROUP)
        .filter(n_open > 0)
        .withColumns(
            {"block": block, "n_blocks": n_open + n_settled, "n_partners": n_partners}
        )
        .select(*_GROUP, *_MEMBER, "n_blocks", "n_partners")
    )


def _n_tile_rows(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_partners")).first()[0] or 0


def _remaining_tiles(blocks: DataFrame) -> DataFrame:
    tile = F.least("block", "partner") * F.col("n_blocks") + F.greatest(
        "block", "partner"
    )
    paired = blocks.withColumn(
        "partner", F.expr("explode(sequence(0, n_partners - 1))")
    )
    return paired.select(*_GROUP, tile.alias("tile"), *_MEMBER)


@staged
def _link_tiles(tiled: DataFrame, sets: ShingleSets) -> DataFrame:
    similarity = sets.similarity
    screened = tiled.groupBy(*_GROUP, "tile").applyInArrow(
        lambda tile: tiles.screen(tile, similarity), tiled.schema
    )
    return (
        sets.attach_to(stage(screened, "screened"))
        .groupBy(*_GROUP, "tile")
        .applyInArrow(lambda tile: tiles.link(tile, similarity), tiles.LINK_SCHEMA)
    )


def _with_components(
    rows: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("doc_id", key), key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", key))
