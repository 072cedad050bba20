"""Bands of set sizes. Sets that link are alike in size, so only those in one band are compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.shingle_sets import Similarity
from shelfgap.operators.joins import join_back

# Sizes in one band differ by less than this factor.
_BAND_RATIO = 1.5
# A block of long documents has fewer of them, so that it holds about this many shingles at most.
_BLOCK_SHINGLES = 1 << 20


def into_bands(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Put each set in its own ``band``, and in the next as far as a linked set can be larger."""
    largest_partner = F.expr(f"n_shingles * 100 DIV {similarity.percent}")
    bands = F.sequence(_band(F.col("n_shingles")), _band(largest_partner))
    return sets.withColumn("band", F.explode(bands))


def is_in_own_band() -> Column:
    """Whether a row's ``band`` is that of its own size."""
    return _band(F.col("n_shingles")) == F.col("band")


def with_block_sizes(
    banded: DataFrame, group: Sequence[str], block_docs: int
) -> DataFrame:
    """The rows of the groups that have a pair to compare, with ``n_members`` and ``block_size``."""
    block_size = F.least(
        F.ceil(_BLOCK_SHINGLES / F.max("n_shingles")), F.lit(block_docs)
    )
    groups = banded.groupBy(*group).agg(
        F.count("*").alias("n_members"),
        block_size.alias("block_size"),
        F.bool_or(is_in_own_band()).alias("has_own"),
    )
    with_pairs = groups.filter("n_members > 1 AND has_own").drop("has_own")
    return join_back(banded, with_pairs, group, "inner")


def _band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size))
