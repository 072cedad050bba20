"""Find all word pairs at edit distance 1 by joining pivot bigrams to prefix bigrams.

The index holds each word's two pivots and is probed with the bigrams of each word's prefix. An
edit falls entirely on one side of the unmodified pivot, which constrains that pivot's position:

- Edit after the left pivot: that pivot has the same offset and preceding text in both words.
- Otherwise: the right pivot has the same offset from the end and following text in both words.

The join key (bucket) hashes the bigram, that text and the probe word's length. There are few
distinct bigrams, so some buckets still grow with the vocabulary. These skewed buckets are split by
single-code-point deletion variants, which loses no pairs and bounds their size by the alphabet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.pivots import GRAM, choose_pivots
from shelfgap.sources.scratch import stage, staged

# Spark's levenshtein is quadratic in word length, even with a threshold.
_SHORT_WORD_LENGTH = 64


@staged
def near_pairs(words: DataFrame, bucket_words: int = 128) -> DataFrame:
    """Return (``word``, ``other``) pairs that differ by one insertion, deletion or substitution.

    ``words`` must hold distinct ``word`` values of at least four code points. Each pair appears
    once, in either order. Buckets larger than ``bucket_words`` are split; this only affects
    performance.
    """
    signatures = stage(choose_pivots(words), "pivots")
    index = _build_index(signatures)
    probes = _build_probes(signatures)
    skewed_buckets = stage(
        _find_skewed_buckets(index, probes, bucket_words), "crowded-buckets"
    )
    index = _split_skewed_buckets(index, skewed_buckets)
    probes = _split_skewed_buckets(probes, skewed_buckets).toDF(
        "bucket", "other", "other_rank"
    )
    order_condition = (
        "last_rank < other_rank OR last_rank = other_rank AND word < other"
    )
    is_match = F.when(
        F.expr(order_condition), _is_one_edit_apart(F.col("word"), F.col("other"))
    )
    return (
        index.join(probes, "bucket").filter(is_match).select("word", "other").distinct()
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check that the edit distance is exactly 1.

    For long words, binary search for the first mismatch and compare the remaining suffixes.
    """
    lengths = F.length(word), F.length(other)
    min_length = F.least(*lengths)
    max_length = F.greatest(*lengths)

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        candidate = prefix_length + step
        prefix_matches = (candidate <= min_length) & (
            F.left(word, candidate) == F.left(other, candidate)
        )
        return F.when(prefix_matches, candidate).otherwise(prefix_length)

    steps = F.lit([1 << bit for bit in reversed(range(31))])
    suffix_length = max_length - F.aggregate(steps, F.lit(0), extend_prefix) - 1
    suffix_matches = F.right(word, suffix_length) == F.right(other, suffix_length)
    is_match = (max_length - min_length <= 1) & (word != other) & suffix_matches
    return F.when(
        max_length <= _SHORT_WORD_LENGTH, F.levenshtein(word, other, 1) == 1
    ).otherwise(is_match)


def _build_index(signatures: DataFrame) -> DataFrame:
    """Index both pivots of each word for probe words whose length differs by -1, 0 or +1."""
    pivots = "stack(2, pivots[0], true, pivots[1], false) AS (start, from_left)"
    entries = signatures.selectExpr("*", pivots).withColumn(
        "growth", F.explode(F.lit([-1, 0, 1]))
    )
    return _assign_buckets(entries, F.length("word") + F.col("growth")).withColumns(
        {"may_be_shorter": F.col("growth") > 0, "may_lose_one": F.col("growth") <= 0}
    )


def _build_probes(signatures: DataFrame) -> DataFrame:
    """Emit each prefix bigram as both a left-pivot and a right-pivot probe."""
    bigrams = signatures.withColumn("start", F.explode("prefix"))
    entries = bigrams.withColumn("from_left", F.explode(F.lit([True, False])))
    length_flags = dict.fromkeys(["may_be_shorter", "may_lose_one"], F.lit(True))
    return _assign_buckets(entries, F.length("word")).withColumns(length_flags)


def _assign_buckets(entries: DataFrame, probe_length: Column) -> DataFrame:
    unedited_text = F.expr(
        f"IF(from_left, left(word, start + {GRAM}), substr(word, start + 1))"
    )
    return entries.withColumn(
        "bucket", F.xxhash64("from_left", unedited_text, probe_length)
    )


def _find_skewed_buckets(
    index: DataFrame, probes: DataFrame, bucket_words: int
) -> DataFrame:
    """Return oversized buckets, flagging those that have both index and probe entries."""
    entries = index.selectExpr("bucket", "true AS is_pivot")
    entries = entries.union(probes.selectExpr("bucket", "false"))
    has_pairs = F.bool_or("is_pivot") & ~F.bool_and("is_pivot")
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("n"), has_pairs.alias("has_pairs")
    )
    return sizes.filter(F.col("n") > bucket_words).drop("n")


def _split_skewed_buckets(entries: DataFrame, skewed_buckets: DataFrame) -> DataFrame:
    """Re-key entries in skewed buckets by each deletion variant on the edited side of the pivot.

    ``cut`` is the position of the deleted code point. A position past the end deletes nothing,
    which is the variant needed for the shorter word of a pair.
    """
    start = F.expr(f"IF(from_left, start + {GRAM}, 0)")
    stop = F.expr("IF(from_left, length(word), start)")
    positions = F.sequence(F.when(F.col("may_lose_one"), start).otherwise(stop), stop)
    is_unmodified = F.col("place") == stop
    is_skewed = F.col("has_pairs").isNotNull()
    variant = F.expr("concat(left(word, cut), substr(word, cut + 2))")
    bucket = F.when(is_skewed, F.xxhash64("bucket", variant)).otherwise(F.col("bucket"))
    return (
        entries.join(skewed_buckets, "bucket", "left")
        .filter("has_pairs IS NOT FALSE")
        .withColumn("place", F.explode_outer(F.when(is_skewed, positions)))
        .filter(~is_skewed | ~is_unmodified | F.col("may_be_shorter"))
        .withColumn(
            "cut", F.when(is_unmodified, F.length("word")).otherwise(F.col("place"))
        )
        .select(bucket.alias("bucket"), "word", "last_rank")
    )
