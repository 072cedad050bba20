"""Exact text deduplication that ignores whitespace, in two passes and entirely in the JVM.

The first pass builds a Bloom filter of digests that may be duplicated. In the second, rows that the
filter shows to be unique go straight to the result, and only duplicate candidates are shuffled.
Candidates are partially aggregated within each task, so even a text that makes up a third of the
corpus sends only one row per task to its group. Texts are compared by SHA-256 digest.

Among duplicates, the text with the most code points, including whitespace, is kept because it
preserves the most formatting. Ties are broken by the smallest ``doc_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.repeat_filter import MAX_BLOCKS, RepeatFilter
from shelfgap.sources.scratch import stage

_WHITE_SPACE = " \t\n\v\f\r"
_DIGEST_COLUMN = "text_sha256"


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Map each document to the one that is kept from its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The digest covers the full, untruncated text with ASCII whitespace removed, so null, empty and
    blank texts form one group. Rows with a null id are dropped, rows with the same id and digest
    count as one document, and rows that share only the id are evaluated separately. Other columns
    are ignored, and empty input produces empty output.

    ``max_blocks`` caps the size of the broadcast filter and affects only how many rows are shuffled.
    """
    digests = stage(_compute_digests(docs), "text-digests")
    unique_rows, candidates = RepeatFilter(
        digests, _DIGEST_COLUMN, digests.count(), max_blocks
    ).split(digests)
    candidates = candidates.groupBy(_DIGEST_COLUMN, "doc_id").agg(
        F.max("n_chars").alias("n_chars")
    )
    candidates = stage(candidates, "suspects")
    groups = candidates.groupBy(_DIGEST_COLUMN).agg(
        F.min_by("doc_id", _dedup_sort_key()).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    joined = candidates.join(
        stage(groups.filter("group_size > 1"), "copy-groups"), _DIGEST_COLUMN, "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.unionByName(unique_rows, allowMissingColumns=True).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        _DIGEST_COLUMN,
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns regardless of name.

    Nothing is staged, and only duplicate candidates are shuffled. Rows that also tie on ``doc_id``
    are resolved by a hash of their values.
    """
    hashed_rows = _compute_digests(docs, F.struct("*").alias("row"))
    unique_rows, candidates = RepeatFilter(
        hashed_rows, _DIGEST_COLUMN, docs.count(), max_blocks
    ).split(hashed_rows)
    preferred_row = F.min_by(
        "row", F.struct(_dedup_sort_key(), F.xxhash64(F.to_json("row")))
    )
    deduplicated = candidates.groupBy(_DIGEST_COLUMN).agg(preferred_row.alias("row"))
    return unique_rows.select("row").union(deduplicated.select("row")).select("row.*")


def _compute_digests(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    text = stripped_text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    for char in _WHITE_SPACE:
        stripped_text = F.replace(stripped_text, F.lit(char))
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.sha2(stripped_text, 256).alias(_DIGEST_COLUMN),
        *extra_cols,
    )


def _dedup_sort_key() -> Column:
    """Return a key that sorts the row to keep first: longest text, then smallest ``doc_id``."""
    return F.struct(-F.col("n_chars"), "doc_id")
