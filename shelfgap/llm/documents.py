"""Shared helpers for normalising, deduplicating and sampling document tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped, since results could not reference them. Among rows with the
    same id, the one whose text sorts last is kept. Ids are checked for uniqueness first, so a table
    without duplicates costs one scan of that column and its texts are not shuffled.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .count()
        == 0
    ):
        return docs_with_id
    row = F.struct("*")
    last_row = F.max_by(row, F.struct("text", F.xxhash64(F.to_json(row))))
    return docs_with_id.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and a document
    with both is labelled 1. Rows are sampled by a hash of the id, so the sample is deterministic.
    """
    texts = deduplicate_by_doc_id(select_texts(docs))
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return texts.join(F.broadcast(sampled_labels), "doc_id")
