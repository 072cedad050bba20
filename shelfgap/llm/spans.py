"""Zero-based, half-open ranges of the words or lines in a document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.sources.scratch import hint_shuffle_hash_if_fits, stage

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge rows of ``doc_id``, ``start`` and ``stop`` into one ``spans`` array per document.

    Spans are sorted, and overlapping or adjacent ranges are merged. Rows are only grouped within a
    document, so the group size is bounded by the document's length.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_id = F.sum("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranges_df.select("doc_id", "start", "stop")
        .withColumn("opens", F.when(prev_max_stop >= F.col("start"), 0).otherwise(1))
        .withColumn("span", span_id)
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("stop").cast("int").alias("stop"),
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def attach_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add each document's ``spans``, or an empty array. A hash join avoids sorting the texts."""
    joined_df = docs.join(
        hint_shuffle_hash_if_fits(stage(spans_df, "spans")), "doc_id", "left"
    )
    return joined_df.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )


def total_length(spans: Column | str) -> Column:
    """Return the number of words or lines covered by the merged spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
