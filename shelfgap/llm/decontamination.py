"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of positional shingles. A document span contains the window
if enough of those shingles match at the same positions. If up to ``m`` may be missing, at least one
of any ``m + 1`` must match, so only the ``m + 1`` that are rarest in the corpus (the window's
prefix) are joined to the documents. Candidates whose window would extend beyond the document are
dropped, and the rest are verified word by word.

Neither side is collected or broadcast, so the benchmark can be of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches
from shelfgap.llm.bloom import BloomFilter, broadcast_filter
from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.spans import attach_spans, merge_spans, total_length
from shelfgap.llm.words import ALPHANUMERIC_TABLE, Words
from shelfgap.sources.scratch import stage, staged


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark text and flagging a document as contaminated.

    An item with fewer than ``window_words`` words forms a single window. A ``containment_percent``
    of 100 requires an exact match of the window; lower values allow some word substitutions.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment_percent: int = 100
    contaminated_percent: int = 5

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "A shingle needs at least one word and must fit in a window."
            )
        if not 1 <= self.containment_percent <= 100:
            raise ValueError("containment_percent must be from 1 to 100.")


@staged
def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has ``item_id`` and ``text``.

    A word is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Returns
    ``doc_id``, ``n_words``, the word ``spans`` covered by matching windows, their total length
    ``n_hit``, the ``item_ids`` of those windows as sorted strings, and ``contaminated``.

    Null and empty texts have no words and never match, on either side. An item with a null id is
    matched but omitted from ``item_ids``, and duplicate items are listed once. Null and duplicate
    document ids are handled by ``deduplicate_by_doc_id``. Other columns are ignored. An empty
    benchmark produces no matches. Long texts are not truncated. Ties in shingle frequency are
    broken by hash, which affects which shingles are probed but not the result.
    """
    texts = deduplicate_by_doc_id(select_texts(docs))
    item_windows = stage(_build_item_windows(benchmark, overlap), "item-windows")
    shingles = item_windows.select(
        "window", F.posexplode("shingles").alias("place", "shingle")
    )
    # Safe to collect: at most the configured shingle size plus one size per shorter item length.
    shingle_sizes = [
        size for (size,) in item_windows.select("shingle_words").distinct().collect()
    ]

    counts = _count_corpus_shingles(texts, shingles, shingle_sizes)
    prefixes = stage(
        _select_rarest_shingles(shingles.distinct(), counts, overlap), "window-prefixes"
    )
    doc_probes = stage(
        _probe_prefixes(texts, prefixes, shingle_sizes, overlap), "probes"
    )
    matches = doc_probes.select("doc_id", "n_words", F.inline("probes")).join(
        prefixes, "shingle"
    )
    occurrences = stage(_verify_containment(_align_windows(matches)), "occurrences")

    matched_items = (
        occurrences.select("doc_id", "window")
        .distinct()
        .join(item_windows.select("window", "item_id").distinct(), "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = total_length("spans")
    meets_threshold = 100 * n_hit >= overlap.contaminated_percent * F.col("n_words")
    return (
        attach_spans(doc_probes.select("doc_id", "n_words"), merge_spans(occurrences))
        .join(matched_items, "doc_id", "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array()))
        .withColumns({"n_hit": n_hit, "contaminated": (n_hit > 0) & meets_threshold})
    )


def _build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per sliding window of each item, with its words and ordered shingle hashes."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC_TABLE)
        window_length = np.minimum(words.counts, overlap.window_words)
        n_windows = np.where(window_length > 0, words.counts - window_length + 1, 0)
        item_idx = parent_indices(counts_to_offsets(n_windows))
        starts = concat_ranges(words.offsets[:-1], n_windows)
        shingle_size = np.minimum(window_length[item_idx], overlap.shingle_words)
        n_shingles = window_length[item_idx] - shingle_size + 1
        hashes_by_size = np.stack(
            [words.window_hashes(n + 1) for n in range(overlap.shingle_words)]
        )
        shingles = hashes_by_size[
            np.repeat(shingle_size - 1, n_shingles), concat_ranges(starts, n_shingles)
        ]
        return {
            "item_id": batch["item_id"].take(item_idx),
            "window": words.phrases(starts, window_length[item_idx]),
            "shingle_words": shingle_size,
            "shingles": to_list_array(
                shingles.view(np.int64), counts_to_offsets(n_shingles)
            ),
        }

    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    schema = "item_id string, window string, shingle_words int, shingles array<long>"
    return map_text_batches(items.toDF("item_id", "text"), extract_windows, schema)


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, shingle_sizes: list[int]
) -> DataFrame:
    """Count the occurrences of the benchmark's shingles across the corpus."""
    bloom_filter = broadcast_filter(shingles.select("shingle"))

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        _, _, hashes = _find_candidate_shingles(
            Words.split(batch["text"], ALPHANUMERIC_TABLE),
            bloom_filter.value,
            shingle_sizes,
        )
        return dict(
            zip(["shingle", "frequency"], np.unique(hashes, return_counts=True))
        )

    counts = map_text_batches(
        texts.select("text"), count_shingles, "shingle long, frequency long"
    )
    return counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_rarest_shingles(
    shingles: DataFrame, counts: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each window's prefix, with its shingle count and the number of matches required."""
    by_window = Window.partitionBy("window")
    rarest_first = by_window.orderBy(F.asc_nulls_first("frequency"), "shingle", "place")
    rarity_rank = F.row_number().over(rarest_first)
    n_needed = F.expr(f"(n_shingles * {overlap.containment_percent} + 99) DIV 100")
    return (
        shingles.join(counts, "shingle", "left")
        .withColumns(
            {
                "rarity": rarity_rank,
                "n_shingles": F.count("*").over(by_window).cast("int"),
            }
        )
        .withColumn("n_needed", n_needed)
        .filter("rarity <= n_shingles - n_needed + 1")
        .select("shingle", "place", "window", "n_shingles", "n_needed")
    )


def _probe_prefixes(
    texts: DataFrame,
    prefixes: DataFrame,
    shingle_sizes: list[int],
    overlap: OverlapConfig,
) -> DataFrame:
    """Return each document's shingles that may be in a prefix, with their surrounding context."""
    bloom_filter = broadcast_filter(prefixes.select("shingle"))

    def probe_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], ALPHANUMERIC_TABLE)
        positions, sizes, hashes = _find_candidate_shingles(
            words, bloom_filter.value, shingle_sizes
        )
        doc_idx = words.text_of(positions)
        doc_start = words.offsets[doc_idx]
        doc_stop = words.offsets[doc_idx + 1]
        margin = np.where(
            sizes == overlap.shingle_words, overlap.window_words - sizes, 0
        )
        start = np.maximum(positions - margin, doc_start)
        stop = np.minimum(positions + sizes + margin, doc_stop)
        probes = pa.StructArray.from_arrays(
            [
                hashes,
                positions - doc_start,
                words.phrases(start, stop - start),
                start - doc_start,
            ],
            ["shingle", "position", "context", "context_start"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "probes": to_list_array(probes, np.searchsorted(positions, words.offsets)),
        }

    probe_type = (
        "struct<shingle: long, position: int, context: string, context_start: int>"
    )
    return map_text_batches(
        texts, probe_batch, f"doc_id long, n_words long, probes array<{probe_type}>"
    )


def _find_candidate_shingles(
    words: Words, bloom_filter: BloomFilter, shingle_sizes: list[int]
) -> np.ndarray:
    """Return a 3 x N array of position, size and hash of shingles passing the filter, in text order."""
    candidates = [np.empty((3, 0), np.int64)]
    for size in shingle_sizes:
        hashes = words.window_hashes(size).view(np.int64)
        positions = bloom_filter.select(hashes)
        positions = positions[words.fits(size)[positions]]
        candidates.append(
            np.stack([positions, np.full_like(positions, size), hashes[positions]])
        )
    shingles = np.concatenate(candidates, axis=1)
    return shingles[:, np.argsort(shingles[0])]


def _align_windows(matches: DataFrame) -> DataFrame:
    """Align each window on its matching shingle, and keep those within the document's bounds."""
    window_length = F.size(F.split("window", " "))
    return (
        matches.filter(window_length <= F.col("n_words"))
        .withColumn("start", F.col("position") - F.col("place"))
        .withColumn("stop", F.col("start") + window_length)
        .filter("start >= 0 AND stop <= n_words")
    )


def _verify_containment(aligned: DataFrame) -> DataFrame:
    """Keep the windows that meet the containment threshold, comparing words rather than hashes."""
    window_length = F.col("stop") - F.col("start")
    span_words = F.slice(
        F.split("context", " "),
        F.col("start") - F.col("context_start") + 1,
        window_length,
    )
    word_matches = F.zip_with(
        span_words, F.split("window", " "), lambda actual, expected: actual == expected
    )

    def is_contained(shingle_start: Column) -> Column:
        return F.array_min(
            F.slice("equal", shingle_start, window_length - F.col("n_shingles") + 1)
        )

    n_contained = F.size(F.filter(F.sequence(F.lit(1), "n_shingles"), is_contained))
    allows_mismatches = F.col("n_needed") < F.col("n_shingles")
    return (
        aligned.withColumn("equal", word_matches)
        .filter(
            F.array_min("equal")
            | allows_mismatches & (n_contained >= F.col("n_needed"))
        )
        .select("doc_id", "start", "stop", "window")
    )
