"""Sorted word shingle sets of documents, and the summaries used by the similarity join.

A shingle is encoded in 64 bits: 4 for its corpus frequency level, 6 for its inverted length, and
54 for its hash. Sorting a set therefore puts its rarest shingles first, in a global order shared
by all documents. Counts order the frequent shingles; for the rest, longer implies rarer.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    GOLDEN_GAMMA,
    list_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
    sorted_distinct,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches, split_text_batches
from shelfgap.llm.bloom import BloomFilter, broadcast_filter, build_filter
from shelfgap.llm.shared import broadcast_with_code
from shelfgap.llm.words import LOWERCASE_TABLE, Words
from shelfgap.sources.scratch import release_staged, stage

_COUNTERS_PER_ROW = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their shingle Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent is from 1 to 100."
            )

    def is_reached(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether set pairs meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths that guarantee the prefixes of linked sets overlap.

        Each is one more than the number of a set's shingles that a linked set can be missing.
        """
        return np.minimum(sizes * (100 - self.percent) // 100 + 1, sizes)


@dataclass(frozen=True)
class _Shingler:
    """Converts texts to shingle sets. ``levels`` holds the frequency level of each hash bucket."""

    size: int
    seed: int
    levels: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    demoted: BloomFilter | None = None

    @classmethod
    def of(cls, texts: DataFrame, size: int) -> "_Shingler":
        """Create a shingler seeded with a digest of all texts, to prevent crafted collisions."""
        (digest,) = texts.agg(
            F.bit_xor(F.xxhash64("doc_id", F.sha2("text", 256)))
        ).first()
        return cls(size, (digest or 0) % 2**64)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingles in text order, with the top four (frequency) bits unset."""
        words = Words.split(texts, LOWERCASE_TABLE, self.seed)
        size = self.size
        hashes = words.window_hashes(size)
        is_valid = words.fits(size)
        byte_offsets = counts_to_offsets(
            np.append(words.lengths, np.zeros(size - 1, np.int64))
        )
        inverted_lengths = (
            np.maximum(63 - (byte_offsets[size:] - byte_offsets[:-size]), 0) * is_valid
        )

        # A text with too few words for a full shingle is hashed as a single shingle.
        is_short = (words.counts > 0) & (words.counts < size)
        starts = words.offsets[:-1][is_short]
        counts = words.counts[is_short]
        positions = concat_ranges(np.ones_like(counts), counts).view(np.uint64)
        positional_hashes = mix64(
            words.hashes[concat_ranges(starts, counts)] + positions * GOLDEN_GAMMA
        )
        hashes[starts], is_valid[starts] = (
            list_sums(positional_hashes, counts_to_offsets(counts)),
            True,
        )

        shingles = inverted_lengths.view(np.uint64) << 54 | hashes >> 10
        return shingles[is_valid], counts_to_offsets(list_sums(is_valid, words.offsets))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles, rarest first."""
        shingles, offsets = self.shingles(texts)
        frequency_levels = self.levels[shingles.view(np.int64) & (len(self.levels) - 1)]
        if self.demoted:
            frequency_levels[self.demoted.select(shingles)] |= 1
        return sorted_distinct(
            frequency_levels.astype(np.uint64) << 60 | shingles, offsets
        )


class ShingleSets:
    """Shingle sets of a table of texts, recomputed on demand as they are larger than the texts.

    The constructor counts the shingles of all texts in ``2 ** counter_bits`` hash buckets.
    """

    def __init__(
        self, texts: DataFrame, similarity: SimilarityConfig, counter_bits: int
    ):
        self.similarity = similarity
        self._texts = texts
        shingler = _Shingler.of(texts, similarity.shingle_words)
        counts = _count_shingles(texts, shingler, counter_bits)
        # The median bucket holds only rare shingles, so it estimates the hash collision noise.
        levels = (
            np.log2(1 + counts // (2 * np.median(counts) + 2))
            .clip(max=15)
            .astype(np.uint8)
        )
        self._shingler = broadcast_with_code(
            texts.sparkSession, replace(shingler, levels=levels)
        )

    def demote_frequent(self, doc_ids: DataFrame, min_count: int) -> None:
        """Count the given documents' shingles exactly, and sort frequent ones after rare ones.

        The larger the corpus, the more copies a passage needs to exceed the noise in the hash
        buckets. This catches the passages that stay below it. The sort order changes, so summaries
        must be recomputed.
        """
        shingler = self._shingler
        doc_id_filter = broadcast_filter(doc_ids)

        def count_batch(batch: pa.RecordBatch) -> Columns:
            texts = batch["text"].take(
                doc_id_filter.value.select(batch["doc_id"].to_numpy())
            )
            shingles = shingler.value.shingles(texts)[0].view(np.int64)
            return dict(zip(["shingle", "n"], np.unique(shingles, return_counts=True)))

        counts_df = (
            map_text_batches(self._texts, count_batch, "shingle long, n long")
            .groupBy("shingle")
            .sum("n")
        )
        frequent_df = stage(
            counts_df.filter(counts_df[1] >= min_count).select("shingle"), "frequent"
        )
        updated_shingler = replace(shingler.value, demoted=build_filter(frequent_df))
        self._shingler = broadcast_with_code(self._texts.sparkSession, updated_shingler)
        release_staged(frequent_df)

    def summaries(self) -> DataFrame:
        """Return each document's ``n_shingles``, 128-bit ``digest``, ``bitmap`` and ``prefix``."""
        similarity = self.similarity
        shingler = self._shingler

        def summarize_batch(batch: pa.RecordBatch) -> Columns:
            shingles, offsets = shingler.value.sets(batch["text"])
            sizes = np.diff(offsets)
            mixed_hashes = mix64(shingles)
            prefix_lengths = similarity.prefix_lengths(sizes)
            prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(
                np.int64
            )
            digest_parts = [
                list_sums(values, offsets).view(np.int64)
                for values in (shingles, mixed_hashes)
            ]
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.StructArray.from_arrays(digest_parts, ["low", "high"]),
                "bitmap": _build_bitmaps(mixed_hashes, sizes),
                "prefix": to_list_array(prefixes, counts_to_offsets(prefix_lengths)),
            }

        schema = """doc_id long, n_shingles long, digest struct<low: long, high: long>,
            bitmap array<long>, prefix array<long>"""
        return map_text_batches(self._texts, summarize_batch, schema)

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the sorted ``shingles`` array to ``df``, joining on ``doc_id``."""
        shingler = self._shingler
        doc_id_filter = broadcast_filter(df.select("doc_id"))

        def build_sets(batch: pa.RecordBatch) -> Columns:
            batch = batch.take(doc_id_filter.value.select(batch["doc_id"].to_numpy()))
            shingles, offsets = shingler.value.sets(batch["text"])
            return {
                "doc_id": batch["doc_id"],
                "shingles": to_list_array(shingles.view("i8"), offsets),
            }

        sets_df = map_text_batches(
            self._texts, build_sets, "doc_id long, shingles array<long>"
        )
        return df.join(sets_df, "doc_id")


def build_full_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's sorted ``shingles``. No prefix is needed, so frequency is ignored."""
    shingler = _Shingler.of(texts, similarity.shingle_words)

    def build_sets(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingler.sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    return map_text_batches(texts, build_sets, "doc_id long, shingles array<long>")


def _count_shingles(
    texts: DataFrame, shingler: _Shingler, counter_bits: int
) -> np.ndarray:
    """Count shingles per hash bucket in each partition, then sum the counter matrices by row."""
    shape = (max(1, (1 << counter_bits) // _COUNTERS_PER_ROW), _COUNTERS_PER_ROW)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in split_text_batches(batches):
            shingles, _ = shingler.shingles(batch["text"])
            np.add.at(counts.ravel(), shingles.view(np.int64) & (counts.size - 1), 1)
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        offsets = np.arange(len(nonzero_rows) + 1) * _COUNTERS_PER_ROW
        yield pa.record_batch(
            {
                "row": nonzero_rows,
                "counts": to_list_array(counts[nonzero_rows].ravel(), offsets),
            }
        )

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, "row long, counts array<long>")
        .repartition("row")
        .select("row", F.posexplode("counts").alias("column", "count"))
        .filter("count > 0")
        .groupBy("row", "column")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts[totals["row"].to_numpy(), totals["column"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    return counts.ravel()


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build one XOR bitmap per set. The width is a power of two, at least two bits per shingle."""
    widths = 1 << np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64)
    offsets = counts_to_offsets(widths)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    parity = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return to_list_array(
        np.packbits(parity, bitorder="little").view(np.int64), offsets // 64
    )
