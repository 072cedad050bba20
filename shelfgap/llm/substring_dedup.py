"""Exact substring deduplication: remove passages that already occur in an earlier document.

Shuffling every window of a corpus would cost several times its size. Recompression reduces the
windows to far fewer symbols, and Spark finds the symbols that documents share:

- A shared long symbol proves that all its words are duplicated.
- Every window has a core, a symbol that is the same wherever the window occurs. A window whose
  core occurs in no other document is not a duplicate.

Only the windows that neither rule resolves are compared individually. Duplicates are verified with
96 bits of the SHA-256 of their raw bytes, so word hash collisions never cause a removal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    coverage_mask,
    from_list_array,
    parent_indices,
    run_start_mask,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches
from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.recompression import find_cores, iter_long_symbols
from shelfgap.llm.spans import SPANS_TYPE, total_length
from shelfgap.llm.words import CASE_SENSITIVE_TABLE, Words
from shelfgap.sources.scratch import hint_shuffle_hash_if_fits, stage, staged

# A symbol represents ``n_windows`` consecutive windows. If ``is_whole``, it hashes all their words.
_SYMBOLS_SCHEMA = (
    "name long, checksum int, is_whole boolean, doc_id long, start int, n_windows int"
)


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = 13, keep_spacing: bool = True
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within one document do not count. Returns ``doc_id``,
    the remaining ``text``, the input's ``n_words``, the removed ``spans`` and their word count
    ``n_removed``. With ``keep_spacing`` whitespace is preserved; otherwise words are joined by
    single spaces.

    A null or empty text has no words and is returned empty, and a text shorter than one window
    never loses words. A very long text is parsed whole, in a task that needs about twenty times its
    size in memory. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other columns
    are ignored, and empty input gives empty output.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = deduplicate_by_doc_id(select_texts(docs))
    annotated_df = texts.join(
        hint_shuffle_hash_if_fits(_find_repeats(texts, window_words)), "doc_id", "left"
    )
    schema = f"doc_id long, text string, n_words long, spans {SPANS_TYPE}"
    deduplicated_df = map_text_batches(
        annotated_df,
        lambda batch: _remove_repeated_spans(batch, window_words, keep_spacing),
        schema,
    )
    return deduplicated_df.withColumn("n_removed", total_length("spans"))


@staged
def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's long symbols and single windows that occur in an earlier document."""
    symbols = _shared(
        map_text_batches(
            texts, lambda batch: _extract_symbols(batch, window), _SYMBOLS_SCHEMA
        )
    )
    candidates_df = texts.join(
        hint_shuffle_hash_if_fits(stage(_group_by_document(symbols), "suspects")),
        "doc_id",
    )
    windows_df = _shared(
        map_text_batches(
            candidates_df,
            lambda batch: _extract_unresolved_windows(batch, window),
            _SYMBOLS_SCHEMA,
        )
    )
    return _group_by_document(symbols.filter("is_whole").unionByName(windows_df))


@staged
def _shared(symbols: DataFrame) -> DataFrame:
    """Return the cores found in another document, and the whole symbols found in an earlier one.

    Occurrences are aggregated to their first and last document and joined back, so a passage quoted
    by a third of the documents causes neither a pair explosion nor a skewed task. Few symbols are
    shared, so a hash join on those avoids sorting all the others.
    """
    symbols = stage(symbols, "symbols")
    shared_df = (
        symbols.groupBy("name", "checksum")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    first_ids_df = stage(shared_df.drop("last_id"), "shared-symbols")
    return (
        symbols.join(hint_shuffle_hash_if_fits(first_ids_df), ["name", "checksum"])
        .filter("NOT is_whole OR first_id < doc_id")
        .select("doc_id", "start", "n_windows", "is_whole")
    )


def _group_by_document(symbols: DataFrame) -> DataFrame:
    """Collect ``symbols`` per document. They are spread over partitions, so repartition first."""
    symbol_list = F.collect_list(F.struct("start", "n_windows", "is_whole")).alias(
        "symbols"
    )
    return symbols.repartition("doc_id").groupBy("doc_id").agg(symbol_list)


def _extract_symbols(batch: pa.RecordBatch, window: int) -> Columns:
    """Return one core per run of windows sharing it, and symbols at least two windows long."""
    words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
    cores, level = find_cores(words, window)
    core_starts, core_counts = _find_runs(words, words.fits(window), cores)
    symbol_ids, starts, lengths = map(
        np.concatenate, zip(*iter_long_symbols(level, 2 * window))
    )
    digests, checksums = words.digests(starts, lengths).T
    return {
        "name": np.append(cores[core_starts], symbol_ids ^ digests).view(np.int64),
        "checksum": np.append(
            np.zeros(len(core_starts), np.int32), checksums.astype(np.int32)
        ),
        "is_whole": np.repeat([False, True], [len(core_starts), len(symbol_ids)]),
        **_to_document_positions(batch, words, np.append(core_starts, starts)),
        "n_windows": np.append(core_counts, lengths - window + 1),
    }


def _extract_unresolved_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """Return, as whole symbols, the windows with a shared core outside any verified duplicate."""
    words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
    starts, stops, is_whole = _get_window_ranges(batch["symbols"], words)
    is_verified = coverage_mask(starts[is_whole], stops[is_whole], len(words))
    is_unresolved = coverage_mask(starts, stops, len(words)) & ~is_verified
    starts, (digests, checksums) = np.flatnonzero(is_unresolved), np.zeros(
        (2, len(words)), np.uint64
    )
    digests[starts], checksums[starts] = words.digests(
        starts, np.full_like(starts, window)
    ).T
    starts, counts = _find_runs(words, is_unresolved, digests, checksums)
    return {
        "name": digests[starts].view(np.int64),
        "checksum": checksums[starts].astype(np.int32),
        "is_whole": np.ones(len(starts), bool),
        **_to_document_positions(batch, words, starts),
        "n_windows": counts,
    }


def _remove_repeated_spans(
    batch: pa.RecordBatch, window: int, keep_spacing: bool
) -> Columns:
    words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
    starts, stops, _ = _get_window_ranges(batch["symbols"], words)
    is_removed = coverage_mask(starts, stops + window - 1, len(words))
    starts, counts = _find_runs(words, is_removed)
    text = (
        words.texts_without(starts, starts + counts)
        if keep_spacing
        else words.joined(~is_removed)
    )
    span_starts = _to_document_positions(batch, words, starts)["start"]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + counts], ["start", "stop"]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": text,
        "n_words": words.counts,
        "spans": to_list_array(spans, np.searchsorted(starts, words.offsets)),
    }


def _find_runs(
    words: Words, mask: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of selected words in a text with equal ``values``."""
    is_run_start = run_start_mask(mask, *values)
    is_run_start[words.offsets[words.offsets < len(words)]] = True
    starts = np.flatnonzero(is_run_start)
    return starts[mask[starts]], np.diff(starts, append=len(words))[mask[starts]]


def _to_document_positions(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> Columns:
    text_indices = words.text_of(starts)
    return {
        "doc_id": batch["doc_id"].take(text_indices),
        "start": starts - words.offsets[text_indices],
    }


def _get_window_ranges(
    symbol_lists: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's half-open range of windows in the batch, and its ``is_whole`` flag."""
    symbols, offsets = from_list_array(symbol_lists)
    start, n_windows, is_whole = (np.asarray(field) for field in symbols.flatten())
    starts = words.offsets[parent_indices(offsets)] + start
    return starts, starts + n_windows, is_whole
