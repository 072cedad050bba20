"""Pack documents into training sequences, splitting only those longer than one sequence.

``chunk_documents`` tokenizes and chunks, ``pack_pieces`` assigns each chunk a sequence and offset,
and ``assemble_sequences`` concatenates the token ids. Ids are stored as little-endian uint32 bytes.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    to_string_array,
)
from shelfgap.llm.batches import Columns, map_text_batches
from shelfgap.llm.best_fit import best_fit_decreasing
from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.shared import broadcast_with_code
from shelfgap.llm.tokenization import Tokenizer
from shelfgap.sources.scratch import hint_shuffle_hash_if_fits, stage

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids``. Null or empty text yields one chunk containing only ``eos_id``. Very
    long text is encoded in full in a single task, with no limit on the number of chunks. Null and
    duplicate document ids are handled by ``deduplicate_by_doc_id``. Other columns are ignored.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenizer_bc.value.encode_column(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        n_chunks = -(-doc_lengths // capacity)
        doc_idx = parent_indices(counts_to_offsets(n_chunks))
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_lengths = np.minimum(
            doc_lengths[doc_idx] - chunk_idx * capacity, capacity
        )
        id_bytes = to_string_array(
            ids.astype("<u4", copy=False), 4 * counts_to_offsets(chunk_lengths)
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": id_bytes.view(pa.binary()),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        deduplicate_by_doc_id(select_texts(docs)), chunk_batch, schema
    )


def pack_pieces(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` using best-fit-decreasing bin packing.

    ``chunks`` must have the key (``doc_id``, ``piece``) and ``length``; other columns are
    preserved. Rows are hash-partitioned by key into shards of about ``shard_pieces`` rows, and each
    shard is packed in one task using only the lengths. Each shard is a representative sample of
    lengths, so this needs only a few more sequences than a global packing. Ties are broken by key.
    Empty input returns no rows.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    key_cols = ["doc_id", "piece"]
    n_shards = max(1, ceil(chunks.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(column, "ascending") for column in key_cols])
        bins, offsets = best_fit_decreasing(shard["length"].to_numpy(), capacity)
        assignments = {
            "sequence_id": bins * n_shards + shard["shard"].to_numpy(),
            "offset": offsets,
        }
        return pa.table({column: shard[column] for column in key_cols} | assignments)

    assignments = (
        chunks.select(
            *key_cols,
            "length",
            F.pmod(F.xxhash64(*key_cols), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "doc_id long, piece int, sequence_id long, offset long"
        )
    )
    return chunks.join(
        hint_shuffle_hash_if_fits(stage(assignments, "places")), key_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, without padding.

    Returns ``n_tokens``, ``ids``, and the chunks' ``doc_ids`` and ``offsets``. The offsets mark the
    boundaries for attention masking.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
