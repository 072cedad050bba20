"""Count tokens without a shuffle and without returning token ids to Spark."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import list_sums, counts_to_offsets
from shelfgap.llm.batches import BATCH_BYTES, slice_by_size, apply_text_udf
from shelfgap.llm.documents import select_texts
from shelfgap.llm.shared import broadcast_with_code
from shelfgap.llm.tokenization import Tokenizer


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, part_chars: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each text, without truncation.

    Texts are split into parts of about ``part_chars`` at points that cannot affect tokenization,
    and the parts are encoded in evenly sized batches. A very long text therefore takes no more time
    per byte than many short ones. The usual split point is a single space between two words. Text
    without one, such as Japanese or a list of one word per line, is split as described in
    ``Tokenizer.signed_parts``, or encoded in one piece if that finds no split point either.

    Each input row produces one output row, even if its id is null or duplicated. A null or empty
    text has zero bytes and zero tokens. Other columns are ignored.
    """
    if part_chars < 1:
        raise ValueError("A part needs at least one character.")
    broadcast_tokenizer = broadcast_with_code(docs.sparkSession, tokenizer)
    token_count = apply_text_udf(
        lambda texts: _count_batch_tokens(texts, broadcast_tokenizer.value, part_chars),
        F.col("text"),
        "long",
    )
    return select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count.alias("n_tokens"),
    )


def _count_batch_tokens(
    texts: pa.Array, tokenizer: Tokenizer, part_chars: int
) -> np.ndarray:
    parts_by_text = [
        list(tokenizer.signed_parts(text, part_chars)) for text in texts.to_pylist()
    ]
    parts = [part for text_parts in parts_by_text for part, _ in text_parts]
    signs = np.array([sign for text_parts in parts_by_text for _, sign in text_parts])
    batches = slice_by_size(
        np.array([len(part.encode()) for part in parts]), BATCH_BYTES
    )
    token_counts = np.concatenate(
        [tokenizer.lengths(parts[batch]) for batch in batches]
    )
    return list_sums(
        token_counts * signs,
        counts_to_offsets([len(text_parts) for text_parts in parts_by_text]),
    )
