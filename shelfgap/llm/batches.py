"""Helpers for applying a function to text in Arrow batches of similar byte size."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.llm.arrays import counts_to_offsets, run_start_mask

# Small enough that a batch's intermediate arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19

Columns = Mapping[str, np.ndarray | pa.Array]


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches that hold about ``BATCH_BYTES`` in their ``text`` column.

    Spark's batches are far larger, and intermediate arrays are many times the size of the text.
    Splitting keeps a task's working memory proportional to ``BATCH_BYTES`` plus the longest text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], text: Column, result_type: str
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF over batches of about ``BATCH_BYTES`` of text."""

    @F.arrow_udf(result_type)
    def run(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice])
            for row_slice in slice_by_size(_get_byte_lengths(texts), BATCH_BYTES)
        ]
        return pa.array(np.concatenate(results))

    return run(text.cast("string"))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches into zero-copy slices of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        for row_slice in slice_by_size(_get_byte_lengths(batch["text"]), BATCH_BYTES):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices, each totalling less than ``target_size`` excluding its last item."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def _get_byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
