"""A Bloom filter of bounded size, to discard most non-matching rows before a join."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import mix64
from shelfgap.llm.shared import broadcast_with_code

# Caps the filter at 32 MB. Overfilling it lets more false positives reach the join, but never
# causes false negatives.
MAX_CELLS = 1 << 22
_CELLS_PER_KEY = 16


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: each key sets three bits of one 64-bit cell, so a lookup is one read."""

    cells: np.ndarray

    def select(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the 64-bit keys that may be in the filter."""
        hashes = mix64(keys.view(np.uint64))
        cells = self.cells[_cell_index(hashes, len(self.cells))]
        indices = np.flatnonzero(cells)
        masks = _bit_mask(hashes[indices])
        return indices[cells[indices] & masks == masks]


def broadcast_filter(keys: DataFrame) -> Broadcast[BloomFilter]:
    """Build a Bloom filter with ``build_filter`` and broadcast it to the executors."""
    return broadcast_with_code(keys.sparkSession, build_filter(keys))


def build_filter(keys: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a DataFrame with a single bigint column."""
    n_cells = min(MAX_CELLS, 1 << (_CELLS_PER_KEY * keys.count()).bit_length())

    def hash_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = mix64(batch[0].to_numpy().view(np.uint64))
            bits = _bit_mask(hashes).view(np.int64)
            yield pa.record_batch({"cell": _cell_index(hashes, n_cells), "bits": bits})

    hashed_keys = keys.mapInArrow(hash_keys, "cell long, bits long")
    cell_bits = (
        hashed_keys.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy().view(np.uint64)
    return BloomFilter(cells)


def _cell_index(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return (hashes & (n_cells - 1)).view(np.int64)


def _bit_mask(hashes: np.ndarray) -> np.ndarray:
    return 1 << (hashes >> 58) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
