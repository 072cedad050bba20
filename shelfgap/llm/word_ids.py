"""A bounded cache that maps words to their token IDs."""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from shelfgap.llm.arrays import GOLDEN_GAMMA, mix64, counts_to_offsets, concat_ranges
from shelfgap.llm.words import Words

# The slot table and token ID buffer take about 100 MB in total.
N_SLOTS = 1 << 21
MAX_IDS = 1 << 23
_SLOT_BYTES = 24


def flatten_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token IDs into values and offsets."""
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), counts_to_offsets(
        list(map(len, id_lists))
    )


class WordTokenCache:
    """A direct-mapped cache whose slots hold a word's bytes and its range in a token ID buffer.

    A hit requires an exact byte match, so words too long for a slot are re-encoded in every batch.
    A new word evicts the previous entry in its slot, and the cache is cleared when the buffer fills.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        key_fields = [
            (f"from_{byte_offset}", "u8") for byte_offset in range(0, _SLOT_BYTES, 8)
        ]
        self._slots = np.zeros(N_SLOTS, [*key_fields, ("start", "i4"), ("count", "i4")])
        self._ids = np.empty(MAX_IDS, np.uint32)
        self._n_ids = 0

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token IDs as values and offsets, encoding each uncached word once."""
        key_blocks, hashes = _spelling(words), 0
        for block in key_blocks.values():
            hashes = (hashes ^ block) * GOLDEN_GAMMA
        slots = mix64(hashes).view(np.int64) & (len(self._slots) - 1)
        entries = self._slots.take(slots)
        is_cacheable = words.lengths <= _SLOT_BYTES
        block_matches = (entries[field] == block for field, block in key_blocks.items())
        misses = np.flatnonzero(~np.logical_and.reduce([is_cacheable, *block_matches]))

        entries["start"][misses], entries["count"][misses] = self._learn(
            words.take(misses)
        )
        to_insert = misses[is_cacheable[misses]]
        for field, block in key_blocks.items():
            entries[field][to_insert] = block[to_insert]
        self._slots[slots[to_insert]] = entries[to_insert]
        ids = self._ids[concat_ranges(entries["start"], entries["count"])]
        if self._n_ids > MAX_IDS:
            self._slots[:], self._n_ids = 0, 0
        return ids, counts_to_offsets(entries["count"])

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the distinct words into the buffer. Return each word's start and token count."""
        distinct = words.dictionary_encode()
        ids, offsets = flatten_ids(self._encode(distinct.dictionary.to_pylist()))
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._n_ids - len(self._ids)))
        self._ids[start : self._n_ids] = ids
        dictionary_indices = distinct.indices.to_numpy()
        return start + offsets[dictionary_indices], np.diff(offsets)[dictionary_indices]


def _spelling(words: Words) -> dict[str, np.ndarray]:
    blocks = {"from_0": words.eight_bytes(0)}
    for byte_offset in range(8, _SLOT_BYTES, 8):
        long_indices = np.flatnonzero(words.lengths > byte_offset)
        block = blocks[f"from_{byte_offset}"] = np.zeros(len(words), np.uint64)
        block[long_indices] = words.eight_bytes(byte_offset, long_indices)
    return blocks
