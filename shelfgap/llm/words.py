"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass, replace
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgap.llm.arrays import (
    GOLDEN_GAMMA,
    coverage_mask,
    list_sums,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_list_array,
    to_string_array,
)

_SPACE = ord(" ")
_WHITESPACE = b" \t\n\v\f\r"
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_EIGHT_SPACES = np.uint64(int.from_bytes(b" " * 8))
# Words longer than this are rare, so they are hashed individually.
_CHAINED_BYTES = 64


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


# Words are delimited either by ASCII whitespace or by any non-alphanumeric ASCII character.
CASE_SENSITIVE_TABLE = _build_translation_table(_WHITESPACE, fold_case=False)
LOWERCASE_TABLE = _build_translation_table(_WHITESPACE, fold_case=True)
ALPHANUMERIC_TABLE = _build_translation_table(_NOT_ALPHANUMERIC, fold_case=True)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``t`` starts at byte ``text_starts[t]`` of ``raw``, is followed by a space, and contains
    words ``offsets[t]:offsets[t + 1]``. Word ``w`` is ``data[edges[2 * w]:edges[2 * w + 1]]``,
    where ``data`` is ``raw`` with the translation table applied.
    """

    raw: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray
    seed: int = 0

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes, seed: int = 0) -> "Words":
        """Split ``texts`` into words using one of this module's tables. Null texts have no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = counts_to_offsets(pc.binary_length(delimited).to_numpy())
        content = delimited.buffers()[2][: text_starts[-1]].to_pybytes()
        # Pad the buffer so that 8-byte reads of the last word stay in bounds.
        data = np.frombuffer(content.translate(translation_table) + b" " * 8, np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        offsets = np.searchsorted(edges, text_starts) // 2
        return cls(
            np.frombuffer(content, np.uint8), data, text_starts, edges, offsets, seed
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The starting byte offset of each word."""
        return self.edges[::2]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.edges[1::2] - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, deterministic across tasks.

        Each 8-byte block is mixed into the running hash. Anyone who knows ``seed`` can construct
        collisions, so callers must either compare the bytes or keep the seed secret.
        """
        hashes = mix64(self.eight_bytes(0) ^ np.uint64(self.seed) ^ GOLDEN_GAMMA)
        long_indices = np.flatnonzero(self.lengths > 8)
        for byte_offset in range(8, _CHAINED_BYTES, 8):
            hashes[long_indices] = mix64(
                hashes[long_indices] ^ self.eight_bytes(byte_offset, long_indices)
            )
            long_indices = long_indices[self.lengths[long_indices] > byte_offset + 8]
        if len(long_indices):
            hashes[long_indices] ^= self.digests(
                long_indices, np.ones_like(long_indices)
            )[:, 0]
        return hashes

    def eight_bytes(
        self, byte_offset: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Read the 8-byte block at ``byte_offset`` of each selected word as a uint64.

        The words must be longer than ``byte_offset``. Bytes are XORed with the space character,
        which no word contains, so that 0 unambiguously marks padding past the end of a word.
        """
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        masks = _BYTE_PREFIX_MASKS[np.minimum(self.lengths[indices] - byte_offset, 8)]
        return (blocks[self.starts[indices] + byte_offset] ^ _EIGHT_SPACES) & masks

    def digests(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each phrase's SHA-256, truncated to a row of two uint64s. See ``phrases``."""
        in_word = self.data != _SPACE
        single_spaced = memoryview(self.data[in_word | np.roll(in_word, 1)])
        byte_offsets = counts_to_offsets(self.lengths + 1)
        bounds = zip(
            byte_offsets[starts].tolist(), (byte_offsets[starts + counts] - 1).tolist()
        )
        digests = np.fromiter(
            (sha256(single_spaced[a:b]).digest() for a, b in bounds), "S16", len(starts)
        )
        return digests.view(np.uint64).reshape(-1, 2)

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word. ``n_bytes`` must be at most 8."""
        return mix64(self.eight_bytes(0) & _BYTE_PREFIX_MASKS[n_bytes])

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the ``size``-word window starting at each word. Only valid where ``fits`` is true."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= GOLDEN_GAMMA
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def fits(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a ``size``-word window contained in their text."""
        mask = np.ones(len(self), bool)
        tail_counts = np.minimum(self.counts, size - 1)
        mask[concat_ranges(self.offsets[1:] - tail_counts, tail_counts)] = False
        return mask

    def window_offsets(self, size: int) -> np.ndarray:
        """Return per-text offsets into the windows selected by ``fits``."""
        return counts_to_offsets(np.maximum(self.counts - size + 1, 0))

    def with_marks_apart(self) -> "Words":
        """Return a copy in which a trailing comma or period after a-z is a separate word."""
        last_pos = self.edges[1::2] - 1
        last_byte = self.data[last_pos]
        prev_byte = self.data[last_pos - 1]
        is_punctuation = (last_byte == ord(",")) | (last_byte == ord("."))
        to_split = np.flatnonzero(
            is_punctuation & (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        )
        edges = np.insert(
            self.edges, np.repeat(2 * to_split + 1, 2), np.repeat(last_pos[to_split], 2)
        )
        return replace(
            self,
            edges=edges,
            offsets=self.offsets + to_split.searchsorted(self.offsets),
        )

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        words_and_gaps = to_string_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_gaps.take(2 * indices)

    def phrases(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join ``counts[i]`` consecutive words from each ``starts[i]`` with single spaces."""
        return pc.binary_join(
            to_list_array(
                self.take(concat_ranges(starts, counts)), counts_to_offsets(counts)
            ),
            " ",
        )

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``keep_mask`` with single spaces."""
        offsets = counts_to_offsets(list_sums(keep_mask, self.offsets))
        return pc.binary_join(
            to_list_array(self.take(np.flatnonzero(keep_mask)), offsets), " "
        )

    def texts_without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the original texts with the given half-open word ranges removed."""
        keep_mask = ~coverage_mask(
            self.edges[2 * starts], self.edges[2 * stops - 1], len(self.raw)
        )
        keep_mask[self.text_starts[1:] - 1] = False
        return to_string_array(
            self.raw[keep_mask],
            counts_to_offsets(list_sums(keep_mask, self.text_starts)),
        )
