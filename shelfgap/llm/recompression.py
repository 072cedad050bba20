"""Parse text into progressively longer symbols, so identical passages share interior symbols.

Based on Jeż, "Recompression: a Simple and Powerful Technique for Word Equations" (2016). Words
are the initial symbols. A pair step labels each symbol as left or right and merges every left
symbol with a right symbol that directly follows it. A run step merges adjacent identical symbols.
Each round consists of several pair steps followed by one run step.

A symbol's id is a hash of its children, and one bit of the id determines its side. All tasks
therefore assign the same ids without a shared dictionary, and the rounds require no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfgap.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    mix64,
    counts_to_offsets,
    run_start_mask,
)
from shelfgap.llm.words import Words

# Each pair step cuts the symbol count by about 25%, so these yield symbols of about 300 words.
PAIR_STEPS = 5
NUM_ROUNDS = 4


@dataclass(frozen=True)
class Level:
    """One level of the parse: a sequence of symbols covering all words in a batch.

    Symbol ``s`` has id ``names[s]`` and spans words ``bounds[s]:bounds[s + 1]``. ``opens[s]`` is
    true if it is the first symbol of its text.
    """

    names: np.ndarray
    bounds: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Level":
        """Build the base level, with one symbol per word."""
        is_text_start = np.zeros(len(words) + 1, bool)
        is_text_start[words.offsets] = True
        return cls(words.hashes, np.arange(len(words) + 1), is_text_start[:-1])

    def lefts(self, step: int) -> np.ndarray:
        """Return a boolean mask of the left symbols for the given pair step."""
        return self.names & (1 << step) == 0

    def join_pairs(self, is_left: np.ndarray) -> tuple["Level", np.ndarray]:
        """Merge left-right pairs. Return the next level and its symbols' start indices in this one."""
        merges_with_prev = np.zeros(len(is_left), bool)
        merges_with_prev[1:] = is_left[:-1] & ~is_left[1:] & ~self.opens[1:]
        right_idx = np.flatnonzero(merges_with_prev)
        starts = np.flatnonzero(~merges_with_prev)
        ids = self.names.copy()
        ids[right_idx - 1] = mix64(ids[right_idx - 1] * GOLDEN_GAMMA + ids[right_idx])
        return self._regrouped(starts, ids[starts]), starts

    def join_runs(self) -> "Level":
        """Return the next level, merging each run into a hash of its symbol id and run length."""
        starts = np.flatnonzero(run_start_mask(self.names) | self.opens)
        ids = self.names[starts]
        run_lengths = np.diff(starts, append=len(self.names)).view(np.uint64)
        return self._regrouped(
            starts,
            np.where(run_lengths > 1, mix64(ids * MIX_MULTIPLIER_1 + run_lengths), ids),
        )

    def _regrouped(self, starts: np.ndarray, ids: np.ndarray) -> "Level":
        return Level(
            ids, np.append(self.bounds[starts], self.bounds[-1]), self.opens[starts]
        )


def find_cores(words: Words, window: int) -> tuple[np.ndarray, Level]:
    """Run the first round. Return the core of the window at each word, and the resulting level.

    Each symbol is tracked with its context, the range of words that determined it. A symbol is
    interior to any window containing its full context, so it appears in every occurrence of that
    window. A window's core is its longest interior symbol in bytes. Identical windows therefore
    have the same core, and adjacent windows usually do.
    """
    level = Level.of(words)
    byte_offsets = counts_to_offsets(words.lengths)
    ctx_start = level.bounds[:-1]
    ctx_stop = level.bounds[1:]
    interior_symbols = []
    for step in range(PAIR_STEPS):
        is_left = level.lefts(step)
        level, starts = level.join_pairs(is_left)
        # Merged or not, a left symbol depends on its successor and a right one on its predecessor.
        pair_idx = starts + is_left[starts]
        ctx_start = np.append(-window, ctx_start)[pair_idx]
        ctx_stop = np.append(ctx_stop, len(words) + window)[pair_idx]
        merged_idx = np.flatnonzero(
            (np.diff(starts, append=len(is_left)) > 1)
            & (ctx_stop - ctx_start <= window)
        )
        n_bytes = (
            byte_offsets[level.bounds[merged_idx + 1]]
            - byte_offsets[level.bounds[merged_idx]]
        )
        interior_symbols.append(
            (
                ctx_start[merged_idx],
                ctx_stop[merged_idx] - ctx_start[merged_idx],
                _to_sort_keys(level.names[merged_idx], n_bytes),
            )
        )

    interior_starts, widths, sort_keys = (
        np.concatenate(column) for column in zip(*interior_symbols)
    )
    cores = _to_sort_keys(words.hashes, words.lengths)
    widths = widths.astype(np.min_scalar_type(window))
    for width in range(2, window + 1):
        cores[:-1] = np.maximum(cores[:-1], cores[1:])
        matching_idx = np.flatnonzero(widths == width)
        np.maximum.at(cores, interior_starts[matching_idx], sort_keys[matching_idx])
    return cores, level.join_runs()


def iter_long_symbols(level: Level, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Run the remaining rounds, yielding the ids, starts and lengths of each one's long symbols."""
    for step in range(PAIR_STEPS, NUM_ROUNDS * PAIR_STEPS):
        level, _ = level.join_pairs(level.lefts(step))
        if (step + 1) % PAIR_STEPS == 0:
            level = level.join_runs()
            lengths = np.diff(level.bounds)
            long_idx = np.flatnonzero(lengths >= min_words)
            yield level.names[long_idx], level.bounds[long_idx], lengths[long_idx]


def _to_sort_keys(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pack each symbol's size (capped at 255) and id into a key that sorts by size first."""
    return np.minimum(sizes, 255).view(np.uint64) << 56 | ids >> 8
