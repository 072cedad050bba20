"""Tests that recompression detects duplicate windows with no false negatives or positives."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm.recompression import find_cores, iter_long_symbols
from shelfgap.llm.substring_dedup import remove_repeated_substrings
from shelfgap.llm.words import CASE_SENSITIVE_TABLE, Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    HASH_COLLISION_WORDS,
    get_texts_by_id,
    documents,
    replace_words,
    index_by_doc_id,
    generate_text,
)

PHRASES = st.lists(st.sampled_from(["a", "b", "cc", "ddd"]), max_size=30).map(" ".join)


@settings(deadline=None)
@given(
    passage=PHRASES,
    around=st.lists(st.tuples(PHRASES, PHRASES)),
    window=st.integers(1, 14),
)
def test_window_core_is_independent_of_context(passage, around, window):
    core_by_phrase = {}
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in around]
    for batch in (texts, [passage]):
        words = Words.split(pa.array(batch, pa.string()), CASE_SENSITIVE_TABLE)
        cores = find_cores(words, window)[0]
        starts = np.flatnonzero(words.fits(window))
        for start, phrase in zip(
            starts, words.phrases(starts, np.full_like(starts, window))
        ):
            assert core_by_phrase.setdefault(phrase, cores[start]) == cores[start]


def test_long_symbols_are_stable_across_contexts():
    def get_symbol_spans(text):
        level = find_cores(Words.split(pa.array([text]), CASE_SENSITIVE_TABLE), 13)[1]
        rounds = iter_long_symbols(level, 26)
        return {
            symbol: range(start, start + n)
            for arrays in rounds
            for symbol, start, n in zip(*arrays)
        }

    standalone = get_symbol_spans(generate_text(1, 3000))
    embedded = get_symbol_spans(
        f"{generate_text(2, 77)} {generate_text(1, 3000)} {generate_text(3, 5)}"
    )
    assert (
        len(
            {
                pos
                for symbol in standalone.keys() & embedded.keys()
                for pos in standalone[symbol]
            }
        )
        > 2700
    )


def brute_force_substring_dedup(texts, window):
    first_doc_ids, result = {}, {}
    for doc_id, text in texts.items():
        words, removed_positions = text.encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions |= set(range(start, start + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result[doc_id] = len(words), len(removed_positions), remaining_words
    return result


@pytest.mark.parametrize("window", [13, 4])
def test_matches_brute_force(session, window):
    passage = generate_text(1, 900)
    excerpt = " ".join(passage.split()[100:113])
    rows = [
        (5, passage),
        (6, passage),
        (7, replace_words(passage, 0, 300, 307, 899)),
        (3, " ".join(passage.split()[500:700])),
        (8, f"before\n{excerpt}\tafter"),
        (9, f"{' '.join(passage.split()[200:212])} and {excerpt.upper()}"),
        (10, f"{generate_text(2, 40)} {generate_text(2, 40)}"),
        *((20 + n, "z " * size) for n, size in enumerate([12, 100, 13, 500, 12])),
        *(
            (30 + n, " ".join(random.Random(n).choices("ppq", k=5 * n)))
            for n in range(40)
        ),
        *(
            (100 + n, f"{generate_text(3, 6)} {word} {generate_text(4, 6)}")
            for n, word in enumerate(HASH_COLLISION_WORDS)
        ),
        *(
            (110 + n, f"{generate_text(5, 400)} {word} {generate_text(6, 400)}")
            for n, word in enumerate(HASH_COLLISION_WORDS)
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = index_by_doc_id(
        remove_repeated_substrings(documents(session, rows), window)
    )
    assert {
        doc_id: (row["n_words"], row["n_removed"], row["text"].encode().split())
        for doc_id, row in actual.items()
    } == brute_force_substring_dedup(get_texts_by_id(rows), window)
    assert (actual[8]["text"], actual[8]["spans"]) == (
        "before\n\tafter",
        [{"start": 1, "stop": 14}],
    )
    assert [actual[n]["n_removed"] for n in (3, 5, 6, 10, 9009)] == [0, 200, 900, 0, 0]


def test_empty_input(session):
    assert index_by_doc_id(remove_repeated_substrings(documents(session, []))) == {}
