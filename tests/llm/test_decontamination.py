"""Test that the prefix-filtered join matches a brute-force sliding-window search."""

import random
import re

import pytest

from shelfgap.llm.decontamination import OverlapConfig, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    replace_words,
    index_by_doc_id,
    generate_text,
)

# The benchmark is synthetic.
BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (10, " ".join(BENCHMARK_TEXT.split()[:14])),
    (3, "Word"),
    (4, "sorts, LAST"),
    (5, "p q p q q"),
    (6, "p " * 20),
    (7, None),
    (8, "?!"),
    (None, generate_text(2, 13)),
]
THIRTEEN_WORD_EXCERPT = " ".join(BENCHMARK_TEXT.split()[10:23])
ROWS = [
    (1, BENCHMARK_TEXT),
    (
        2,
        f"{generate_text(20, 40)} {THIRTEEN_WORD_EXCERPT.replace(' ', ', ').replace('a', 'A')}. {generate_text(21, 40)}",
    ),
    (3, " ".join(BENCHMARK_TEXT.split()[10:22])),
    (4, f"{THIRTEEN_WORD_EXCERPT} {generate_text(22, 247)}"),
    (5, f"{generate_text(23, 248)} {THIRTEEN_WORD_EXCERPT}"),
    (6, replace_words(BENCHMARK_TEXT, 9, 19)),
    (7, generate_text(2, 13)),
    (8, "p " * 12),
    (9, "p " * 40),
    *((10 + n, " ".join(random.Random(n).choices("pppq", k=8 * n))) for n in range(12)),
]


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items, overlap):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        n = min(len(item), overlap.window_words)
        shingle_size = min(n, overlap.shingle_words)
        starts = {
            i - offset
            for i, word in enumerate(words)
            if word in item
            for offset in range(n)
        }
        for item_window in (item[i : i + n] for i in range(len(item) - n + 1)):
            for start in (i for i in starts if 0 <= i <= len(words) - n):
                doc_window, shingle_starts = words[start : start + n], range(
                    n - shingle_size + 1
                )
                matches = [
                    doc_window[i : i + shingle_size]
                    == item_window[i : i + shingle_size]
                    for i in shingle_starts
                ]
                if 100 * sum(matches) >= overlap.containment_percent * len(matches):
                    hit_positions |= set(range(start, start + n))
                    matched_ids |= {item_id} - {None}
    return len(words), hit_positions, sorted(map(str, matched_ids))


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(containment_percent=70)]
)
def test_matches_brute_force(session, overlap):
    docs_df = documents(session, ROWS + EDGE_CASE_ROWS)
    benchmark_df = documents(session, BENCHMARK_ITEMS, "item_id")
    actual = index_by_doc_id(find_contamination(docs_df, benchmark_df, overlap))
    assert actual.keys() == get_texts_by_id(ROWS + EDGE_CASE_ROWS).keys()
    for doc_id, text in get_texts_by_id(ROWS + EDGE_CASE_ROWS).items():
        row = actual[doc_id]
        hit_positions = {
            i for span in row["spans"] for i in range(span["start"], span["stop"])
        }
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
        ) == brute_force_contamination(text, BENCHMARK_ITEMS, overlap)
        assert row["n_hit"] == len(hit_positions)

    assert actual[1]["item_ids"] == ["10", "2"]
    assert (actual[7]["n_hit"], actual[7]["item_ids"]) == (13, [])
    assert [actual[n]["contaminated"] for n in (3, 9001, 9005)] == [False, False, True]
    if overlap.containment_percent == 100:
        assert [actual[n]["contaminated"] for n in (4, 5, 6)] == [True, False, False]
    else:
        assert actual[6]["contaminated"]


def test_empty_tables(session):
    docs_df = documents(session, ROWS[:1])
    benchmark_df = documents(session, BENCHMARK_ITEMS, "item_id")
    assert index_by_doc_id(find_contamination(docs_df, benchmark_df.limit(0))) == {
        1: {
            "n_words": 30,
            "spans": [],
            "item_ids": [],
            "n_hit": 0,
            "contaminated": False,
        }
    }
    assert (
        index_by_doc_id(find_contamination(documents(session, []), benchmark_df)) == {}
    )
