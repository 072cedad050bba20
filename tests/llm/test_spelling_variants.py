"""Tests that pivotal bigram filtering finds the same similar words as all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfgap.llm.near_words import near_pairs
from shelfgap.llm.pivots import select_min_cost_disjoint, choose_pivots
from shelfgap.llm.spelling_variants import group_spellings, extract_word_occurrences
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

# The misspellings are synthetic test data.
WORD_COUNTS = {
    **{
        "color": 96,
        "colour": 48,
        "colours": 24,
        "kolours": 12,
        "kolourz": 6,
        "kolurz": 3,
    },
    **{"bread": 8, "Break": 8, "breaa": 4, "breab": 5, "brea": 50, "breac": 2},
    **{"ÉCOLE": 3, "école": 7, "a×bcd": 3, "x" * 5000: 3, "x" * 5001: 6},
}


def make_words_df(session, words):
    return session.createDataFrame(
        pa.table({"word": pa.array(list(words), pa.string())})
    )


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def brute_force_spelling_variants(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]{5,}", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {word: n for word, n in counts.items() if n >= 3}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=word)
        forms[word] = best if counts[best] >= 2 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        stats = {
            "n": counts[word],
            "n_near": len(neighbors[word]),
            "form_n": counts.get(form),
        }
        yield {"word": word, "form": form, "root": root, **stats}


@given(
    st.dictionaries(st.integers(0, 9), st.integers(1, 9), min_size=5), st.integers(1, 3)
)
def test_selects_min_cost_disjoint_bigrams(costs, n_selected):
    def total_cost(positions):
        is_disjoint = all(left + 2 <= right for left, right in pairwise(positions))
        return sum(map(costs.get, positions)) if is_disjoint else np.inf

    starts, weights = np.array([sorted(costs.items())]).transpose(2, 0, 1)
    (selected,) = select_min_cost_disjoint(starts, weights, n_selected).tolist()
    assert total_cost(selected) == min(
        map(total_cost, combinations(sorted(costs), n_selected))
    )


def test_pivots_are_two_of_the_three_rarest_bigrams(session):
    words = ["aaaaxyaaz", "aaaay", "aaaax", "yaaaa", "baaaax", "byaaaa", "cyaaaa"]
    by_word = {
        row["word"]: row
        for row in collect_rows(choose_pivots(make_words_df(session, words)))
    }
    assert (by_word["aaaaxyaaz"]["prefix"], by_word["aaaaxyaaz"]["pivots"]) == (
        [7, 4, 3],
        [4, 7],
    )


@pytest.mark.parametrize("bucket_words", [1, 6, 10_000])
def test_pairs_match_brute_force_for_any_bucket_size(session, bucket_words):
    rng = random.Random(0)
    words = {
        "".join(letters)
        for size in range(4, 9)
        for letters in product("ab", repeat=size)
    }
    words |= {"".join(rng.choices("aaabcé東", k=rng.randint(4, 7))) for _ in range(600)}
    words |= {"a" * size + suffix for size in range(4, 30) for suffix in ("", "ba")}
    actual = collect_rows(near_pairs(make_words_df(session, words), bucket_words))
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair.values())) for pair in actual) == expected


def test_groups_match_brute_force(session):
    rows = [
        (n, f"{word}, " * count) for n, (word, count) in enumerate(WORD_COUNTS.items())
    ]
    rows += [
        (100, "many small words 1" * 600_000),
        *(row for row in EDGE_CASE_ROWS if row[0] != 9008),
    ]
    actual = collect_rows(
        group_spellings(extract_word_occurrences(documents(session, rows)))
    )
    assert_same_rows(
        actual, list(brute_force_spelling_variants(text for _, text in rows))
    )
    groups = {row["word"]: (row["form"], row["root"]) for row in actual}
    assert groups["kolurz"] == ("kolourz", "color")
    assert (groups["breaa"], groups["breab"]) == (("bread", "bread"), (None, "breab"))
    assert groups["École"] == ("école", "école") and groups["x" * 5000][0] == "x" * 5001


def test_null_words_empty_input_and_invalid_min_length(session):
    assert collect_rows(group_spellings(make_words_df(session, [None] * 5))) == []
    assert collect_rows(extract_word_occurrences(documents(session, []))) == []
    with pytest.raises(ValueError, match="needs 4 code points"):
        group_spellings(make_words_df(session, []), min_length=3)


def test_very_long_words_are_compared_without_truncation(session):
    rng, words, expected = random.Random(0), [], []
    for length in (63, 66, 128, 300_000):
        word = "".join(rng.choices("abcé", k=length))
        middle, last = length // 2, length - 1
        variants = [
            "x" + word[1:],
            word[:middle] + "y" + word[middle:],
            word[:last] + "東",
        ]
        variants.append(word[:20] + word[21:])
        words += [
            word,
            *variants,
            f"{word[:9]}zz{word[11:]}",
            f"{word[:5]}q{word[6:]}q",
        ]
        expected += [{word, variant} for variant in variants]
    pairs_df = near_pairs(
        session.createDataFrame([(word,) for word in words], "word string")
    )

    def to_index_pairs(word_pairs):
        return sorted(sorted(map(words.index, pair)) for pair in word_pairs)

    assert to_index_pairs(pairs_df.collect()) == to_index_pairs(expected)
