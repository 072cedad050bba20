"""Tests for word splitting, hashing and other utilities used by the operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import bloom
from shelfgap.llm.batches import slice_by_size
from shelfgap.llm.components import connected_components
from shelfgap.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_SENSITIVE_TABLE,
    LOWERCASE_TABLE,
    Words,
)
from tests.llm.corpora import index_by_doc_id

TEXTS = st.lists(st.none() | st.text("aAbZ1_.é東\x00  \t\n\v", max_size=40), max_size=6)


@pytest.mark.parametrize(
    "rule, pattern, folds",
    [
        (CASE_SENSITIVE_TABLE, r"[^ \t-\r]+", False),
        (LOWERCASE_TABLE, r"[^ \t-\r]+", True),
        (ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
    ],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_split_matches_regex_and_hashes_are_unique_per_word(
    rule, pattern, folds, texts
):
    normalized = [
        (text or "").encode().lower().decode() if folds else text or ""
        for text in texts
    ]
    expected = [re.findall(pattern, text) for text in normalized]
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:], rule)
    joined = words.phrases(words.offsets[:-1], words.counts)
    assert joined.to_pylist() == list(map(" ".join, expected))
    all_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    variants += ["a" * n for n in range(1, 101)] + ["\x00" * n for n in range(1, 20)]
    assert len(
        set(Words.split(pa.array(variants), CASE_SENSITIVE_TABLE).hashes)
    ) == len(variants)


def test_slices_are_balanced_by_size_and_cover_all_items():
    sizes = np.array([4, 4, 4, 50, 0, 1, 9])
    assert slice_by_size(sizes, 10) == [slice(0, 3), slice(3, 4), slice(4, 7)]
    assert slice_by_size(np.array([], int), 10) == []


def test_saturated_bloom_filter_has_no_false_negatives(session, monkeypatch):
    keys_df = session.range(0, 2000, 2)
    probe_keys = np.arange(2000)
    assert 1000 <= len(bloom.broadcast_filter(keys_df).value.select(probe_keys)) < 1010
    monkeypatch.setattr(bloom, "MAX_CELLS", 16)
    assert set(bloom.broadcast_filter(keys_df).value.select(probe_keys)) >= set(
        range(0, 2000, 2)
    )


def test_connected_components_of_shuffled_chain_and_pair(session):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = {"doc_id": [*chain[1:], 70, 71, 80], "other_id": [*chain[:-1], 71, 70, 80]}
    actual = index_by_doc_id(
        connected_components(session.createDataFrame(pa.table(edges)))
    )
    expected = dict.fromkeys(range(1, 24), 0) | {71: 70}
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
