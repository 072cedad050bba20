"""Tests token counting and packing against the tokenizer libraries' output on unsplit texts."""

from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import word_ids
from shelfgap.llm.best_fit import best_fit_decreasing
from shelfgap.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from shelfgap.llm.token_counts import count_tokens
from shelfgap.llm.tokenization import Tokenizer, tokenizer_path
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    HASH_COLLISION_WORDS,
    get_texts_by_id,
    documents,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CHARACTERS = "a1.é▁東Σ  \n\t\v\x1c\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}"
FRAGMENTS = [*CHARACTERS, " the", "s, ", "ÉßÿQ", "'s", "<s>", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
ROWS = [(n, generate_text(n, 1 + n * n // 40)) for n in range(100)] + EDGE_CASE_ROWS
TEXTS_WITHOUT_SPACES = [
    "東京は日本の首都です。" * 2000,
    "\n".join(generate_text(1, 3000).split()),
    "3.14,15;" * 2000,
]


@cache
def ours(name):
    return Tokenizer(tokenizer_path(name))


@cache
def library(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(deadline=None, max_examples=200)
@given(text=TEXTS)
def test_splitting_and_word_caching_preserve_tokens(name, text):
    tokenizer = ours(name)
    expected = library(name)(text)
    assert len(list(tokenizer.split("one two three", 1))) == 3
    assert sum(tokenizer.encode(list(tokenizer.split(text, 1))), []) == expected
    ids, offsets = tokenizer.encode_column(pa.array([text, None, text]))
    assert (ids.tolist(), np.diff(offsets)[1]) == (expected * 2, 0)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(deadline=None, max_examples=300)
@given(text=TEXTS | st.text(max_size=40), part_chars=st.integers(1, 4))
def test_signed_part_counts_sum_to_total_token_count(name, text, part_chars):
    parts, signs = zip(*ours(name).signed_parts(text, part_chars))
    assert np.dot(ours(name).lengths(list(parts)), signs) == len(library(name)(text))


@pytest.mark.parametrize(
    "text", TEXTS_WITHOUT_SPACES, ids=["japanese", "word_list", "numbers"]
)
def test_text_without_spaces_is_counted_in_short_parts(text):
    parts, signs = zip(*ours(PIECE_BPE).signed_parts(text, 100))
    assert max(map(len, parts)) < 250
    assert np.dot(ours(PIECE_BPE).lengths(list(parts)), signs) == len(
        library(PIECE_BPE)(text)
    )


def test_words_are_encoded_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(word_ids, "N_SLOTS", 16)
    monkeypatch.setattr(word_ids, "MAX_IDS", 100)
    tokenizer = Tokenizer(tokenizer_path(WORD_BPE))
    for text in (
        generate_text(1, 20),
        generate_text(1, 30),
        generate_text(2, 20),
        generate_text(1, 30),
    ):
        assert tokenizer.encode_column(pa.array([text]))[0].tolist() == library(
            WORD_BPE
        )(text)


@pytest.mark.parametrize("n_slots", [1, 1024])
def test_word_cache_lookup_compares_all_bytes(monkeypatch, n_slots):
    monkeypatch.setattr(word_ids, "N_SLOTS", n_slots)
    tokenizer = Tokenizer(tokenizer_path(WORD_BPE))
    words = [
        *HASH_COLLISION_WORDS,
        *(
            "a" * size + suffix
            for size in (7, 8, 16, 23, 24)
            for suffix in ("", "b", "\0")
        ),
    ]
    for text in (*words, " ".join(words), *reversed(words)):
        assert tokenizer.encode_column(pa.array([text]))[0].tolist() == library(
            WORD_BPE
        )(text)


def test_packing_is_independent_of_row_order_and_partitioning(session):
    pieces_df = session.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", "id * id % 50 + 1 length"
    )
    shuffled_df = pieces_df.orderBy(pieces_df.doc_id.desc()).repartition(5)
    assert_same_rows(
        *(collect_rows(pack_pieces(df, 64, 200)) for df in (pieces_df, shuffled_df))
    )


@pytest.mark.parametrize("name", [BYTE_BPE, PIECE_BPE])
def test_counts_tokens_for_every_row(session, name):
    rows = [*ROWS, *enumerate(TEXTS_WITHOUT_SPACES, 100)]
    actual = collect_rows(
        count_tokens(documents(session, rows), ours(name), part_chars=100)
    )
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text))) for doc_id, text in texts
    ]
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


@given(
    sizes=st.lists(st.integers(1, 16), max_size=60), capacity=st.sampled_from([16, 21])
)
def test_each_item_is_assigned_to_best_fit_bin(sizes, capacity):
    bins, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    bin_loads = Counter()
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        feasible_loads = [
            load for load in bin_loads.values() if load + sizes[item] <= capacity
        ]
        assert bin_loads[bins[item]] == offsets[item] == max(feasible_loads, default=0)
        bin_loads[bins[item]] += sizes[item]


def test_documents_round_trip_through_packed_sequences(session):
    pieces_df = chunk_documents(documents(session, ROWS), ours(WORD_BPE), capacity=256)
    packed_df = pack_pieces(pieces_df, capacity=256, shard_pieces=500)
    rows = collect_rows(packed_df)
    sequences = collect_rows(assemble_sequences(packed_df))
    sequence_tokens = {
        row["sequence_id"]: unpack_token_ids(row["ids"]) for row in sequences
    }
    assert all(
        row["n_tokens"] == len(sequence_tokens[row["sequence_id"]]) <= 256
        for row in sequences
    )

    pieces_by_doc = group_rows(sorted(rows, key=lambda row: row["piece"]), "doc_id")
    assert pieces_by_doc.keys() == get_texts_by_id(ROWS).keys()
    for doc_id, text in get_texts_by_id(ROWS).items():
        doc_pieces = pieces_by_doc[doc_id]
        restored = [
            i
            for p in doc_pieces
            for i in sequence_tokens[p["sequence_id"]][p["offset"] :][: p["length"]]
        ]
        assert restored == [*library(WORD_BPE)(text), 0]
        assert [piece["start"] for piece in doc_pieces] == list(
            range(0, len(restored), 256)
        )
    for sequence_pieces in group_rows(
        sorted(rows, key=lambda row: row["offset"]), "sequence_id"
    ).values():
        ends = list(accumulate(piece["length"] for piece in sequence_pieces))
        assert [piece["offset"] for piece in sequence_pieces] == [0, *ends[:-1]]

    unsharded_bins, _ = best_fit_decreasing(
        np.array([row["length"] for row in rows]), 256
    )
    assert len(sequences) <= 1.005 * len(set(unsharded_bins))


def test_empty_input(session):
    docs_df = documents(session, [])
    tokenizer = ours(WORD_BPE)
    assert collect_rows(count_tokens(docs_df, tokenizer)) == []
    assert (
        collect_rows(
            assemble_sequences(pack_pieces(chunk_documents(docs_df, tokenizer)))
        )
        == []
    )
