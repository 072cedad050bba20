"""Tests that every operator processes a 10 MB document without truncation."""

import pytest

from shelfgap.llm.decontamination import find_contamination
from shelfgap.llm.jaccard_join import jaccard_join
from shelfgap.llm.license_catalog import LICENSE_TEXTS
from shelfgap.llm.licenses import scan_licenses
from shelfgap.llm.line_dedup import remove_repeated_lines
from shelfgap.llm.packing import chunk_documents
from shelfgap.llm.quality_classifier import score_quality, train_quality_model
from shelfgap.llm.quality_rules import build_quality_metrics
from shelfgap.llm.substring_dedup import remove_repeated_substrings
from shelfgap.llm.token_counts import count_tokens
from shelfgap.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    documents,
    index_by_doc_id,
    labels,
    generate_text,
    very_long_text,
)
from tests.llm.test_tokens import PIECE_BPE, WORD_BPE, unpack_token_ids, library, ours

N_WORDS = 1_500_000
# "grobnak" is a synthetic toxic term.
TEXT_SUFFIX = f"{LICENSE_TEXTS['MIT']}\ngrobnak #"


@pytest.fixture(scope="module")
def docs(session):
    assert len(very_long_text().encode()) > 10_000_000
    return documents(session, [(1, TEXT_SUFFIX), (2, very_long_text() + TEXT_SUFFIX)])


def test_license_detection(docs):
    assert index_by_doc_id(scan_licenses(docs))[2]["license_ids"] == ["MIT"]


def test_benchmark_contamination(session, docs):
    actual = index_by_doc_id(
        find_contamination(docs, documents(session, [(7, TEXT_SUFFIX)], "item_id"))
    )
    assert actual[2]["n_hit"] == actual[1]["n_words"] == actual[2]["n_words"] - N_WORDS


def test_quality_rules(docs):
    row = index_by_doc_id(build_quality_metrics(docs))[2]
    assert (row["n_words"], row["n_symbols"]) == (N_WORDS + len(TEXT_SUFFIX.split()), 1)


def test_near_duplicates(session, docs):
    members = index_by_doc_id(
        jaccard_join(docs.union(documents(session, [(3, very_long_text())]))).members
    )
    assert [members[n]["component_id"] for n in (1, 2, 3)] == [1, 2, 2]
    assert (
        members[2]["n_shingles"]
        == members[1]["n_shingles"] + members[3]["n_shingles"] + 4
    )


def test_line_and_substring_dedup(docs):
    for deduplicate in (remove_repeated_lines, remove_repeated_substrings):
        assert (
            index_by_doc_id(deduplicate(docs).select("doc_id", "text"))[2][
                "text"
            ].strip()
            == very_long_text()
        )


@pytest.mark.parametrize(
    "train, score",
    [(train_toxicity_model, score_toxicity), (train_quality_model, score_quality)],
)
def test_classifiers(session, train, score):
    train_rows = [
        (n, generate_text(n, 20) + " grobnak #" * (n % 2)) for n in range(200)
    ]
    model = train(
        documents(session, train_rows),
        labels(session, [(n, n % 2) for n in range(200)]),
    )
    test_rows = [
        (1, very_long_text()),
        (2, very_long_text() + " grobnak" + " #" * 200_000),
    ]
    scores = index_by_doc_id(score(documents(session, test_rows), model))
    assert scores[2]["score"] > scores[1]["score"]


def test_token_counts_and_chunking(session):
    # Tokenizing this much text in one call is too slow, so repeat a short passage.
    passage = generate_text(1, 1000, line_words=1000)
    n_copies = 1500
    docs_df = documents(session, [(1, " ".join([passage] * n_copies))])
    counts = index_by_doc_id(count_tokens(docs_df, ours(PIECE_BPE)))[1]
    assert counts["n_tokens"] == n_copies * len(library(PIECE_BPE)(passage))
    assert counts["n_bytes"] > 10_000_000
    chunks = (
        chunk_documents(docs_df, ours(WORD_BPE))
        .toArrow()
        .sort_by("piece")["ids"]
        .to_pylist()
    )
    assert unpack_token_ids(b"".join(chunks)) == library(WORD_BPE)(
        passage
    ) * n_copies + [0]
