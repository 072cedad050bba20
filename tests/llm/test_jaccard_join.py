"""Tests that the tiled Jaccard join finds the same components as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfgap.llm import jaccard_join as join_module
from shelfgap.llm.jaccard_join import jaccard_join
from shelfgap.llm.link_counts import count_links
from shelfgap.llm.queries import near_duplicate_groups
from shelfgap.llm.shingle_sets import SimilarityConfig
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    HASH_COLLISION_WORDS,
    get_texts_by_id,
    documents,
    replace_words,
    index_by_doc_id,
    generate_text,
)


def make_corpus():
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    chain_words = generate_text(2, 400).split()
    texts = [
        # A large cluster of near-duplicates, including exact duplicates and some with no match.
        *(
            replace_words(base_text, *rng.sample(range(120), rng.randint(0, 4)), seed=n)
            for n in range(90)
        ),
        # A transitive chain with dissimilar endpoints, and sets spanning several size bands.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 80, 4)),
        *(" ".join(generate_text(3, 90).split()[:size]) for size in range(30, 90, 3)),
        # Pairs exactly at and just below 90% similarity with three-word shingles.
        *(" ".join(generate_text(4, 102).split()[:size]) for size in (102, 92)),
        *(" ".join(generate_text(5, 102).split()[:size]) for size in (102, 91)),
        *(
            "Two words",
            "two\tWORDS",
            "words two",
            "WORD",
            "ÉTÉ",
            "été",
            "a " * 9,
            "a " * 30,
        ),
        *(" ".join(rng.choices("pq", k=rng.randint(1, 40))) for _ in range(40)),
        *HASH_COLLISION_WORDS,
        *(word * 8 for word in HASH_COLLISION_WORDS),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts)) + EDGE_CASE_ROWS


def make_shingle_set(text, size):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def compute_jaccard_counts(left, right):
    intersection_size = len(left & right)
    return intersection_size, len(left) + len(right) - intersection_size


def find_connected_components(doc_ids, edges):
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in components.items()}


@pytest.mark.parametrize(
    "similarity, block_docs", [(SimilarityConfig(3, 90), 6), (SimilarityConfig(), 256)]
)
def test_matches_brute_force(session, similarity, block_docs):
    rows = make_corpus()
    shingles = {
        n: make_shingle_set(text, similarity.shingle_words)
        for n, text in get_texts_by_id(rows).items()
    }
    ratios = {
        pair: compute_jaccard_counts(*map(shingles.get, pair))
        for pair in combinations(shingles, 2)
    }
    expected_pairs = [
        pair
        for pair, (overlap, union) in ratios.items()
        if overlap and 100 * overlap >= similarity.percent * union
    ]
    expected = find_connected_components(shingles, expected_pairs)

    result = jaccard_join(
        documents(session, rows), similarity, block_docs, counter_bits=16
    )
    members = index_by_doc_id(result.members)
    links = collect_rows(result.links)
    assert {doc_id: row["component_id"] for doc_id, row in members.items()} == expected
    for doc_id, row in members.items():
        duplicate_ids = [
            other_id
            for other_id in shingles
            if shingles[doc_id] and shingles[other_id] == shingles[doc_id]
        ]
        assert row["n_shingles"] == len(shingles[doc_id])
        assert row["representative_id"] == min(duplicate_ids, default=doc_id)

    pairs = [(link["other_id"], link["doc_id"]) for link in links]
    assert [link["jaccard"] for link in links] == [
        ratios[p][0] / ratios[p][1] for p in pairs
    ]
    duplicate_pairs = [
        (doc_id, row["representative_id"]) for doc_id, row in members.items()
    ]
    assert find_connected_components(shingles, pairs + duplicate_pairs) == expected

    link_counts = index_by_doc_id(
        count_links(documents(session, rows), result.members, similarity, block_docs)
    )
    expected_counts = Counter(doc_id for pair in expected_pairs for doc_id in pair)
    assert {n: row["n_links"] for n, row in link_counts.items()} == {
        n: expected_counts[n] for n in shingles
    }


def test_large_near_duplicate_cluster_avoids_quadratic_links(session):
    base_text = generate_text(1, 200)
    rows = [(n, replace_words(base_text, n % 200, seed=n)) for n in range(600)]
    result = jaccard_join(documents(session, rows), block_docs=50, counter_bits=16)
    assert {row["component_id"] for row in collect_rows(result.members)} == {0}
    assert result.links.count() < 20 * len(rows)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the row count of each tiled DataFrame shuffled by a test's joins."""
    row_counts = []
    original_link_tiles = join_module._link_tiles

    def spy_link_tiles(tiled_df, sets_df):
        row_counts.append(tiled_df.count())
        return original_link_tiles(tiled_df, sets_df)

    monkeypatch.setattr(join_module, "_link_tiles", spy_link_tiles)
    return row_counts


def test_tiled_rows_scale_linearly_with_near_duplicates(session, tiled_rows):
    base_text, totals = generate_text(1, 400), []
    for n_copies in (500, 2000):
        rows = [
            (n, replace_words(base_text, n % 400, seed=n)) for n in range(1, n_copies)
        ] + [(0, base_text)]
        result = jaccard_join(documents(session, rows), block_docs=50, counter_bits=16)
        assert {row["component_id"] for row in collect_rows(result.members)} == {0}
        totals.append(sum(tiled_rows) - sum(totals))
    assert totals[1] < 4.5 * totals[0]


def test_footer_missed_by_frequency_counters_is_demoted_without_pairing(
    session, tiled_rows
):
    # The footer has the longest words, so length alone would rank them as the rarest.
    footer = generate_text(0, 12).replace(" ", "longwinded ")
    rows = [(n, f"{generate_text(n, 1500)} {footer}") for n in range(1, 200)] + [
        (0, generate_text(1, 1500))
    ]
    result = jaccard_join(documents(session, rows), block_docs=20, counter_bits=10)
    assert collect_rows(result.links.drop("jaccard")) == [{"doc_id": 1, "other_id": 0}]
    first_pass, after_demotion = tiled_rows
    assert first_pass <= 2 * len(rows) and after_demotion <= 4


def test_query_links_connect_each_component(session, tmp_path):
    base_text = generate_text(1, 9000)
    texts = [
        base_text,
        base_text,
        *(replace_words(base_text, pos) for pos in (10, 20, 30)),
        generate_text(2, 50),
        "",
        None,
    ]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    groups_df = near_duplicate_groups(session, str(tmp_path))
    actual = index_by_doc_id(
        count_links(session.createDataFrame(table), groups_df, SimilarityConfig(3, 90))
    )
    assert [actual[n]["n_links"] for n in range(len(texts))] == [4, 4, 4, 4, 4, 0, 0, 0]
    edges = [
        (doc_id, int(other_id))
        for doc_id, row in actual.items()
        for other_id in f"{row['representative_id']},{row['linked_ids']}".strip(
            ","
        ).split(",")
    ]
    assert find_connected_components(actual, edges) == {
        n: row["component_id"] for n, row in actual.items()
    }


def test_empty_input(session):
    result = jaccard_join(documents(session, []))
    assert collect_rows(result.members) == collect_rows(result.links) == []
    assert collect_rows(count_links(documents(session, []), result.members)) == []
