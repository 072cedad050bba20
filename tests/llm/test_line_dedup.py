"""Tests for the suffix array and line deduplication against brute-force implementations."""

import random
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest

from shelfgap.llm import suffix_array
from shelfgap.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from shelfgap.llm.suffix_array import (
    common_prefix_lengths,
    longest_previous_factors,
    rank_suffixes,
)
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    index_by_doc_id,
)

SEQUENCES = [random.Random(n).choices([3, 3, 3, 8], k=1 + n % 20) for n in range(60)]
SUFFIXES = {
    (n, pos): seq[pos:] for n, seq in enumerate(SEQUENCES) for pos in range(len(seq))
}


def make_symbols_df(session):
    rows = [
        {
            "doc_id": doc_id,
            "position": pos,
            "stop": pos + len(suffix),
            "symbol": suffix[0],
        }
        for (doc_id, pos), suffix in SUFFIXES.items()
    ]
    return session.createDataFrame(pa.Table.from_pylist(rows))


def test_suffix_ranks_and_lcp_match_brute_force(session):
    ranked_df, levels = rank_suffixes(make_symbols_df(session))
    ranked_suffixes = {
        (r["rank"], *SUFFIXES[r["doc_id"], r["position"]])
        for r in collect_rows(ranked_df)
    }
    sorted_suffixes = [entry[1:] for entry in sorted(ranked_suffixes)]
    assert sorted_suffixes == sorted(set(map(tuple, SUFFIXES.values())))
    lengths = [
        row["lcp"]
        for row in collect_rows(common_prefix_lengths(levels).orderBy("rank"))
    ]
    assert lengths == [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]


@pytest.mark.parametrize("block_bits", [2, 6])
def test_finds_longest_previous_factors_across_blocks(session, block_bits):
    actual = collect_rows(
        longest_previous_factors(make_symbols_df(session), block_bits)
    )
    actual = {(row["doc_id"], row["position"]): row for row in actual}
    for key, suffix in SUFFIXES.items():
        previous_matches = {
            (len(commonprefix([suffix, s])), k[0])
            for k, s in SUFFIXES.items()
            if k < key
        }
        max_length = max(previous_matches, default=[0])[0]
        assert actual.get(key, {"length": 0})["length"] == max_length
        assert (
            not max_length
            or (max_length, actual[key]["source_doc_id"]) in previous_matches
        )


@pytest.mark.parametrize("doc_id", ["id", "9999 - id"])
def test_group_size_is_bounded_for_interval_sorted_by_doc_id(
    session, monkeypatch, doc_id
):
    original_search_block = suffix_array._search_block

    def search_block_with_limit(block):
        if block.num_rows > 256:
            raise MemoryError(f"{block.num_rows} suffixes in one group")
        return original_search_block(block)

    monkeypatch.setattr(suffix_array, "_search_block", search_block_with_limit)
    columns = (
        "id AS rank",
        "IF(id = 0, 0, 3) AS lcp",
        f"{doc_id} AS doc_id",
        "0 AS position",
    )
    actual = collect_rows(
        suffix_array._search_intervals(session.range(10_000).selectExpr(*columns), 8)
    )
    lengths = {row["doc_id"]: row["length"] for row in actual}
    assert lengths == {0: 0} | dict.fromkeys(range(1, 10_000), 3)
    assert all(row["source_doc_id"] < row["doc_id"] for row in actual if row["length"])


def brute_force_line_dedup(texts, min_chars):
    seen, result = defaultdict(list), {}
    for doc_id, text in texts.items():
        lines = text.split("\n")
        line_numbers = [
            line_number
            for line_number, line in enumerate(lines)
            if line.encode().strip()
        ]
        nonblank_lines, removed = [
            lines[line_number] for line_number in line_numbers
        ], set()
        for pos, line in enumerate(nonblank_lines):
            runs = (
                commonprefix([nonblank_lines[pos:], source_lines[start:]])
                for source_lines, start in seen[line]
            )
            longest_run = max(runs, key=len, default=[])
            if sum(map(len, longest_run)) >= min_chars:
                removed |= set(
                    range(
                        line_numbers[pos], line_numbers[pos + len(longest_run) - 1] + 1
                    )
                )
            seen[line].append((nonblank_lines, pos))
        retained_lines = [
            line for line_number, line in enumerate(lines) if line_number not in removed
        ]
        result[doc_id] = "\n".join(retained_lines), len(removed)
    return result


def test_line_dedup_matches_brute_force(session):
    long_line = "A line that is long enough to go all by itself."
    line_pool = ["}", "b" * 12, "c" * 25, ""]
    random_docs = [
        random.Random(n).choices([*line_pool, str(n)], k=n % 25) for n in range(90)
    ]
    rows = [
        (1, f"first\n{long_line}\nYes."),
        (2, f"second\n{long_line}\n\nYes.\nown\nYes."),
        (3, "\n".join([long_line] * 9)),
        (4, f"{long_line}\n \t\v\f\r\nYes.\n\u00a0\n"),
        *enumerate(map("\n".join, random_docs), 10),
        *EDGE_CASE_ROWS,
    ]
    actual = index_by_doc_id(remove_repeated_lines(documents(session, rows)))
    expected = brute_force_line_dedup(get_texts_by_id(rows), min_chars=1)
    assert {
        n: (row["text"] or "", row["n_removed"]) for n, row in actual.items()
    } == expected

    actual = index_by_doc_id(
        remove_repeated_lines(documents(session, rows), min_chars=40)
    )
    expected = brute_force_line_dedup(get_texts_by_id(rows), min_chars=40)
    assert {
        n: (row["text"] or "", row["n_removed"]) for n, row in actual.items()
    } == expected
    assert actual[1]["text"] == rows[0][1]
    assert [actual[n]["text"] for n in (2, 3, 9001)] == ["second\nown\nYes.", "", None]
    assert [actual[n]["n_lines"] for n in (2, 4, 9001, 9002)] == [6, 5, 0, 0]
    assert actual[2]["spans"] == [{"start": 1, "stop": 4}]
    assert actual[2]["original"]["spans"] == "spans"


def test_keeps_short_footer_only_in_first_document(session):
    docs_df = documents(session, [(n, f"page {n}\nShare this") for n in range(50)])
    actual = {
        n: row["text"]
        for n, row in index_by_doc_id(remove_repeated_lines(docs_df)).items()
    }
    assert actual == {0: "page 0\nShare this"} | {n: f"page {n}" for n in range(1, 50)}


def test_runs_are_maximal_and_include_source_doc_id(session):
    docs_df = documents(
        session, [(1, "a\nb\nc\nd"), (2, "x\na\n\nb\nc\ny\nd"), (3, "a\nb\nc\nd")]
    )
    runs = collect_rows(
        find_repeated_runs(docs_df, min_chars=1, min_lines=2).orderBy("doc_id")
    )
    assert [tuple(run.values()) for run in runs] == [
        (2, 1, 5, 3, 3, 1),
        (3, 0, 4, 4, 4, 1),
    ]
    stats_df = remove_repeated_lines(docs_df).select("doc_id", "n_runs", "longest_run")
    assert sorted(stats_df.collect()) == [(1, 0, 0), (2, 2, 3), (3, 1, 4)]


def test_empty_input(session):
    assert collect_rows(remove_repeated_lines(documents(session, []))) == []
