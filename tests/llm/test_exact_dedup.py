"""Test that prefiltering does not change the results of exact deduplication."""

import hashlib
import re

import pytest

from shelfgap.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfgap.llm.repeat_filter import MAX_BLOCKS, RepeatFilter
from tests.helpers import assert_same_rows, group_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)

ROWS = [
    # Duplicate groups of every size around the point where a filter counter overflows.
    *(
        (100 * size + n, generate_text(size, 5))
        for size in range(1, 35)
        for n in range(size)
    ),
    *[(1, "a b"), (2, "a \t\n\v\f\rb"), (3, "ab"), (4, "\t\n\v\f\r ab"), (5, "A b")],
    *[(6, "a\N{NO-BREAK SPACE}b"), (7, "é é"), (7, "éé "), (7, "é  é"), (8, "é é")],
    *[
        (20, "long text " * 10**6),
        (21, "long text  " * 10**6),
        (22, "long text " * (10**6 - 1)),
    ],
    *EDGE_CASE_ROWS,
]


def brute_force_exact_dedup(rows):
    records = [
        {
            "doc_id": doc_id,
            "size": len(text or ""),
            "bare": re.sub(r"[ \t-\r]", "", text or ""),
        }
        for doc_id, text in rows
        if doc_id is not None
    ]
    for normalized_text, group in group_rows(records, "bare").items():
        doc_ids = {row["doc_id"] for row in group}
        keep_id = min(group, key=lambda row: (-row["size"], row["doc_id"]))["doc_id"]
        group_fields = {"keep_id": keep_id, "group_size": len(doc_ids)}
        group_fields["text_sha256"] = hashlib.sha256(
            normalized_text.encode()
        ).hexdigest()
        yield from (
            {"doc_id": doc_id, "kept": doc_id == keep_id, **group_fields}
            for doc_id in doc_ids
        )


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 3])
def test_matches_brute_force(session, max_blocks):
    actual = collect_rows(find_exact_duplicates(documents(session, ROWS), max_blocks))
    assert_same_rows(actual, list(brute_force_exact_dedup(ROWS)))
    keep_ids = {row["doc_id"]: row["keep_id"] for row in actual}
    assert [keep_ids[n] for n in (1, 4, 5, 6, 20, 22, 9001)] == [
        2,
        2,
        5,
        6,
        21,
        22,
        9004,
    ]


def test_drop_duplicates_keeps_expected_rows_and_all_columns(session):
    docs_df = documents(session, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    rows = collect_rows(deduplicated_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected_ids = [
        row["doc_id"] for row in brute_force_exact_dedup(ROWS) if row["kept"]
    ]
    assert sorted(row["doc_id"] for row in rows) == sorted(expected_ids)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert group_rows(rows, "doc_id")[7][0]["text"] == "é  é"


def test_unique_keys_bypass_shuffle_and_python_udfs(session, capsys):
    # A third of the rows share one key, and another 200 rows form duplicate pairs.
    key_expr = (
        "CASE WHEN id < 10000 THEN 0 WHEN id < 10200 THEN id DIV 2 ELSE id END AS key"
    )
    keys_df = session.range(30_000).selectExpr(key_expr)
    unique_df, candidates_df = RepeatFilter(keys_df, "key", 30_000).split(keys_df)
    assert unique_df.filter("key < 10200").count() == 0
    assert 10_200 <= candidates_df.count() == 30_000 - unique_df.count() < 10_500
    unique_df.explain()
    assert not re.search("partitioning|Python|Arrow", capsys.readouterr().out)


def test_empty_input(session):
    empty_df = documents(session, [])
    assert (
        collect_rows(find_exact_duplicates(empty_df))
        == collect_rows(drop_exact_duplicates(empty_df))
        == []
    )
