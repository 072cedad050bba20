"""Tests that Euler tour trie metrics match a brute-force traversal on synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfgap.llm.list_ranking import rank_list
from shelfgap.llm.prefix_trie import build_prefix_trie
from shelfgap.llm.queries import build_prefix_report
from tests.helpers import assert_column_values, assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
CONFLICTING_COLUMNS = ("node", "parent", "depth", "digest", "n_tokens", "block", "a.b")


def make_turns_df(session, rows):
    turns = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return session.createDataFrame(turns).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other"))
    )


def brute_force_prefix_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
            children[turns[:depth]] |= {turns[: depth + 1]} - {turns[:depth]}
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_tokens = (
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if conversations[conv_id] == node
        )
        yield {
            "conv_id": conv_ids[0],
            "depth": len(node),
            "parent_conv_id": ids_by_prefix[node[:-1]][0] if node else None,
            "n_convs": len(conv_ids),
            "n_children": len(children[node]),
            "n_leaves": sum(not children[prefix] for prefix in subtree),
            "saved_tokens": sum(saved_tokens),
            "ends_sha256": hashlib.sha256(terminal_ids.encode()).hexdigest(),
        }


def test_ranks_list_spanning_blocks_in_multiple_rounds(session):
    items = random.Random(0).sample(range(10**6), 600)
    links = {
        "item": items,
        "previous": [None, *items[:-1]],
        "block": [n % 9 for n in items],
    }
    ranked_df = rank_list(session.createDataFrame(pa.table(links)), block_items=100)
    assert dict(ranked_df.collect()) == {item: i + 1 for i, item in enumerate(items)}


@pytest.mark.parametrize("block_arcs, window_rows", [(65_536, 20_000), (150, 100)])
def test_matches_brute_force(session, monkeypatch, block_arcs, window_rows):
    monkeypatch.setattr("shelfgap.operators.ranking.MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(0)
    messages = [("user", "hi"), ("bot", "hi"), ("user", "né 東"), ("use", "rhi")]
    conversations = {
        n: tuple(rng.choices(messages, k=rng.randint(0, 6))) for n in range(-20, 150)
    }
    # Add a very deep conversation, a high-fan-out node, and duplicates with widely spaced IDs.
    conversations[200] = tuple(rng.choices(messages, k=700))
    conversations[201] = conversations[200][:650]
    conversations |= {300 + n: (messages[0], ("bot", str(n))) for n in range(120)}
    conversations |= dict.fromkeys(
        [2**63 - 1, 99_999, 5000, 900, -(2**63)], (messages[1], messages[0])
    )
    rows = [
        (n, 3 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    conv_ids_df = session.createDataFrame(pa.table({"conv_id": list(conversations)}))
    trie = build_prefix_trie(
        make_turns_df(session, rows), conv_ids_df, block_arcs=block_arcs
    )
    assert_same_rows(
        collect_rows(build_prefix_report(trie)),
        list(brute_force_prefix_trie(conversations)),
    )


def test_handles_nulls_ties_duplicates_and_long_text(session):
    long_text = "long text " * 10**6
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (1, 7, "a", "é"),
        (1, 7, "b", "é"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 2, "b", "é"),
        (2, 2, "a", "é"),
    ]
    rows += [(3, None, "", None), (3, None, "", None), (None, 0, "user", "lost")]
    nodes = collect_rows(build_prefix_trie(make_turns_df(session, rows)).nodes)
    assert_column_values(
        nodes,
        "conv_id depth n_convs n_leaves saved_tokens",
        *[(1, 0, 3, 2, 10**7 + 4), (1, 1, 3, 2, 10**7 + 4), (1, 2, 2, 1, 10**7 + 4)],
        *[(1, 3, 2, 1, 4), (1, 4, 2, 1, 2), (3, 2, 1, 1, 0)],
    )


def test_accepts_custom_token_count_column(session):
    turns_df = make_turns_df(session, [(n, 0, "user", "two words") for n in range(3)])
    trie = build_prefix_trie(turns_df, n_tokens=F.size(F.split("text", " ")))
    assert_column_values(
        collect_rows(trie.nodes), "depth n_tokens saved_tokens", (0, 0, 4), (1, 2, 4)
    )
    assert len({row["node"] for row in collect_rows(trie.ends)}) == 1


def test_empty_input(session):
    assert (
        collect_rows(build_prefix_report(build_prefix_trie(make_turns_df(session, []))))
        == []
    )
