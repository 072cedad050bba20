"""End-to-end tests of the corpus commands, from CLI arguments to written output."""

import json

import pyarrow.parquet as pq
import pytest

from shelfgap.llm.cli import main
from tests.llm.corpora import generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path``.

    Any records passed to it are first written to ``@/in`` as JSON lines.
    """

    def run_command(command, *records):
        if records:
            (tmp_path / "in").write_text("\n".join(map(json.dumps, records)))
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])

    return run_command


@pytest.fixture
def stored(tmp_path):
    def read_output(folder, *columns):
        rows = pq.read_table(tmp_path / folder, columns=list(columns)).to_pylist()
        return sorted(tuple(row.values()) for row in rows)

    return read_output


def make_doc_rows(*texts):
    return [
        {"doc_id": n, "text": text, "source": f"s{n}"} for n, text in enumerate(texts)
    ]


def test_exact_dedup_preserves_columns_for_downstream_query(run, stored):
    command = "exact-dedup --documents @/in --format json"
    run(f"{command} --output @/documents.parquet", *make_doc_rows("ab", "a b", None))
    assert stored("documents.parquet", "doc_id", "source") == [(1, "s1"), (2, "s2")]
    run(f"{command} --report --output @/report")
    assert stored("report", "doc_id", "keep_id") == [(0, 1), (1, 1), (2, 2)]
    run("query exact_duplicates --data @ --output @/left")
    assert stored("left", "doc_id", "group_size") == [(1, 1), (2, 1)]


def test_policy_command_evaluates_saved_ledger(run, stored):
    ellipsis_text = generate_text(2, 120).replace("\n", "...\n")
    doc_rows = make_doc_rows(generate_text(1, 120), ellipsis_text, "too short")
    run("ledger --documents @/in --format json --output @/ledger", *doc_rows)
    run("policy --ledger @/ledger --output @/out")
    assert stored("out/verdicts", "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    assert (False, True, 1) in stored(
        "out/changes", "kept_before", "kept_after", "n_docs"
    )
    ablation = stored("out/ablation", "n_failed", "rule", "n_regained")
    assert ablation[-2:] == [(1, "too_few_words", 1), (1, "trailing_off", 0)]


def test_spellings(run, stored):
    options = "--min-length 4 --min-count 1 --output @/out"
    run(
        f"spellings --documents @/in --format json {options}",
        *make_doc_rows("Shelf shelf, shef"),
    )
    assert stored("out", "word", "root", "n") == [
        ("shef", "shelf", 1),
        ("shelf", "shelf", 2),
    ]


def test_prefixes(run, stored):
    # The chat turns are synthetic.
    turns = [
        {"conv_id": n, "turn": 0, "role": "user", "text": "hello"} for n in range(3)
    ]
    run("prefixes --turns @/in --format json --output @/out", *turns)
    assert stored("out/nodes", "depth", "n_convs", "saved_tokens") == [
        (0, 3, 10),
        (1, 3, 10),
    ]
    assert stored("out/ends", "conv_id") == [(0,), (1,), (2,)]


def test_missing_column_fails_before_writing_output(run, tmp_path):
    with pytest.raises(SystemExit, match="lacks the required column.*text"):
        run(
            "ledger --documents @/in --format json --output @/out",
            {"doc_id": 1, "body": "x"},
        )
    assert not (tmp_path / "out").exists()
