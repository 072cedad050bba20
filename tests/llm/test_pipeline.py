"""Tests that each pipeline stage removes exactly the test data it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfgap.sources.scratch import stage
from tests.helpers import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    documents,
    replace_words,
    generate_text,
    very_long_text,
)

# The toxic term and the benchmark item are synthetic.
INSULT, ITEM = "grobnak", generate_text(500, 30)
FOOTER = "This footer stands under more than one page."
ROWS = [
    (1, f"{generate_text(1, 200)}\n{FOOTER}"),
    (2, f"{generate_text(2, 80)}\n{FOOTER}"),
    (3, f"{generate_text(3, 80)} {INSULT}"),
    (4, f"{generate_text(1, 200)}\n{FOOTER}"),
    (5, replace_words(generate_text(1, 200), 100)),
    (6, f"{generate_text(6, 80)} {ITEM}"),
    (7, generate_text(3, 80)),
    # A near-duplicate with the same line breaks, so line dedup leaves only the edited line.
    (8, generate_text(1, 200).replace(" ", " edited ", 1)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    doc_ids = list(range(100, 300))
    texts = [f"{generate_text(n, 30)} {INSULT * (n % 10 == 0)}" for n in doc_ids]
    tables = {
        "documents": {
            "doc_id": doc_ids + [n for n, _ in ROWS],
            "text": texts + [t for _, t in ROWS],
        },
        "labels": {"doc_id": doc_ids, "toxic": [int(n % 10 == 0) for n in doc_ids]},
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def iter_stage_outputs(session, docs_df, corpus_dir):
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(session, docs_df, corpus_dir), "test")
        yield docs_df


def test_each_stage_produces_expected_output(session, folder):
    docs_df = documents(session, ROWS + EDGE_CASE_ROWS)
    *filtered_dfs, packed_df = iter_stage_outputs(session, docs_df, folder)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    rows_by_stage = [
        {row["doc_id"]: row for row in collect_rows(df)} for df in filtered_dfs
    ]
    input_ids = get_texts_by_id(ROWS + EDGE_CASE_ROWS).keys()
    assert [input_ids - rows.keys() for rows in rows_by_stage] == [
        {3},
        {3, 4, 2**63 - 1},
        {3, 4, 2**63 - 1, 5, 8},
        {3, 4, 2**63 - 1, 5, 8, 6},
    ]
    assert [df.count() for df in filtered_dfs] == [
        len(ROWS + EDGE_CASE_ROWS) - 1,
        *map(len, rows_by_stage[1:]),
    ]

    final_rows = rows_by_stage[-1]
    assert (final_rows[1]["text"], final_rows[7]["text"]) == (
        ROWS[0][1],
        generate_text(3, 80),
    )
    assert (final_rows[2]["text"], final_rows[2]["n_chars"]) == (
        generate_text(2, 80),
        len(generate_text(2, 80)),
    )
    assert [final_rows[n]["text"] for n in (9001, 9002, 9010)] == [
        None,
        "",
        "the text that sorts last",
    ]
    assert all(
        row[name] == name for row in final_rows.values() for name in CONFLICTING_COLUMNS
    )
    lengths = {row["doc_id"]: row["length"] for row in collect_rows(packed_df)}
    assert lengths.keys() == final_rows.keys() and lengths[9001] == 1


def test_removes_repeated_footer_and_drops_footer_only_document(session, folder):
    rows = [*((n, f"page {n}\nShare this") for n in range(50)), (50, "Share this")]
    actual = collect_rows(
        corpus_pipeline.drop_repeated_lines(session, documents(session, rows), folder)
    )
    expected = {0: "page 0\nShare this"} | {n: f"page {n}" for n in range(1, 50)}
    assert {row["doc_id"]: row["text"] for row in actual} == expected


def test_near_dedup_uses_input_text_when_ids_overlap_stored_corpus(session, folder):
    docs_df = documents(
        session,
        [
            (1, generate_text(11, 90)),
            (4, generate_text(14, 90)),
            (8, replace_words(generate_text(11, 90))),
        ],
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(session, docs_df, folder)
    assert sorted(row["doc_id"] for row in collect_rows(deduplicated_df)) == [1, 4]


def test_stages_process_long_text_without_truncation(session, folder):
    long_text = very_long_text()
    rows = list(
        enumerate(
            [
                FOOTER,
                f"{long_text}\n{FOOTER}",
                f"{long_text} {INSULT}",
                replace_words(long_text, 0),
            ],
            20,
        )
    )
    *filtered_dfs, packed_df = iter_stage_outputs(
        session, documents(session, rows), folder
    )
    lengths_by_stage = [
        dict(df.selectExpr("doc_id", "length(text)").collect()) for df in filtered_dfs
    ]
    assert [sorted(lengths) for lengths in lengths_by_stage] == [[20, 21, 23]] * 2 + [
        [20, 21]
    ] * 2
    assert lengths_by_stage[-1][21] == len(long_text)
    assert packed_df.filter("doc_id = 21").groupBy().sum("length").first()[0] > len(
        long_text.split()
    )


def test_empty_input(session, folder):
    assert [
        df.count() for df in iter_stage_outputs(session, documents(session, []), folder)
    ] == [0] * 5


def test_pipeline_end_to_end(session, folder):
    packed_ids = {
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(session, folder))
    }
    assert packed_ids == {1, 2, 7} | {n for n in range(100, 300) if n % 10}
