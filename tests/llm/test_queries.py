"""Tests for queries on a realistic corpus against reference SQL, tokenizers or held-out labels."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pytest

from shelfgap.llm import queries
from shelfgap.sql_statements import load_statement
from tests.helpers import assert_same_rows, group_rows, select_columns, collect_rows
from tests.llm.test_line_dedup import brute_force_line_dedup as deduplicate_lines
from tests.llm.test_tokens import library

QUERIES_WITH_SQL = (
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.deduplicated_substrings,
    queries.quality_rule_verdicts,
    queries.spelling_variants,
    queries.conversation_prefixes,
    queries.exact_duplicates,
)
QUERIES_WITHOUT_SQL = (
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.document_licenses,
    queries.packed_pieces,
    queries.document_token_counts,
)


@pytest.fixture(scope="module")
def result(spark, corpus_dir):
    def run_query(query):
        return collect_rows(query(spark.newSession(), corpus_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(run_query, query)
            for query in QUERIES_WITHOUT_SQL + QUERIES_WITH_SQL
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def database(corpus_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "labels", "conversations"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_reference_sql(result, database, query):
    expected = database.sql(load_statement(query.__name__)).to_arrow_table()
    assert result(query)[0].keys() - expected.column_names <= {"linked_ids"}
    assert_same_rows(
        select_columns(result(query), *expected.column_names), collect_rows(expected)
    )


@pytest.mark.parametrize(
    "query, label, fold, n_folds, least_recall",
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.6),
        (queries.quality_scores, "quality", 0, 5, 0.98),
    ],
)
def test_held_out_precision_and_recall(
    result, database, texts, query, label, fold, n_folds, least_recall
):
    labels = dict(database.sql(f"SELECT doc_id, {label} FROM labels").fetchall())
    rows = result(query)
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == fold
        )
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = [row for row in rows if row["held_out"]]
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 1] >= least_recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_toxicity_precision_and_recall_on_larger_corpus(spark, corpus_dir):
    large_corpus_dir = Path(corpus_dir).with_name("sf0.1")
    scores_df = queries.toxicity_scores(
        spark.newSession(), str(large_corpus_dir)
    ).filter("held_out")
    labels = dict(
        duckdb.sql(
            f"SELECT doc_id, toxic FROM '{large_corpus_dir}/labels.parquet'"
        ).fetchall()
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in collect_rows(scores_df)
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_invariant_to_held_out_labels_row_order_and_partitioning(
    spark, result, database, tmp_path, query
):
    held_out_ids = [row["doc_id"] for row in result(query) if row["held_out"]]
    flip_exprs = (
        f"if(doc_id IN {held_out_ids}, 1 - {label}, {label}) AS {label}"
        for label in ("toxic", "quality")
    )
    for name, columns in {
        "documents": "*",
        "labels": f"doc_id, {', '.join(flip_exprs)}",
    }.items():
        shuffled = database.sql(f"SELECT {columns} FROM {name} ORDER BY hash(doc_id)")
        shuffled.write_parquet(f"{tmp_path}/{name}.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(collect_rows(query(session, str(tmp_path))), result(query))


def test_quality_rules_agree_with_labels(result, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    eligible_rows = [
        row for row in result(queries.quality_rule_verdicts) if not row["base_failed"]
    ]
    label_matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in eligible_rows
        if row["doc_id"] in labels
    ]
    assert np.mean(label_matches) > 0.99


def test_detects_licenses_in_documents_with_notices(result, texts):
    actual = {
        row["doc_id"]: row["license_ids"] for row in result(queries.document_licenses)
    }
    markers = {
        "Apache": "Apache",
        "BY-NC": "BY-NC",
        "GNU": "GPL",
        "MIT Li": "MIT",
        "reserved": "Ref",
    }
    for marker, id_fragment in markers.items():
        expected = [doc_id for doc_id, text in texts.items() if marker in text]
        assert (
            [doc_id for doc_id in texts if id_fragment in actual[doc_id]]
            == expected
            != []
        )


def test_line_dedup_matches_brute_force(result, texts):
    actual = {
        r["doc_id"]: (r["text"], r["n_removed"])
        for r in result(queries.deduplicated_lines)
    }
    assert actual == deduplicate_lines(texts, min_chars=1)


def test_token_counts_match_reference_tokenizer(result, texts):
    counts = {
        n: len(library(queries.COUNTING_TOKENIZER)(text)) for n, text in texts.items()
    }
    expected = [
        (n, len(texts[n].encode()), count, count > 4096) for n, count in counts.items()
    ]
    assert (
        sorted(tuple(row.values()) for row in result(queries.document_token_counts))
        == expected
    )


def test_chunks_match_reference_tokenizer_and_pack_efficiently(result, texts):
    rows = result(queries.packed_pieces)
    expected = set()
    for doc_id, text in texts.items():
        token_ids = np.array([*library(queries.PACKING_TOKENIZER)(text), 0], "<u4")
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.add((doc_id, start // 2048, start, len(chunk), zlib.crc32(chunk)))
    assert (
        group_rows(rows, "doc_id", "piece", "start", "length", "ids_crc32").keys()
        == expected
    )
    assert (
        len(group_rows(rows, "sequence_id"))
        <= 1.01 * sum(row["length"] for row in rows) / 2048
    )
