"""Tests that each query matches its reference SQL statement, where one exists."""

import pytest

from shelfgap.catalog import QUERIES
from shelfgap.sql_statements import has_statement, load_statement
from tests.helpers import assert_same_rows, collect_rows, run_sql

QUERIES_USED = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_USED)
def test_query_matches_reference_sql(data, name):
    expected = run_sql(data.path, load_statement(name))
    actual = data.result(name)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_edge_case_tables_cover_every_branch(awkward):
    def distinct_values(name, column):
        return {row[column] for row in awkward.rows(name)}

    assert all(
        awkward.start(QUERIES_USED).result(name).num_rows for name in QUERIES_USED
    )
    assert len(distinct_values("cascade_row_accounting", "outcome")) == 13
    assert len(distinct_values("daily_csv_ingest", "status")) == 7
    assert len(distinct_values("daily_drop_merge", "action")) == 4
    assert 0 not in distinct_values("cascade_input_validation", "n_bad")
