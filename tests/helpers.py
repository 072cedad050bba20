"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfgap import schemas
from shelfgap.functions.dates import WEEKDAYS
from shelfgap.sources.folders import Folder
from shelfgap.sql_statements import expand_statement_refs

SCHEMAS = {
    "daily_stock": schemas.DAILY_STOCK,
    "sku_info": schemas.SKU_INFO,
    "presentation_dates": schemas.PRESENTATION_DATES,
    "daily_features": schemas.DAILY_FEATURES,
    "stock_flags": schemas.STOCK_FLAGS,
    "daily_csv_lines": schemas.DAILY_CSV_LINES,
    "selling_prices": schemas.SELLING_PRICES,
}

BASE_MONDAY = date(2023, 1, 2)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``BASE_MONDAY``."""
    return BASE_MONDAY + timedelta(offset)


def make_feature_row(
    sku: int, offset: int, flag: str | None, units: int = 0, **overrides
) -> dict:
    """Build a ``daily_features`` or ``stock_flags`` row for store 1 with constant features."""
    return {
        "post_date": day(offset),
        "sku": sku,
        "store_num": 1,
        "product_key": f"1-{sku}",
        "dayofweek_nm": WEEKDAYS[offset % 7],
        "department_id": 1,
        "ooo_flag": flag,
        "sls_ut_qn": units,
        "department_inventory": 50.0,
        "style_sales": 4.0,
        "dpt_grade_class_si": 1.0,
        **overrides,
    }


def make_daily_row(
    offset: int, stock: int | None, units: int | None, hour: int = 1, **overrides
) -> dict:
    """Build a daily export row for SKU 1 in store 1, loaded at ``hour`` on a fixed date."""
    return {
        **make_feature_row(1, offset, None, units),
        "post_date": f"{day(offset):%Y/%m/%d}",
        "inv_oh_ut_qn": stock,
        "loaded_at": datetime(2023, 6, 1, hour),
        **overrides,
    }


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for the named input table, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_table(path: Path, name: str, rows: list[dict]) -> str:
    """Write rows of an input table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)
    return str(path)


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data folder. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a data folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(expand_statement_refs(sql)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts, converting map columns to dicts."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return arrow_table.to_pylist(maps_as_pydicts="strict")


def content(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=repr)


def read_data_files(folder: Path, pattern: str = "*.parquet") -> dict[Path, bytes]:
    """Recursively read the data files in a folder and return their contents by path."""
    return {path: path.read_bytes() for path in folder.rglob(pattern)}


def crash_before_publishing(monkeypatch: pytest.MonkeyPatch, path: str) -> None:
    """Make writes to the table at ``path`` fail after staging their files, before the commit."""
    original_draft_of = Folder.draft_of

    @contextmanager
    def failing_draft_of(folder: Folder, name: str) -> Iterator[str]:
        with original_draft_of(folder, name) as staging_path:
            yield staging_path
            if folder.path == path and not name.startswith("_"):
                raise OSError("stopped before the rename")

    monkeypatch.setattr(Folder, "draft_of", failing_draft_of)


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Return the rows with only the given columns."""
    return [{name: row[name] for name in columns} for row in rows]


def group_rows(rows: Iterable[dict], *columns: str) -> dict:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*columns)(row)].append(row)
    return groups


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def assert_column_values(actual: list[dict], columns: str, *expected: tuple) -> None:
    """Assert that the named columns hold the expected values, with dates as ``day`` offsets."""

    def date_to_offset(value):
        return (value - BASE_MONDAY).days if isinstance(value, date) else value

    actual_rows = [
        {name: date_to_offset(row[name]) for name in columns.split()} for row in actual
    ]
    assert_same_rows(
        actual_rows, [dict(zip(columns.split(), row, strict=True)) for row in expected]
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.8g}" for value in values if isinstance(value, float)
    ]


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
