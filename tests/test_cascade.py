"""Tests for the rule-based estimator and its jobs, using a hand-computed example."""

import logging
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from shelfgap.functions.dates import WEEKDAYS
from shelfgap.operators.cascade.panel import LifeCycle, assign_floorset, enrich_displays
from shelfgap.operators.date_spellings import AmbiguousDateFormatError
from shelfgap.plans.cascade.job import InputFormat, run_cascade
from shelfgap.plans.cascade.refresh import refresh_estimate, write_estimate
from shelfgap.plans.cascade.restatements import NightlyTables
from shelfgap.schemas import SchemaMismatch
from tests.helpers import (
    assert_same_rows,
    crash_before_publishing,
    make_daily_row,
    day,
    select_columns,
    collect_rows,
    table,
    write_data_dir,
)
from tests.worked_example import WORKED_EXAMPLE, build_example_tables

DAILY_HEADER = "SKU,Post_Date,store_num,DAYOFWEEK_NM,DEPT_STORE_GRADE,days_to_EOL,note,INV_OH_UT_QN"


def run_example(
    spark,
    base_dir,
    rows=WORKED_EXAMPLE,
    units_header="SLS_UT_QN",
    start="1/2/2023",
    **options,
):
    files = {
        "daily": [f"{DAILY_HEADER},{units_header}"]
        + [
            f"{sku},{day(n):%Y/%m/%d},1,{WEEKDAYS[n % 7]},A,{100 - n}.0,x,{stock},{units}"
            for sku, n, stock, units, _ in rows
        ],
        "skus": [
            "sku,STYLE_ID,COLOR_ID,size_id",
            "1,1,1,1",
            "2,1,2,1",
            "3,1,1,2",
            "4,2,1,1",
        ],
        "dates": ["sku,store_num,PRES_EFF_DATE,PRES_DISC_DATE"]
        + [f"{sku},1,{start}," for sku in (1, 2, 3, 4)],
    }
    for name, lines in files.items():
        (base_dir / name).write_text("\r\n".join(lines))
    paths = [str(base_dir / name) for name in (*files, "estimate")]
    return collect_rows(run_cascade(spark, *paths, **options))


def test_worked_example(spark, tmp_path):
    columns = ("sku_str", "post_date", "method", "sls_ut_qn_pred", "probability")
    expected = [
        dict(zip(columns, (f"{sku}-1", day(n), *outcome)))
        for sku, n, _, _, outcome in WORKED_EXAMPLE
        if outcome
    ]
    assert_same_rows(select_columns(run_example(spark, tmp_path), *columns), expected)
    assert spark.read.parquet(str(tmp_path / "estimate")).count() == len(expected)


def test_uniform_rounding_applies_to_the_style_tier(spark, tmp_path):
    rows = run_example(spark, tmp_path, uniform_rounding=True)
    assert [row["sls_ut_qn_pred"] for row in rows if row["method"] == "style"] == [1]


def test_custom_date_formats_and_fractional_units(spark, tmp_path):
    # Every quantity occurs twice, so none is an outlier.
    sales = [(1, 0, 0, 0.75), (1, 7, 3, 0.75), (1, 14, 0, 0)]
    sales += [(4, 0, 3, 1.5), (4, 7, 3, 1.5), (4, 14, 0, 0)]
    input_format = InputFormat(
        date_formats=["yyyyMMdd", "yyyy-MM-dd HH:mm:ss"], fractional_units=True
    )
    rows = [(*row, None) for row in sales]
    actual = run_example(
        spark, tmp_path, rows, start="2023-01-02 00:00:00", exports=input_format
    )
    actual.sort(key=lambda row: (row["sku"], row["post_date"]))
    assert [row["inv_oh_ut_qn"] for row in actual] == [0.75, 3, 0, 3, 3, 0]
    assert [row["method"] for row in actual] == ["observed", "observed", "exact"] * 2
    # The means are rounded to 1 and 2, capped at 0.75 and 1.5, and only then truncated to integers.
    assert [row["sls_ut_qn_pred"] for row in actual] == [0, 0, 0, 1, 1, 1]
    assert actual[2]["probability"] == 1


def test_unparseable_display_dates_are_logged(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "shelfgap"):
        assert run_example(spark, tmp_path, start="2023-01-02 00:00:00") == []
    assert "4 of 4 display dates are unreadable" in caplog.text
    assert "No display has a readable start" in caplog.text


def test_date_format_is_inferred_unless_ambiguous(spark, tmp_path):
    actual = run_example(
        spark, tmp_path, start="2 Jan 2023", exports=InputFormat(infer_dates=True)
    )
    assert sorted(row["method"] for row in actual) == sorted(
        r[4][0] for r in WORKED_EXAMPLE if r[4]
    )
    with pytest.raises(AmbiguousDateFormatError):
        run_example(
            spark, tmp_path, start="1/2/2023", exports=InputFormat(infer_dates=True)
        )


def test_nightly_run_can_be_retried_after_any_table_write_fails(
    spark, tmp_path, monkeypatch
):
    inputs = {
        name: table(spark, name, rows) for name, rows in build_example_tables().items()
    }
    displays_df = enrich_displays(inputs["presentation_dates"], inputs["sku_info"])
    tables = NightlyTables(spark, str(tmp_path))
    lines_df = inputs["daily_csv_lines"]
    tables.start(inputs["daily_stock"], displays_df)

    for failing_table in (tables.daily, tables.changes, tables.estimate):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            crash_before_publishing(patch, failing_table.path)
            tables.restate(lines_df, displays_df, 1)
    with pytest.raises(ValueError, match="Delivery 1 stopped midway"):
        tables.restate(lines_df, displays_df, 2)
    for _ in range(2):
        changes_df = tables.restate(lines_df, displays_df, 1).orderBy("sku")
        assert [row.action for row in changes_df.collect()] == [
            "updated",
            "inserted",
            "kept",
        ]
    assert [row.reason for row in tables.quarantine.read().collect()] == ["bad_shape"]
    assert (
        tables.estimate.read().filter("refreshed").count()
        == tables.estimate.read().count()
        == 21
    )


def test_missing_column_fails_job(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="sls_ut_qn"):
        run_example(spark, tmp_path, units_header="SALES")


@pytest.mark.parametrize(
    "units, message",
    [("", "units sold. is null for store 1, SKU 9"), ("2 pcs", "not a number: 2 pcs")],
)
def test_invalid_units_fail_job(spark, tmp_path, units, message):
    with pytest.raises(PySparkException, match=message):
        run_example(spark, tmp_path, [*WORKED_EXAMPLE, (9, 0, 1, units, None)])
    assert not (tmp_path / "estimate").exists()


def test_null_units_in_parquet_input_fail_job(spark, tmp_path):
    tables = build_example_tables()
    tables["daily_stock"].append(make_daily_row(0, 1, None, sku=9))
    data_dir = write_data_dir(tmp_path, **tables)
    input_paths = [f"{data_dir}/{name}.parquet" for name in list(tables)[:3]]
    with pytest.raises(
        PySparkException, match="units sold. is null for store 1, SKU 9"
    ):
        run_cascade(
            spark, *input_paths, f"{data_dir}/estimate", exports=InputFormat("parquet")
        )


def test_floorset_boundaries(spark):
    cases = [
        (21, 31, "Newness"),
        (22, 31, "Carryover"),
        (0, 30, "EOL"),
        (22, None, "Newness"),
        (23, None, ""),
    ]
    days_df = spark.createDataFrame(
        cases, "days_started long, days_to_eol long, expected string"
    )
    assert [row.floorset for row in assign_floorset(days_df).collect()] == [
        c[2] for c in cases
    ]
    assert (
        assign_floorset(days_df, LifeCycle(newness_days=7)).first().floorset
        == "Carryover"
    )


def test_refresh_overwrites_only_affected_stores_even_with_empty_result(
    spark, tmp_path
):
    cutoff = datetime(2023, 2, 1)

    def make_sale(store, day_offset, stock, units, loaded_at=datetime(2023, 1, 20)):
        values = {"inv_oh_ut_qn": stock, "sls_ut_qn": units, "loaded_at": loaded_at}
        return {
            "post_date": f"{day(day_offset):%Y/%m/%d}",
            "sku": 1,
            "store_num": store,
            **values,
        }

    # Store 2 has null stock, so its rows are kept only while their quantities are outliers.
    initial_rows = [
        make_sale(1, 0, 5, 1),
        make_sale(1, 1, 5, 1),
        make_sale(2, 0, None, 1),
        make_sale(2, 1, None, 2),
    ]
    new_rows = [make_sale(2, 2, None, 1, cutoff), make_sale(2, 3, None, 2, cutoff)]
    new_rows += [make_sale(3, n, 5, 1, cutoff) for n in (0, 1)]
    periods = [
        {"sku": 1, "store_num": store, "pres_eff_date": "2023-1-2"}
        for store in (1, 2, 3)
    ]
    displays_df = enrich_displays(
        table(spark, "presentation_dates", periods), table(spark, "sku_info", [])
    )

    estimate_table = write_estimate(
        table(spark, "daily_stock", initial_rows), displays_df, str(tmp_path)
    )
    assert sorted(row["store_num"] for row in collect_rows(estimate_table.read())) == [
        "1",
        "1",
        "2",
        "2",
    ]
    for _ in range(2):
        refresh_estimate(
            table(spark, "daily_stock", initial_rows + new_rows),
            displays_df,
            str(tmp_path),
            cutoff,
        )
        actual = sorted(
            (row["store_num"], row["refreshed"])
            for row in collect_rows(estimate_table.read())
        )
        assert actual == [("1", False)] * 2 + [("3", True)] * 2
