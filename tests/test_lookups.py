"""Tests that use scan metrics to verify file pruning in stored profile and forest lookups."""

import pytest
from pyspark.sql import functions as F

from shelfgap.functions.dates import weekday_name
from shelfgap.operators.cascade.panel import prepare_panel
from shelfgap.operators.forest.model_input import select_model_input
from shelfgap.plans.cascade.history import (
    estimate_from_history,
    save_history,
    read_stored_profiles,
)
from shelfgap.plans.forest.saved_models import save_models, score_stockouts
from shelfgap.sources.lookups import read_lookup_table, write_lookup_table
from tests.helpers import BASE_MONDAY, content, make_feature_row, table

N_STORES = 200


def get_scan_row_counts(df, column):
    """Execute `df` and return the output row count of each Parquet scan that reads `column`."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif (
            node.nodeName().startswith("Scan parquet")
            and column in node.schema().names()
        ):
            counts.append(node.metrics().apply("numOutputRows").value())
    return counts


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Return a saved history path and its panel, with units sold equal to the ISO weekday."""
    series_df = spark.range(3 * N_STORES).selectExpr(
        "id DIV 3 AS store_num", "id % 3 AS sku"
    )
    attribute_exprs = "string(sku) AS style_id", "'1' AS size_id", "'1' AS color_id"
    displays_df = series_df.selectExpr(
        "*", f"DATE '{BASE_MONDAY}' AS pres_eff_date", *attribute_exprs
    )
    dates_expr = f"explode(sequence(DATE '{BASE_MONDAY}', DATE '{BASE_MONDAY}' + 13)) AS post_date"
    daily_df = (
        series_df.selectExpr(
            "*", dates_expr, "100L AS days_to_eol", "9L AS inv_oh_ut_qn"
        )
        .withColumn("sls_ut_qn", F.weekday("post_date").cast("long") + 1)
        .withColumn("dayofweek_nm", weekday_name("post_date"))
    )
    history_path = str(tmp_path_factory.mktemp("history"))
    save_history(daily_df, displays_df, history_path, rows_per_file=600)
    return history_path, prepare_panel(daily_df, displays_df)


def test_single_day_lookup_scans_only_matching_weekday_profiles(spark, chain):
    history_path, panel_df = chain
    wednesday_df = panel_df.filter("days_started = 2")
    n_stored = spark.read.parquet(f"{history_path}/profiles/rows").count()
    assert wednesday_df.select("store_num").distinct().count() == N_STORES
    assert get_scan_row_counts(
        read_stored_profiles(wednesday_df, history_path), "tier"
    ) == [n_stored / 7]
    estimates_df = estimate_from_history(wednesday_df, history_path).select(
        "method", "sls_ut_qn_pred"
    )
    assert content(estimates_df) == [("exact", 3)] * 3 * N_STORES


def test_single_store_and_weekday_lookup_scans_one_file(chain):
    history_path, panel_df = chain
    profiles_df = read_stored_profiles(
        panel_df.filter("days_started = 2 AND store_num = 70"), history_path
    )
    assert 0 < sum(get_scan_row_counts(profiles_df, "tier")) <= 600


def test_scoring_scans_only_required_model_files(spark, tmp_path):
    features = [make_feature_row(sku, n, "Inv") for sku in range(40) for n in range(2)]
    features = select_model_input(table(spark, "daily_features", features))
    save_models(features, str(tmp_path), models_per_file=2)
    (n_forests,) = get_scan_row_counts(
        score_stockouts(features.filter("sku = 3"), str(tmp_path)), "trees"
    )
    assert 1 <= n_forests <= 2


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_missing_key_lookup_scans_no_files(spark, tmp_path, n_rows):
    df = spark.range(n_rows).selectExpr("int(id DIV 500) AS half", "id")
    write_lookup_table(df, str(tmp_path), ["half", "id"], "half", maxRecordsPerFile=100)
    actual = content(
        read_lookup_table(str(tmp_path), spark.sql("SELECT 1 AS half, 707L AS id"))
    )
    assert ((1, 707) in actual) == bool(n_rows) and len(actual) <= 100
    assert (
        read_lookup_table(str(tmp_path), spark.sql("SELECT 1 half, 7L id")).inputFiles()
        == []
    )
