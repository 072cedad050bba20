"""The rule-based estimator's intermediate results, for inspection and as input to other jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.keys import series_key
from shelfgap.operators.cascade.imputation import estimate_by_cascade, impute_stockouts
from shelfgap.operators.cascade.panel import enrich_displays, prepare_panel
from shelfgap.operators.cascade.profiles import (
    PROFILE_KEYS,
    build_profile_table,
    with_rates,
)
from shelfgap.operators.cascade.states import (
    count_scope_quantities,
    stage_panel,
    build_stock_states,
    summarize_series,
    count_series_quantities,
)
from shelfgap.operators.posting_dates import parse_dates_via_lookup
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset


def load_displays(data: Dataset, *extra_cols: str) -> DataFrame:
    """Load the dataset's displays, including any ``extra_cols`` from the product master."""
    return enrich_displays(data.presentation_dates, data.sku_info, *extra_cols)


def load_panel(data: Dataset, *extra_cols: str) -> DataFrame:
    """Load the dataset's panel, including any ``extra_cols`` from the product master."""
    return prepare_panel(data.daily_stock, load_displays(data, *extra_cols))


def load_states(data: Dataset) -> DataFrame:
    """Load the dataset's cleaned panel with the stock state of each row."""
    return build_stock_states(load_panel(data))


def load_estimate(data: Dataset) -> DataFrame:
    """Compute the dataset's rule-based estimate, keeping the ID columns numeric."""
    return estimate_by_cascade(build_stock_states(stage_panel(load_panel(data))))


def load_stockouts(data: Dataset) -> DataFrame:
    """Compute only the stock-out rows of ``load_estimate``.

    The panel is scanned three times without being materialized, so its dates are resolved through
    a lookup instead of being parsed on every row.
    """
    panel = prepare_panel(parse_dates_via_lookup(data.daily_stock), load_displays(data))
    return impute_stockouts(build_stock_states(panel))


def panel_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day on display with corrected stock, SKU attributes and life-cycle stage."""
    return load_panel(Dataset(spark, data_dir))


def panel_stock_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rarely selling series and label each panel row as outlier, in stock or stock-out."""
    states = load_states(Dataset(spark, data_dir))
    return states.select(
        "post_date",
        "sku",
        "store_num",
        "dayofweek_nm",
        "style_id",
        "size_id",
        "color_id",
        "floorset",
        "inv_oh_ut_qn",
        "sls_ut_qn",
        "state",
        "first_sale_date",
        "max_units",
    )


def demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean units and sale probability per tier and group of comparable in-stock days."""
    profiles = with_rates(build_profile_table(load_states(Dataset(spark, data_dir))))
    metric_cols = (
        "n_rows",
        "stock_dates",
        "sale_dates",
        "mean_units",
        "sale_probability",
    )
    return profiles.select("tier", "store_num", *PROFILE_KEYS, *metric_cols)


def series_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, active flag, first sale date and cap of each series on display."""
    return summarize_series(load_panel(Dataset(spark, data_dir))).select(
        *SERIES_KEYS,
        series_key("sku", "store_num").alias("sku_str"),
        "n_rows",
        "sale_ct",
        "active",
        "outlier_rows",
        "stockout_rows",
        "first_sale_date",
        "max_units",
    )


def quantity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quantity sold, per store and overall. One seen once in a store is an outlier."""
    store_counts = count_scope_quantities(
        count_series_quantities(load_panel(Dataset(spark, data_dir)))
    )
    scope_expr = "stack(2, 'store', store_num, 'all', NULL) AS (scope, store_num)"
    counts = (
        store_counts.selectExpr(scope_expr, "sls_ut_qn", "n_rows")
        .groupBy("scope", "store_num", "sls_ut_qn")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    n_rows = F.col("n_rows")
    total_rows = F.sum(n_rows).over(Window.partitionBy("scope", "store_num"))
    return counts.withColumns({"share": n_rows / total_rows, "singleton": n_rows == 1})
