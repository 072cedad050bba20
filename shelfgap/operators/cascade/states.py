"""Panel cleaning: filter to active series and classify outlier and stock-out rows.

Series statistics come from an aggregate with one row per series and quantity sold, a small fraction
of the panel, and are joined to the daily rows once. Daily rows are never partitioned by store alone.

``scope`` lists the columns within which outliers are detected and profiles are aggregated. It is
the store, and may be narrowed by SKU attributes such as class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.functions.stock import (
    has_net_sales,
    is_in_stock_by_units,
    is_stockout_by_units,
)
from shelfgap.operators.joins import join_back
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.scratch import hint_broadcast_or_shuffle_hash, stage

STORE_SCOPE = ("store_num",)
MIN_SALE_ROWS = 2

OUTLIER = "outlier"
IN_STOCK = "in_stock"
STOCKOUT = "stockout"
NEITHER = "neither"


def count_series_quantities(
    panel: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    min_sale_rows: int = MIN_SALE_ROWS,
) -> DataFrame:
    """Count rows per series and quantity sold.

    ``sale_ct`` is the number of rows with sales in the whole series. The series is ``active`` if
    that is at least ``min_sale_rows``.
    """
    quantity_counts = panel.groupBy(*scope, "sku", "sls_ut_qn").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_in_stock_by_units()).alias("in_stock_rows"),
        F.count_if(is_stockout_by_units()).alias("stockout_rows"),
        F.min("post_date").alias("first_date"),
    )
    sale_count = sum_if(has_net_sales(), "n_rows").over(
        Window.partitionBy("sku", "store_num")
    )
    with_sale_count = quantity_counts.withColumn("sale_ct", sale_count)
    return with_sale_count.withColumn("active", F.col("sale_ct") >= min_sale_rows)


def count_scope_quantities(
    quantity_counts: DataFrame, scope: Sequence[str] = STORE_SCOPE
) -> DataFrame:
    """Count the rows of active series per scope and quantity sold."""
    return (
        quantity_counts.filter("active")
        .groupBy(*scope, "sls_ut_qn")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def flag_singleton_outliers(
    quantity_counts: DataFrame, scope: Sequence[str] = STORE_SCOPE
) -> DataFrame:
    """Add ``outlier``, true if the quantity occurs exactly once among the scope's active series."""
    join_keys = [*scope, "sls_ut_qn"]
    singletons = count_scope_quantities(quantity_counts, scope).filter(
        F.col("n_rows") == 1
    )
    flagged = join_back(
        quantity_counts,
        singletons.select(*join_keys, F.lit(True).alias("outlier")),
        join_keys,
    )
    return flagged.withColumn("outlier", F.col("active") & F.col("outlier").isNotNull())


def summarize_series(
    panel: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    min_sale_rows: int = MIN_SALE_ROWS,
) -> DataFrame:
    """Return one row per series with the statistics the estimator needs.

    ``first_sale_date`` and ``max_units``, the cap on estimates, exclude outliers and are null for
    inactive series. ``observed_rows`` and ``observed_units`` cover the rows that the estimate
    passes through unchanged: outliers and in-stock rows.
    """
    quantity_counts = stage(
        count_series_quantities(panel, scope, min_sale_rows), "tallies"
    )
    is_outlier = F.col("outlier")
    units = F.col("sls_ut_qn")
    is_inlier = F.col("active") & ~is_outlier
    observed_count = (
        F.when(is_outlier, 1).when(is_inlier, F.col("in_stock_rows")).otherwise(0)
    )
    return (
        flag_singleton_outliers(quantity_counts, scope)
        .groupBy("sku", "store_num", "sale_ct", "active")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if(is_outlier).alias("outlier_rows"),
            sum_if(is_inlier, "stockout_rows").alias("stockout_rows"),
            F.sum(observed_count).alias("observed_rows"),
            F.sum(observed_count * units).alias("observed_units"),
            F.min(F.when(is_inlier & has_net_sales(), F.col("first_date"))).alias(
                "first_sale_date"
            ),
            F.max(F.when(is_inlier & (F.col("in_stock_rows") > 0), units)).alias(
                "max_units"
            ),
            F.collect_list(F.when(is_outlier, units)).alias("outlier_quantities"),
        )
    )


def filter_active_series(panel: DataFrame, series: DataFrame) -> DataFrame:
    """Filter to active series and add their first sale date, cap and outlier quantities."""
    active_series = (
        hint_broadcast_or_shuffle_hash(series)
        .filter("active")
        .select(*SERIES_KEYS, "first_sale_date", "max_units", "outlier_quantities")
    )
    return panel.join(active_series, list(SERIES_KEYS))


def stock_state() -> Column:
    """Return a row's state, which is ``neither`` for unknown stock or a return with no stock."""
    return (
        F.when(F.array_contains("outlier_quantities", F.col("sls_ut_qn")), OUTLIER)
        .when(is_in_stock_by_units(), IN_STOCK)
        .when(is_stockout_by_units(), STOCKOUT)
        .otherwise(NEITHER)
    )


def classify_stock_state(panel: DataFrame, series: DataFrame) -> DataFrame:
    """Return the panel rows of active series, each with its ``state``."""
    return filter_active_series(panel, series).select(
        *panel.columns, stock_state().alias("state"), "first_sale_date", "max_units"
    )


def build_stock_states(
    panel: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    min_sale_rows: int = MIN_SALE_ROWS,
) -> DataFrame:
    """Clean a panel by dropping inactive series and classifying the remaining rows."""
    series = stage(summarize_series(panel, scope, min_sale_rows), "series")
    return classify_stock_state(panel, series)


def stage_panel(panel: DataFrame) -> DataFrame:
    """Materialize a raw or cleaned panel for steps that read it several times."""
    return stage(
        panel.drop("days_started", "days_to_eol", "sale_flag", "inv_flag"), "panel"
    )


def stockout_rows(states: DataFrame) -> DataFrame:
    """Filter a cleaned panel to stock-outs. The extra units check enables predicate pushdown."""
    return states.filter(is_stockout_by_units() & (F.col("state") == STOCKOUT))
