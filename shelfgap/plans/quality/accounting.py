"""Row count reconciliation for the input of the rule-based job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import OBSERVED, impute_stockouts
from shelfgap.operators.cascade.panel import (
    attach_presentation,
    parse_posting_dates,
    prepare_panel,
)
from shelfgap.operators.cascade.states import (
    IN_STOCK,
    STOCKOUT,
    classify_stock_state,
    stock_state,
    summarize_series,
)
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage


def reconcile_row_counts(daily: DataFrame, displays: DataFrame) -> DataFrame:
    """Count rows and units per store and outcome: a row's drop reason or estimation method.

    A row with a valid date counts once for each display of its series, as it does in the panel.
    """
    panel = prepare_panel(daily, displays)
    series_summary = stage(summarize_series(panel), "series")
    imputed = impute_stockouts(classify_stock_state(panel, series_summary))

    # Null the join key of rows with an unparseable date, so they match no display and count once.
    parsed = parse_posting_dates(daily).withColumn(
        "sku", F.expr("nvl2(post_date, sku, NULL)")
    )
    outcome_expr = f"""
        CASE WHEN post_date IS NULL THEN 'bad_date'
             WHEN pres_eff_date IS NULL THEN 'no_presentation'
             WHEN days_started < 0 THEN 'before_presentation'
             WHEN NOT active THEN 'inactive_series'
             WHEN state = '{IN_STOCK}' THEN '{OBSERVED}'
             ELSE state END AS outcome"""
    non_imputed = (
        attach_presentation(parsed, displays, "left")
        .join(
            series_summary.select(*SERIES_KEYS, "active", "outlier_quantities"),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn("state", stock_state())
        .selectExpr("store_num", outcome_expr, "sls_ut_qn")
        .filter(F.col("outcome") != STOCKOUT)
    )
    counts = (
        non_imputed.unionByName(
            imputed.selectExpr("store_num", "method AS outcome", "sls_ut_qn")
        )
        .groupBy("store_num", "outcome")
        .agg(F.count("*").alias("n_rows"), F.sum("sls_ut_qn").alias("units_sold"))
    )
    store_row_count = F.sum("n_rows").over(Window.partitionBy("store_num"))
    return counts.withColumn("share", F.col("n_rows") / store_row_count)


def cascade_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rule-based job's input rows per store, by drop reason or estimation method."""
    data = Dataset(spark, data_dir)
    displays = load_displays(data)
    return reconcile_row_counts(data.daily_stock, displays)
