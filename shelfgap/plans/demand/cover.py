"""Days of cover: how long on-hand inventory would last at recent demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import safe_ratio
from shelfgap.plans.cascade.steps import load_estimate
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset


def compute_days_of_cover(estimate_df: DataFrame, window_days: int = 28) -> DataFrame:
    """Divide each series-day's stock by its mean demand over the trailing ``window_days``.

    Uses estimated demand so that stock-outs do not bias the mean down. Missing days are excluded.
    """
    daily_df = estimate_df.groupBy(*SERIES_KEYS, "post_date").agg(
        F.max("sls_ut_qn_pred").alias("demand_units"),
        F.max("inv_oh_ut_qn").alias("stock_units"),
    )
    series_window = Window.partitionBy("sku", "store_num").orderBy(
        F.unix_date("post_date")
    )
    expired_window = series_window.rangeBetween(Window.unboundedPreceding, -window_days)
    # Subtracting two running totals is O(1) per row; a sliding frame is re-aggregated for each row.
    n_days, units = (
        agg_expr.over(series_window)
        - F.coalesce(agg_expr.over(expired_window), F.lit(0))
        for agg_expr in (F.count("*"), F.sum("demand_units"))
    )
    stock = F.expr("IF(stock_units < 0, 0, stock_units)")
    trailing_df = daily_df.withColumns(
        {"window_days": n_days, "mean_demand": units / n_days}
    )
    return trailing_df.withColumn("cover_days", safe_ratio(stock, F.col("mean_demand")))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover per series-day, based on the last four weeks of unconstrained demand."""
    return compute_days_of_cover(load_estimate(Dataset(spark, data_dir)))
