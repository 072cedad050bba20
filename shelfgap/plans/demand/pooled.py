"""Pooled demand model for all series, including those too short or sparse for a per-series model.

Expected units are the series' baseline rate times a daily lift. The lift is a linear regression,
fitted by MLlib in one pass, on the weekday and the ratio of each seasonal index to the series'
baseline. No feature includes a row's own units, stock or flag, so stock-out days are scored the
same way as any other day.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import is_finite, deterministic_sum
from shelfgap.functions.stock import (
    has_stock_flag,
    is_flagged_in_stock,
    is_flagged_stockout,
)
from shelfgap.operators.forest.cohort import deduplicate_feature_rows
from shelfgap.operators.joins import join_back
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage

# Daily features that do not depend on the row's own sales.
SEASONAL_INDEXES = (
    "store_dept_si",
    "store_class_si",
    "store_style_si",
    "dpt_grade_class_si",
)

# Prior weight, in days, for shrinking series rates to the SKU rate and SKU rates to the chain rate.
PRIOR_DAYS = 3

# Cap each index at this multiple of its baseline so that outliers cannot dominate the fit.
MAX_SWING = 4.0


def estimate_pooled(features_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on in-stock rows before ``cutoff``, then score the remaining rows and all stock-outs."""
    columns = ["ooo_flag", "sls_ut_qn", *SEASONAL_INDEXES]
    df = deduplicate_feature_rows(features_df.filter(has_stock_flag()), columns)
    is_train = is_flagged_in_stock() & (F.col("post_date") < F.lit(cutoff))
    label = F.when(is_train, F.greatest("sls_ut_qn", F.lit(0)))
    df = stage(df.withColumn("label", label), "rows")
    chain_rate = df.agg(F.avg("label")).first()[0]

    expected_units = F.lit(0.0)
    if chain_rate:
        df = _with_features(df, chain_rate)
        expected_units = F.col("rate") * _fit_lift(df.filter("label IS NOT NULL"))
    role = F.when(is_flagged_stockout(), "stockout").otherwise("holdout").alias("role")
    unlabeled_df = df.filter("label IS NULL")
    return unlabeled_df.select(
        *SERIES_DAY_KEYS, role, "sls_ut_qn", expected_units.alias("expected_units")
    )


def pooled_demand_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 11)
) -> DataFrame:
    """Predict units for all stock-outs and held-out in-stock days with a single pooled model."""
    return estimate_pooled(Dataset(spark, data_dir).daily_features, cutoff)


def _with_features(df: DataFrame, chain_rate: float) -> DataFrame:
    """Add ``rate`` and the feature array ``x``. Both exclude a training row's own label."""
    log_indexes = {
        name: F.when(is_finite(name), F.log(name)) for name in SEASONAL_INDEXES
    }

    def mean_log_index(name: str) -> Column:
        train_log_index = F.when(F.col("label").isNotNull(), log_indexes[name])
        return F.try_divide(
            deterministic_sum(train_log_index), F.count(train_log_index)
        ).alias(f"usual_{name}")

    def capped_index_ratio(name: str) -> Column:
        log_ratio = F.zeroifnull(log_indexes[name] - F.zeroifnull(f"usual_{name}"))
        return F.least(F.exp(log_ratio), F.lit(MAX_SWING))

    def smoothed_rate(level: str, prior: Column) -> Column:
        units = F.expr(f"{level}_units - coalesce(label, 0)")
        n_days = F.expr(f"{level}_days - int(label IS NOT NULL)")
        return (units + PRIOR_DAYS * prior) / (n_days + PRIOR_DAYS)

    series_df = df.groupBy(*SERIES_KEYS).agg(
        F.expr("count(label) AS series_days"),
        F.expr("coalesce(sum(label), 0) AS series_units"),
        *map(mean_log_index, SEASONAL_INDEXES),
    )
    history_df = series_df.selectExpr(
        "*",
        "sum(series_days) OVER (PARTITION BY sku) AS sku_days",
        "sum(series_units) OVER (PARTITION BY sku) AS sku_units",
    )
    weekday_indicators = (
        F.expr(f"double(weekday(post_date) = {day})") for day in range(1, 7)
    )
    return join_back(df, stage(history_df, "history"), SERIES_KEYS).withColumns(
        {
            "rate": smoothed_rate("series", smoothed_rate("sku", F.lit(chain_rate))),
            "x": F.array(
                *map(capped_index_ratio, SEASONAL_INDEXES), *weekday_indicators
            ),
        }
    )


def _fit_lift(train_df: DataFrame) -> Column:
    """Fit the lift regression and return it as a column expression over ``x``.

    Rows are weighted by their rate, since for counts the variance of units / rate is 1 / rate.
    """
    examples_df = train_df.select(
        array_to_vector("x").alias("features"), F.expr("label / rate AS label"), "rate"
    )
    model = LinearRegression(solver="normal", weightCol="rate", regParam=1e-3).fit(
        examples_df
    )
    # Round to six significant digits to remove summation-order noise and keep reruns reproducible.
    terms = [f"{weight:.5e}D * x[{i}]" for i, weight in enumerate(model.coefficients)]
    return F.greatest(
        F.expr(" + ".join([f"{model.intercept:.5e}D", *terms])), F.lit(0.0)
    )
