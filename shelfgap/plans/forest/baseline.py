"""Seasonal naive baseline that any model should beat: predict the units sold seven days earlier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.stock import is_flagged_in_stock
from shelfgap.operators.metrics import classification_metrics, confusion_matrix
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset


def predict_seasonal_naive(features_df: DataFrame) -> DataFrame:
    """Return ``actual`` and ``predicted`` units for in-stock days also in stock a week earlier."""
    in_stock_df = features_df.filter(is_flagged_in_stock())
    daily_df = in_stock_df.groupBy(*SERIES_DAY_KEYS).agg(
        F.max("sls_ut_qn").alias("actual")
    )
    series_window = Window.partitionBy("sku", "store_num").orderBy(
        F.unix_date("post_date")
    )
    scored_df = daily_df.withColumn(
        "predicted", F.max("actual").over(series_window.rangeBetween(-7, -7))
    )
    return scored_df.filter("predicted IS NOT NULL")


def series_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, Cohen's kappa and macro F1 per series for the seasonal naive baseline."""
    return classification_metrics(
        predict_seasonal_naive(Dataset(spark, data_dir).daily_features), SERIES_KEYS
    )


def units_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix of units per store, with precision and recall."""
    scored_df = predict_seasonal_naive(Dataset(spark, data_dir).daily_features)
    return confusion_matrix(scored_df, ["store_num"]).withColumnRenamed(
        "n_rows", "n_days"
    )
