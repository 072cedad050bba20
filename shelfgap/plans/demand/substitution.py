"""Color substitution: demand that shifts to another color during a stock-out instead of being lost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import deterministic_sum, sum_if
from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators.forest.cohort import deduplicate_feature_rows
from shelfgap.operators.joins import join_back, disable_broadcast
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset

SUBSTITUTION_KEYS = ("post_date", "store_num", "style_id", "size_id")


def compute_substitution_lift(features_df: DataFrame) -> DataFrame:
    """Compute sales lift per style on days when another color of the same size is out of stock.

    Each series is its own baseline, so only series with both exposed and unexposed days count.
    """
    valid_df = features_df.dropna(subset=["style_id", "color_id", "size_id"])
    # Another color is out of stock iff the min or max stocked-out color differs from the row's own.
    stockout_colors_df = (
        valid_df.filter(is_flagged_stockout())
        .groupBy(*SUBSTITUTION_KEYS)
        .agg(
            F.min("color_id").alias("lowest_out"),
            F.max("color_id").alias("highest_out"),
        )
    )
    is_exposed = F.expr(
        "coalesce(color_id != lowest_out OR color_id != highest_out, false)"
    )
    in_stock_df = valid_df.filter(is_flagged_in_stock())
    units = F.greatest("sls_ut_qn", F.lit(0))
    series_df = (
        deduplicate_feature_rows(
            in_stock_df, [*SUBSTITUTION_KEYS, "color_id", "sls_ut_qn"]
        )
        .transform(join_back, disable_broadcast(stockout_colors_df), SUBSTITUTION_KEYS)
        .groupBy("style_id", *SERIES_KEYS)
        .agg(
            F.count_if(is_exposed).alias("exposed_rows"),
            sum_if(is_exposed, units).alias("exposed_units"),
            F.avg(F.when(~is_exposed, units)).alias("usual_units"),
        )
    )
    styles_df = (
        series_df.filter("exposed_rows > 0 AND usual_units IS NOT NULL")
        .groupBy("style_id")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("exposed_rows").alias("exposed_rows"),
            F.sum("exposed_units").alias("exposed_units"),
            deterministic_sum(F.expr("exposed_rows * usual_units")).alias(
                "expected_units"
            ),
        )
    )
    return styles_df.withColumn("lift", F.try_divide("exposed_units", "expected_units"))


def color_substitution_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales lift per style while another color of the same size is out of stock."""
    return compute_substitution_lift(Dataset(spark, data_dir).daily_features)
