"""In-stock rates by reporting dimension, and size run availability by store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.stock import (
    has_stock_flag,
    is_flagged_in_stock,
    is_flagged_stockout,
)
from shelfgap.operators.forest.cohort import deduplicate_feature_rows
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset

CUBE_DIMENSIONS = ("str_country", "brand_store_format", "department_id", "fiscal_week")
STORE_STYLE_COLOR_KEYS = ("store_num", "style_id", "color_id")


def build_in_stock_cube(
    features_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the in-stock rate for every subset of ``dimensions``.

    ``rolled_up`` is the grouping ID, which marks the omitted dimensions. Rows are pre-aggregated
    before the cube expands them. Series keys are kept only for stockout rows, since only those
    contribute to the distinct count.
    """
    deduped_df = deduplicate_feature_rows(
        features_df.filter(has_stock_flag()), [*dimensions, "ooo_flag"]
    )
    stockout_keys = (
        F.when(is_flagged_stockout(), F.col(name)).alias(name) for name in SERIES_KEYS
    )
    counts_df = deduped_df.groupBy(*dimensions, *stockout_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_flagged_stockout()).alias("stockout_rows"),
    )
    cube_df = counts_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("stockout_rows").alias("stockout_rows"),
        F.count_distinct(*SERIES_KEYS).alias("stockout_series"),
    )
    return cube_df.selectExpr(
        "rolled_up",
        *dimensions,
        "n_rows",
        "stockout_rows",
        "stockout_series",
        "(n_rows - stockout_rows) / n_rows AS in_stock_rate",
    )


def compute_size_availability(features_df: DataFrame) -> DataFrame:
    """Count the days with all, some or no sizes in stock, per store, style and color.

    Only days with at least two listed sizes are counted.
    """
    sizes_df = (
        features_df.filter(has_stock_flag())
        .dropna(subset=[*STORE_STYLE_COLOR_KEYS, "size_id"])
        .groupBy(
            *STORE_STYLE_COLOR_KEYS,
            "size_id",
            day_sets.block_index("post_date").alias("block"),
        )
        .agg(
            day_sets.collect("post_date").alias("listed"),
            day_sets.collect("post_date", is_flagged_in_stock()).alias("available"),
        )
    )
    size_window = Window.partitionBy(
        "style_id", "store_num", "color_id", "block"
    ).orderBy("size_id")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    listed = F.col("listed")
    available = F.col("available")
    overlap_days = day_sets.intersect(listed, F.bit_or(listed).over(preceding_window))
    multi_size_days = F.bit_or("listed_again").over(full_window)
    blocks_df = (
        sizes_df.withColumn("listed_again", overlap_days)
        .withColumns(
            {
                n: day_sets.intersect(F.col(n), multi_size_days)
                for n in ("listed", "available")
            }
        )
        .filter(listed != 0)
        .groupBy(*STORE_STYLE_COLOR_KEYS, "block")
        .agg(
            F.bit_or(available).alias("some_in"),
            F.bit_or(day_sets.difference(listed, available)).alias("some_out"),
            F.sum(day_sets.size(listed)).alias("n_listed"),
            F.sum(day_sets.size(available)).alias("n_available"),
        )
    )
    any_in_stock = F.col("some_in")
    any_stockout = F.col("some_out")
    broken_days = day_sets.intersect(any_in_stock, any_stockout)
    return blocks_df.groupBy(*STORE_STYLE_COLOR_KEYS).agg(
        F.sum(day_sets.size(day_sets.difference(any_in_stock, any_stockout))).alias(
            "full_days"
        ),
        F.sum(day_sets.size(broken_days)).alias("broken_days"),
        F.sum(day_sets.size(day_sets.difference(any_stockout, any_in_stock))).alias(
            "empty_days"
        ),
        F.min(day_sets.earliest_date(broken_days, F.col("block"))).alias(
            "first_broken_date"
        ),
        (F.sum("n_available") / F.sum("n_listed")).alias("size_availability"),
    )


def availability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-stock rate by country, store format, department and fiscal week, with subtotals."""
    return build_in_stock_cube(Dataset(spark, data_dir).daily_features)


def broken_size_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each style and color had only some of its sizes in stock, per store."""
    return compute_size_availability(Dataset(spark, data_dir).daily_features)
