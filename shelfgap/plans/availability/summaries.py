"""Stock summaries: approximate distinct counts of stock-outs, and stock and sales quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import week_start
from shelfgap.functions.stock import is_flagged_stockout
from shelfgap.operators.joins import attach_sku_attributes
from shelfgap.operators.ranking import running_totals
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import create_scratch_dir
from shelfgap.sources.tables import append_results

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14
DISTINCT_COUNT_ENTITIES = ("series", "skus", "stores")

PERMILLES = (500, 900, 990, 999)


def sketch_stockouts(stock_flags: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of out-of-stock series, SKUs and stores by department and week."""
    week = week_start("post_date").alias("week_start")
    weekly_groups = stock_flags.filter(is_flagged_stockout()).groupBy(
        *SERIES_KEYS, week
    )
    entity_keys = (F.xxhash64(*SERIES_KEYS), "sku", "store_num")
    sketches = (
        F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
        for name, key in zip(DISTINCT_COUNT_ENTITIES, entity_keys)
    )
    return (
        attach_sku_attributes(weekly_groups.count(), sku_info, "department_id")
        .groupBy("department_id", "week_start")
        .agg(F.sum("count").alias("n_rows"), *sketches)
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up stored sketches into distinct counts per week, per department and in total."""
    level = F.lit(["week", "department", "total"])[F.bit_count(F.grouping_id())]
    estimates = {
        f"approx_{entity}": F.hll_sketch_estimate(F.hll_union_agg(entity))
        for entity in DISTINCT_COUNT_ENTITIES
    }
    rolled_up = sketches.rollup("department_id", "week_start").agg(
        level.alias("level"),
        F.sum("n_rows").alias("n_rows"),
        *(estimate.alias(name) for name, estimate in estimates.items()),
    )
    return rolled_up.select(
        "level", "department_id", "week_start", "n_rows", *estimates
    )


def compute_stock_quantiles(
    daily: DataFrame, permilles: Sequence[int] = PERMILLES
) -> DataFrame:
    """Compute quantiles of stock and units sold on days with stock, per store and overall.

    The overall rows have a null ``store_num``. Units are small integers, so a histogram is as
    compact and mergeable as a quantile sketch while also being exact.
    """
    group_keys = ["store_num", "measure"]
    unpivot_expr = (
        "stack(2, 'stock', inv_oh_ut_qn, 'sold', sls_ut_qn) AS (measure, units)"
    )
    histogram = (
        daily.filter("inv_oh_ut_qn > 0")
        .selectExpr("store_num", unpivot_expr)
        .groupBy(*group_keys, "units")
        .count()
        .withColumn("store_num", F.expr("explode(array(store_num, NULL))"))
        .groupBy(*group_keys, "units")
        .agg(F.sum("count").alias("count"))
    )
    return (
        running_totals(histogram, group_keys, ["units"], days=F.col("count"))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter("1000 * days_before < permille * days_total")
        .filter("1000 * (days_before + count) >= permille * days_total")
        .selectExpr(*group_keys, "permille", "days_total AS n_rows", "units")
    )


def approx_stockout_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of out-of-stock series, SKUs and stores by department and week."""
    data = Dataset(spark, data_dir)
    sketches = sketch_stockouts(data.stock_flags, data.sku_info)
    return combine_sketches(
        append_results(sketches, create_scratch_dir(spark, "sketches"))
    )


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-store and overall stock and sales quantiles for outlier limits and stock targets."""
    return compute_stock_quantiles(Dataset(spark, data_dir).daily_stock)
