"""Missed units by location: weekly store scorecards, restock lists and regional totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.dates import week_start
from shelfgap.functions.numbers import deterministic_sum, sum_if
from shelfgap.operators.cascade.imputation import (
    estimate_by_cascade,
    estimate_totals,
    is_imputed,
)
from shelfgap.operators.forest.estimate import predict_stockouts
from shelfgap.operators.forest.model_input import TEST, has_role
from shelfgap.operators.joins import join_back
from shelfgap.operators.ranking import running_totals
from shelfgap.plans.cascade.steps import load_states, load_stockouts
from shelfgap.plans.forest.steps import load_split
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage

REGION_WEEK_KEYS = ("str_country", "str_state", "brand", "fiscal_week")


def build_weekly_scorecard(estimate: DataFrame) -> DataFrame:
    """Compute missed units per store and week, with weekly change, running total and store rank."""
    stockout_rows, units_sold, missed_units = estimate_totals()
    stockout_skus = F.count_distinct(F.when(is_imputed(), F.col("sku"))).alias(
        "stockout_skus"
    )
    store_weeks = estimate.groupBy(
        "store_num", week_start("post_date").alias("week_start")
    )
    store_weeks = stage(
        store_weeks.agg(stockout_rows, stockout_skus, units_sold, missed_units), "weeks"
    )

    missed = F.col("missed_units")
    rank_keys = ["week_start", "missed_units"]
    tie_counts = store_weeks.groupBy(rank_keys).count()
    ranked = running_totals(
        tie_counts, ["week_start"], [missed.desc()], stores=F.col("count")
    )
    ranks = ranked.selectExpr(*rank_keys, "stores_before + 1 AS store_rank")

    week_window = Window.partitionBy("store_num").orderBy(F.unix_date("week_start"))
    trends = store_weeks.withColumns(
        {
            "missed_change": missed
            - F.sum(missed).over(week_window.rangeBetween(-7, -7)),
            "missed_to_date": F.sum(missed).over(week_window),
        }
    )
    return join_back(trends, ranks, rank_keys)


def build_restock_list(stockouts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's ``top_n`` SKUs by missed units.

    Spark applies the limit in every task before the shuffle, so a large store shuffles few rows.
    """
    series_totals = stockouts.groupBy(*SERIES_KEYS).agg(
        F.sum("sls_ut_qn_pred").alias("missed_units"),
        F.count_distinct("post_date").alias("stockout_days"),
        F.max("post_date").alias("last_stockout_date"),
        (deterministic_sum(F.col("probability")) / F.count("*")).alias(
            "mean_probability"
        ),
    )
    rank_window = Window.partitionBy("store_num").orderBy(F.desc("missed_units"), "sku")
    position = F.row_number().over(rank_window).alias("position")
    ranked = series_totals.filter("missed_units > 0").select(
        "store_num", position, *series_totals.columns[1:]
    )
    return ranked.filter(F.col("position") <= top_n)


def compute_regional_totals(predictions: DataFrame) -> DataFrame:
    """Sum the forests' most likely and expected missed units per region, brand and week."""
    is_test = has_role(TEST)
    expected_units = F.expr(
        "aggregate(map_entries(probs), 0D, (sum, p) -> sum + p.key * p.value)"
    )
    return predictions.groupBy(*REGION_WEEK_KEYS).agg(
        F.count_distinct("product_key").alias("n_series"),
        F.sum("label").alias("units_sold"),
        F.count_if(is_test).alias("stockout_rows"),
        sum_if(is_test, "pred").alias("missed_units"),
        F.coalesce(deterministic_sum(expected_units), F.lit(0.0)).alias(
            "expected_units"
        ),
        F.try_divide(deterministic_sum(F.col("max_prob")), F.count_if(is_test)).alias(
            "mean_max_prob"
        ),
    )


def missed_units_store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly store scorecard of missed units."""
    return build_weekly_scorecard(
        estimate_by_cascade(load_states(Dataset(spark, data_dir)))
    )


def top_missed_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten SKUs by missed units, to prioritize restocking."""
    return build_restock_list(load_stockouts(Dataset(spark, data_dir)))


def forest_missed_units_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest estimate of missed units by country, state, brand and fiscal week."""
    return compute_regional_totals(
        predict_stockouts(load_split(Dataset(spark, data_dir), *REGION_WEEK_KEYS))
    )
