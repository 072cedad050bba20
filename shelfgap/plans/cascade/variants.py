"""Variants of the rule-based estimate that each change one modeling choice."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import (
    cap_units,
    estimate_by_cascade,
    format_estimate_for_output,
    round_with_confidence,
    finalize_estimates,
)
from shelfgap.operators.cascade.profiles import STYLE, attach_profiles
from shelfgap.operators.cascade.states import IN_STOCK, stage_panel, build_stock_states
from shelfgap.operators.joins import join_back
from shelfgap.plans.cascade.steps import load_panel, load_states, load_stockouts
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset

CLASS_SCOPE = ("store_num", "class_id")


def compare_style_rounding(stockouts: DataFrame) -> DataFrame:
    """Compare the style-tier rows of ``impute_stockouts`` with round-to-nearest estimates."""
    units, probability = round_with_confidence(uniform_rounding=True)
    return stockouts.filter(F.col("method") == STYLE).select(
        *SERIES_DAY_KEYS,
        "mean_units",
        "sls_ut_qn_pred",
        "probability",
        cap_units(units).alias("uniform_pred"),
        probability.alias("uniform_probability"),
        (cap_units(units) != F.col("sls_ut_qn_pred")).alias("changed"),
    )


def impute_from_past(states: DataFrame) -> DataFrame:
    """Estimate each stock-out using profiles and a cap computed from strictly earlier days."""
    states = stage_panel(states)
    stockouts = join_back(
        attach_profiles(states, past_only=True), _running_max_sales(states), SERIES_KEYS
    )
    prior_maxima = F.filter(
        "records", lambda entry: entry["set_on"] < F.col("post_date")
    )
    estimate = finalize_estimates(
        stockouts.withColumn("max_units", F.array_max(prior_maxima["units"]))
    )
    n_history = F.when(F.col("method") == F.col("tier"), F.col("n_rows")).otherwise(0)
    output_cols = (
        "method",
        "sls_ut_qn_pred",
        "probability",
        n_history.alias("n_history"),
    )
    return estimate.select(*SERIES_DAY_KEYS, "floorset", *output_cols)


def cascade_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimate with outlier detection and profiles scoped to each merchandise class."""
    panel = stage_panel(load_panel(Dataset(spark, data_dir), "class_id"))
    states = build_stock_states(panel, CLASS_SCOPE)
    return format_estimate_for_output(
        estimate_by_cascade(states, CLASS_SCOPE), "class_id"
    )


def cascade_uniform_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the effect of rounding the style tier to the nearest integer instead of truncating."""
    return compare_style_rounding(load_stockouts(Dataset(spark, data_dir)))


def cascade_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock-out from earlier in-stock days only, to avoid leaking future sales."""
    return impute_from_past(load_states(Dataset(spark, data_dir)))


def _running_max_sales(states: DataFrame) -> DataFrame:
    """Collect, per series, the few dates on which in-stock sales reached a new maximum."""
    first_seen = (
        states.filter(F.col("state") == IN_STOCK)
        .groupBy(*SERIES_KEYS, F.col("sls_ut_qn").alias("units"))
        .agg(F.min("post_date").alias("set_on"))
    )
    running_max = F.max("units").over(
        Window.partitionBy("sku", "store_num").orderBy("set_on")
    )
    return (
        first_seen.withColumn("best", running_max)
        .filter("units = best")
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_list(F.struct("set_on", "units")).alias("records"))
    )
