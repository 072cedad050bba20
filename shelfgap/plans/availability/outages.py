"""Stockout episodes, survival analysis of their duration, and phantom stock detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.numbers import exact_product
from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.operators.joins import attach_sku_attributes
from shelfgap.operators.stretches import day_sets_to_change_events, find_date_intervals
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset


def find_outage_episodes(flags_df: DataFrame) -> DataFrame:
    """Return each run of consecutive flagged stockout days, and whether the next day was in stock.

    A day with both flags counts as in stock. A day with neither is unknown and also ends a run.
    """
    in_stock_days = day_sets.collect("post_date", is_flagged_in_stock())
    stockout_days = day_sets.difference(
        day_sets.collect("post_date", is_flagged_stockout()), in_stock_days
    )
    blocks_df = flags_df.groupBy(
        *SERIES_KEYS, day_sets.block_index("post_date").alias("block")
    ).agg(in_stock_days.alias("in_stock"), stockout_days.alias("out_of_stock"))
    signals = ["in_stock", "out_of_stock"]
    events_df = day_sets_to_change_events(blocks_df, SERIES_KEYS, *signals)
    return find_date_intervals(
        events_df, SERIES_KEYS, signals, F.col("out_of_stock") > 0
    ).selectExpr(
        *SERIES_KEYS,
        "start_date",
        "end_date",
        "n_days",
        "stretch_no AS episode_no",
        "in_stock_after > 0 AS restocked",
    )


def compute_outage_survival(
    episodes_df: DataFrame, group_col: str = "department_id"
) -> DataFrame:
    """Compute a Kaplan-Meier duration curve per group, censoring outages without a restock."""
    durations_df = episodes_df.groupBy(group_col, "n_days").agg(
        F.expr("count_if(restocked) AS n_restocked"),
        F.expr("count_if(NOT restocked) AS n_censored"),
    )
    group_window = Window.partitionBy(group_col)
    at_risk = F.expr("sum(n_restocked + n_censored)").over(
        group_window.orderBy(F.desc("n_days"))
    )
    conditional_survival = F.expr("(at_risk - n_restocked) / at_risk")
    risk_table_df = durations_df.select(
        group_col, "n_days", at_risk.alias("at_risk"), "n_restocked", "n_censored"
    )
    return risk_table_df.withColumn(
        "still_out",
        F.product(conditional_survival).over(group_window.orderBy("n_days")),
    )


def find_phantom_stock(
    daily_df: DataFrame, min_days: int = 7, min_units: int = 10
) -> DataFrame:
    """Find runs of consecutive days with recorded inventory but no sales, despite expected demand.

    A run is reported if it lasts at least ``min_days`` and the series' average daily rate implies
    sales of at least ``min_units`` over that period.
    """
    grouped_by_day = filter_valid_dates(daily_df).groupBy(*SERIES_DAY_KEYS)
    deduped_df = grouped_by_day.agg(
        F.max("sls_ut_qn").alias("units"), F.max("inv_oh_ut_qn").alias("stock")
    )
    day_window = Window.partitionBy("sku", "store_num").orderBy("post_date")
    series_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_no_sales = F.col("units") == 0
    in_stock_df = deduped_df.filter("stock > 0").withColumns(
        {
            "series_units": F.sum(F.greatest("units", F.lit(0))).over(series_window),
            "series_days": F.count("*").over(series_window),
            # Gaps and islands: date minus the count of zero-sales days is constant within a run.
            "run": F.unix_date("post_date") - F.count_if(has_no_sales).over(day_window),
        }
    )
    runs_df = (
        in_stock_df.filter(has_no_sales)
        .groupBy(*SERIES_KEYS, "series_units", "series_days", "run")
        .agg(
            F.min("post_date").alias("start_date"),
            F.max("post_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.min("stock").alias("min_stock"),
        )
    )
    n_days = F.col("n_days")
    series_units = F.col("series_units")
    series_days = F.col("series_days")
    meets_min_units = exact_product(n_days, series_units) >= exact_product(
        F.lit(min_units), series_days
    )
    return runs_df.filter((n_days >= min_days) & meets_min_units).selectExpr(
        *SERIES_KEYS,
        "start_date",
        "end_date",
        "n_days",
        "min_stock",
        "series_units / series_days AS daily_rate",
        "n_days * double(series_units) / series_days AS expected_units",
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each flagged outage's start and end dates, and whether it ended in a restock."""
    return find_outage_episodes(Dataset(spark, data_dir).stock_flags)


def restock_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that an outage lasts longer than ``n_days``, per department."""
    dataset = Dataset(spark, data_dir)
    episodes_df = find_outage_episodes(dataset.stock_flags)
    return compute_outage_survival(
        attach_sku_attributes(episodes_df, dataset.sku_info, "department_id")
    )


def phantom_stock_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely hidden stockouts: long zero-sales runs of in-stock SKUs that normally sell."""
    return find_phantom_stock(Dataset(spark, data_dir).daily_stock)
