"""Supply analysis: launch lead times and candidate stores for stock transfers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.dates import days_between
from shelfgap.functions.stock import has_stock_flag, is_flagged_in_stock, has_net_sales
from shelfgap.operators.cascade.panel import (
    parse_posting_dates,
    parse_presentation_dates,
)
from shelfgap.operators.joins import join_back, disable_broadcast
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset

MARKET_KEYS = ("post_date", "sku", "str_country", "str_state")


def compute_launch_lead_times(presentation: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the days from each series' first display to its first stock and first sale."""
    start_dates = (
        parse_presentation_dates(presentation)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("pres_eff_date").alias("start_date"))
        .filter("start_date IS NOT NULL")
    )
    event_blocks = (
        parse_posting_dates(daily)
        .groupBy(*SERIES_KEYS, day_sets.block_index("post_date").alias("block"))
        .agg(
            day_sets.collect("post_date").alias("row"),
            day_sets.collect(
                "post_date", (F.col("inv_oh_ut_qn") > 0) | has_net_sales()
            ).alias("stock"),
            day_sets.collect("post_date", has_net_sales()).alias("sale"),
        )
    )

    def days_to_first(event: str) -> Column:
        block = F.col("block")
        since_start = day_sets.intersect(
            F.col(event), day_sets.since("start_date", block)
        )
        first_date = F.min(day_sets.earliest_date(since_start, block))
        return days_between("start_date", first_date).alias(f"{event}_delay")

    status_expr = """
        CASE WHEN row_delay IS NULL THEN 'no_data'
             WHEN row_delay > 0 THEN 'launch_unseen'
             WHEN stock_delay IS NULL THEN 'never_stocked'
             WHEN stock_delay = 0 THEN 'on_time'
             ELSE 'late' END AS status"""
    return (
        start_dates.join(event_blocks, list(SERIES_KEYS), "left")
        .groupBy(*SERIES_KEYS, "start_date")
        .agg(days_to_first("row"), days_to_first("stock"), days_to_first("sale"))
        .selectExpr(
            *SERIES_KEYS, "start_date", "stock_delay", "sale_delay", status_expr
        )
    )


def find_transfer_sources(features: DataFrame, min_stock: int = 2) -> DataFrame:
    """For each stock-out, find the store in the same state with the most stock of the SKU that day.

    A donor store must hold at least ``min_stock`` units. All stock-outs in a market share the same
    best donor, so it is found by aggregation, avoiding a many-to-many join of stock-outs to donors.
    """
    available_stock = F.when(
        is_flagged_in_stock(), F.coalesce("inv_oh_ut_qn", F.lit(min_stock - 1))
    )
    store_stock = (
        features.filter(has_stock_flag())
        .dropna(subset=list(MARKET_KEYS))
        .groupBy(*MARKET_KEYS, "store_num")
        .agg(F.max(available_stock).alias("stock"))
    )
    donors = (
        store_stock.filter(F.col("stock") >= min_stock)
        .groupBy(*MARKET_KEYS)
        .agg(
            F.expr("count(*) AS n_donors"),
            F.expr("min_by(store_num, struct(-stock, store_num)) AS donor_store"),
            F.expr("max(stock) AS donor_stock"),
        )
    )
    stockouts = store_stock.filter("stock IS NULL").drop("stock")
    return join_back(stockouts, disable_broadcast(donors), MARKET_KEYS).fillna(
        {"n_donors": 0}
    )


def launch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead times from first display to first stock and first sale, per SKU and store."""
    data = Dataset(spark, data_dir)
    return compute_launch_lead_times(data.presentation_dates, data.daily_stock)


def transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best store in the same state to transfer stock from for each stock-out."""
    return find_transfer_sources(Dataset(spark, data_dir).daily_features)
