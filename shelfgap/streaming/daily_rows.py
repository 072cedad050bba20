"""Streaming jobs on the daily export: panel preparation, upserts and demand profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.functions.dates import days_between, posting_date
from shelfgap.operators.cascade.panel import SKU_KEYS, prepare_panel, filter_valid_dates
from shelfgap.operators.cascade.profiles import (
    cell_agg_exprs,
    cell_merge_exprs,
    period_bucket,
    profile_agg_exprs,
    with_rates,
    with_weekday,
)
from shelfgap.operators.cascade.states import IN_STOCK
from shelfgap.operators.delivery import (
    DAILY_VALUES,
    VERSION_ORDER,
    latest_versions,
    with_week,
)
from shelfgap.operators.joins import join_back
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage
from shelfgap.streaming.output import StreamOutput
from shelfgap.streaming.replay import replay_as_stream

FINEST_PROFILE_KEYS = ("store_num", *SKU_KEYS, "dayofweek_nm", "floorset")


def start_panel(
    daily: DataFrame, displays: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Append valid rows to ``panel``, and those with a bad date or no display to ``quarantine``."""
    displayed_df = displays.select(
        *SERIES_KEYS, F.lit(True).alias("displayed")
    ).distinct()
    reason = F.when(posting_date(F.col("post_date")).isNull(), "bad_date").when(
        F.col("displayed").isNull(), "no_presentation"
    )
    checked_df = join_back(daily, displayed_df, SERIES_KEYS).select(
        *daily.columns, reason.alias("reason")
    )
    return [
        output.append(prepare_panel(daily, displays), "panel"),
        output.append(checked_df.filter("reason IS NOT NULL"), "quarantine"),
    ]


def start_upsert(daily: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Upsert the latest version of each series-day into ``latest``, and quarantine invalid dates.

    The table itself is the state. A micro-batch reads and overwrites only the affected weeks.
    """
    table = output.table("latest", partition_by="week_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            with_week(batch_df.select(*SERIES_DAY_KEYS, *VERSION_ORDER)),
            latest_versions,
            batch_id,
        )

    return [
        output.each_batch(filter_valid_dates(daily), "latest", process_batch),
        output.append(
            daily.filter(posting_date(F.col("post_date")).isNull()), "quarantine"
        ),
    ]


def start_profiles(
    daily: DataFrame, displays: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Maintain the finest-grained demand profiles in ``profiles``, excluding no series or outliers.

    Each micro-batch is joined and aggregated as a batch job, which can split a skewed series, and
    then merged into the stored ``periods``, whose entries each hold 63 weeks of sums and dates. The
    table is partitioned by weekday, so one day of data reads and overwrites a seventh of it.
    """
    keys = ("weekday", *FINEST_PROFILE_KEYS)
    table = output.table("profiles", partition_by="weekday")
    max_units = F.max("max_units").alias("max_units")

    def merge_profiles(profiles_df: DataFrame) -> DataFrame:
        exploded_df = profiles_df.select(*keys, F.inline("periods")).repartition(*keys)
        merged_df = exploded_df.groupBy(*keys, "period").agg(
            *cell_merge_exprs(), max_units
        )
        periods = F.collect_list(F.struct(*merged_df.drop(*keys).columns)).alias(
            "periods"
        )
        totals_df = merged_df.groupBy(*keys).agg(
            *profile_agg_exprs(), max_units, periods
        )
        return with_rates(totals_df).drop("units")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cells_df = stage(
            with_weekday(prepare_panel(batch_df, displays).filter("inv_flag = 1"))
            .withColumns({"state": F.lit(IN_STOCK), "max_units": F.col("sls_ut_qn")})
            .groupBy(*keys, period_bucket().alias("period"))
            .agg(*cell_agg_exprs(), max_units),
            "cells",
        )
        periods = F.array(F.struct(*cells_df.drop(*keys).columns)).alias("periods")
        table.merge(cells_df.select(*keys, periods), merge_profiles, batch_id)

    return [output.each_batch(daily, "profiles", process_batch)]


def stream_panel_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily rows as a stream and return the prepared panel."""
    dataset = Dataset(spark, data_dir)
    output = replay_as_stream(
        start_panel, dataset.daily_stock, displays=load_displays(dataset)
    )
    return spark.read.parquet(output.path("panel"))


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily rows and return the latest version of each series-day with its load lag."""
    latest_df = (
        replay_as_stream(start_upsert, Dataset(spark, data_dir).daily_stock)
        .table("latest")
        .read()
    )
    lag_days = days_between("post_date", F.to_date("loaded_at")).alias("lag_days")
    return latest_df.select(*SERIES_DAY_KEYS, *DAILY_VALUES, lag_days)


def stream_demand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily rows and return the finest-grained demand profiles, built incrementally."""
    dataset = Dataset(spark, data_dir)
    output = replay_as_stream(
        start_profiles, dataset.daily_stock, displays=load_displays(dataset)
    )
    metric_cols = (
        "n_rows",
        "max_units",
        "stock_dates",
        "sale_dates",
        "mean_units",
        "sale_probability",
    )
    return output.table("profiles").read().select(*FINEST_PROFILE_KEYS, *metric_cols)
