"""Incremental refresh of a stored rule-based estimate for late-arriving rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import loaded_before
from shelfgap.operators.cascade.imputation import (
    estimate_by_cascade,
    format_estimate_for_output,
)
from shelfgap.operators.cascade.panel import prepare_panel
from shelfgap.operators.cascade.states import stage_panel, build_stock_states
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import create_scratch_dir, scratch_step, stage


def build_output_estimate(
    daily: DataFrame, displays: DataFrame, refreshed: bool, reusable: bool = False
) -> DataFrame:
    """Build the estimate for the stores in ``daily``, using the output schema.

    The panel is materialized after cleaning, so downstream steps do not repeat its join to the
    series summary. ``reusable`` is passed to ``estimate_by_cascade``.
    """
    states = stage_panel(build_stock_states(prepare_panel(daily, displays)))
    estimate = estimate_by_cascade(states, reusable=reusable)
    return format_estimate_for_output(estimate).withColumn(
        "refreshed", F.lit(refreshed)
    )


def write_estimate(
    daily: DataFrame, displays: DataFrame, table_path: str
) -> PublishedTable:
    """Estimate all stores and overwrite the table at ``table_path``, partitioned by store."""
    table = PublishedTable(daily.sparkSession, table_path, partition_by="store_num")
    with scratch_step():
        table.replace(build_output_estimate(daily, displays, refreshed=False))
    return table


def refresh_estimate(
    daily: DataFrame, displays: DataFrame, table_path: str, since: datetime
) -> PublishedTable:
    """Recompute only the stores that have a row loaded at or after ``since``.

    A late row can change outliers, profiles and caps throughout its store, but not in other stores.
    ``daily`` holds the full history, including late rows, so the refresh is idempotent.
    """
    table = PublishedTable(daily.sparkSession, table_path, partition_by="store_num")
    with scratch_step():
        affected_stores = stage(
            daily.filter(~loaded_before(since)).select("store_num").distinct(), "stores"
        )
        affected_daily = daily.join(affected_stores, "store_num", "left_semi")
        estimate = build_output_estimate(affected_daily, displays, refreshed=True)
        table.replace_partitions(estimate, emptied=table.partitions_of(affected_stores))
    return table


def cascade_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 17)
) -> DataFrame:
    """Write the estimate as of ``cutoff``, then refresh the stores with late-arriving rows."""
    data = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "refresh")
    displays = load_displays(data)
    write_estimate(data.daily_stock.filter(loaded_before(cutoff)), displays, path)
    return refresh_estimate(data.daily_stock, displays, path, cutoff).read()
