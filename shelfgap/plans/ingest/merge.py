"""Upsert a delivery of new dates and corrections into the stored daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.operators.delivery import (
    DAILY_VALUES,
    is_valid_line,
    latest_versions,
    parse_lines,
)
from shelfgap.plans.ingest.csv_lines import LINE_KEY
from shelfgap.schemas import SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import create_scratch_dir, scratch_step, stage


def write_daily_table(daily: DataFrame, location: str) -> None:
    """Make the latest version of each series-day the content of a table partitioned by date."""
    latest = latest_versions(filter_valid_dates(daily))
    table = PublishedTable(daily.sparkSession, location, partition_by="post_date")
    table.replace(
        latest.select(*SERIES_DAY_KEYS, *DAILY_VALUES, F.lit("kept").alias("action"))
    )


def merge_delivery(lines: DataFrame, location: str) -> PublishedTable:
    """Parse a delivery and upsert its valid lines with ``merge_rows``."""
    parsed = parse_lines(lines).select(
        *LINE_KEY, "status", *SERIES_DAY_KEYS, *DAILY_VALUES
    )
    with scratch_step():
        return merge_rows(stage(parsed, "lines").filter(is_valid_line()), location)


def merge_rows(
    valid_rows: DataFrame, location: str, batch: int | None = None
) -> PublishedTable:
    """Upsert the last valid line of each delivered series-day into the stored daily table.

    ``action`` records the effect of the latest delivery that contained the row. Only the delivered
    date partitions are read and written, and they commit atomically, so a failed merge can be rerun.
    """
    table = PublishedTable(valid_rows.sparkSession, location)
    value_struct = F.struct(*DAILY_VALUES)
    existing = table.read(table.partitions_of(valid_rows)).withColumn(
        "stored", value_struct
    )
    incoming = latest_versions(valid_rows, order=LINE_KEY).select(
        *SERIES_DAY_KEYS, value_struct.alias("sent")
    )
    action_expr = """
        CASE WHEN sent IS NULL THEN action
             WHEN stored IS NULL THEN 'inserted'
             WHEN stored = sent THEN 'unchanged'
             ELSE 'updated' END AS action"""
    joined = existing.join(incoming, ["sku", "store_num", "post_date"], "full")
    merged = joined.selectExpr(
        *SERIES_DAY_KEYS, "coalesce(sent, stored) AS current", action_expr
    )
    table.replace_partitions(
        merged.select(*SERIES_DAY_KEYS, "current.*", "action"), batch=batch
    )
    return table


def daily_drop_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next delivery and return the daily table: one row and action per series-day."""
    data = Dataset(spark, data_dir)
    path = create_scratch_dir(spark, "daily")
    write_daily_table(data.daily_stock, path)
    return merge_delivery(data.daily_csv_lines, path).read()
