"""Daily stock status per series from two sources: unit counts and warehouse flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.stock import (
    is_flagged_in_stock,
    is_flagged_stockout,
    is_in_stock_by_units,
    is_stockout_by_units,
)
from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS

UNITS, FLAG = "units", "flag"
STOCK_STATUSES = ("in", "out", "other")


def status_days_column(source: str, status: str) -> Column:
    """Return the ``aggregate_status_days`` column of days on which a source reports ``status``."""
    return F.col(f"{source}_{status}")


def aggregate_status_days(daily_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Build a day set for each source and status, per series and ``block``. Supports streaming.

    Uses a union and aggregation instead of a join, so duplicates on both sides cannot fan out.
    """

    def label_status(
        df: DataFrame, source: str, is_in_stock: Column, is_stockout: Column
    ) -> DataFrame:
        status = F.when(is_in_stock, f"{source}_in").when(is_stockout, f"{source}_out")
        return df.select(
            *SERIES_DAY_KEYS, status.otherwise(f"{source}_other").alias("reading")
        )

    units_status_df = label_status(
        filter_valid_dates(daily_df),
        UNITS,
        is_in_stock_by_units(),
        is_stockout_by_units(),
    )
    flag_status_df = label_status(
        flags_df, FLAG, is_flagged_in_stock(), is_flagged_stockout()
    )
    status_cols = [
        f"{source}_{status}" for source in (UNITS, FLAG) for status in STOCK_STATUSES
    ]
    return (
        units_status_df.unionByName(flag_status_df)
        .groupBy(*SERIES_KEYS, day_sets.block_index("post_date").alias("block"))
        .agg(
            *(
                day_sets.collect("post_date", F.col("reading") == c).alias(c)
                for c in status_cols
            )
        )
    )
