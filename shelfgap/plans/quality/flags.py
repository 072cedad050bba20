"""Reconcile the two stock-out definitions used by the two estimators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.operators.readings import (
    FLAG,
    STOCK_STATUSES,
    UNITS,
    aggregate_status_days,
    status_days_column,
)
from shelfgap.sources.dataset import Dataset


def reconcile_flags(daily: DataFrame, flags: DataFrame) -> DataFrame:
    """Count series-days and SKUs per store for each pair of unit-based and flag-based statuses.

    A source's status for a day is the one shared by all its rows, ``mixed`` if they disagree, or
    ``absent`` if it has no rows.
    """
    status_columns = (
        status_days_column(source, status)
        for source in (UNITS, FLAG)
        for status in STOCK_STATUSES
    )
    all_days = day_sets.union(*status_columns)
    common_days = day_sets.intersect(F.col("units_days"), F.col("flag_days"))
    return (
        aggregate_status_days(daily, flags)
        .select(
            "*", _explode_statuses(UNITS, all_days).alias("units_verdict", "units_days")
        )
        .filter("units_days != 0")
        .select(
            "*", _explode_statuses(FLAG, all_days).alias("flag_verdict", "flag_days")
        )
        .filter(common_days != 0)
        .groupBy("store_num", "units_verdict", "flag_verdict")
        .agg(
            F.sum(day_sets.size(common_days)).alias("n_days"),
            F.count_distinct("sku").alias("n_skus"),
        )
    )


def flag_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often stock-outs derived from units agree with the warehouse flag, per store."""
    dataset = Dataset(spark, data_dir)
    return reconcile_flags(dataset.daily_stock, dataset.stock_flags)


def _explode_statuses(source: str, all_days: Column) -> Column:
    """Return a generator expression that emits a (status, day set) row per status of ``source``."""
    days_by_status = {
        status: status_days_column(source, status) for status in STOCK_STATUSES
    }
    exclusive_days = {
        status: day_sets.difference(
            days,
            *(days_by_status[other] for other in days_by_status if other != status)
        )
        for status, days in days_by_status.items()
    }
    exclusive_days["mixed"] = day_sets.difference(
        day_sets.union(*days_by_status.values()), *exclusive_days.values()
    )
    exclusive_days["absent"] = day_sets.difference(all_days, *days_by_status.values())
    return day_sets.explode_sets(exclusive_days)
