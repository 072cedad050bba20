"""Model demand as a product of SKU, store and date factors, fitted across the whole chain.

The model uses iterative proportional fitting, which only needs unit totals per SKU, store and
date. Daily rows are therefore aggregated once into one row per series with its observed dates, and
every iteration runs on those rows. SKU and store factors stay in DataFrames. Only the date factors,
bounded by the calendar length, are collected to the driver; ``slot`` is a date's index in that list.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.stock import has_stock_flag, is_flagged_in_stock
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.session import compute_partition_count
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage

OBSERVATIONS_PER_TASK = 20_000_000


def estimate_by_factors(features_df: DataFrame, n_iterations: int = 20) -> DataFrame:
    """Return each stock-out day with its three factors and their product, the expected units.

    A factor is null if its SKU, store or date was never observed in stock.
    """
    units = F.max(
        F.when(is_flagged_in_stock(), F.greatest("sls_ut_qn", F.lit(0)))
    ).alias("units")
    daily_df = features_df.filter(has_stock_flag()).groupBy(*SERIES_DAY_KEYS).agg(units)
    daily_df = stage(daily_df.withColumn("day", F.unix_date("post_date")), "days")
    sku_factors_df, store_factors_df, date_factors_df = fit_factors(
        daily_df.filter("units IS NOT NULL"), n_iterations
    )
    return (
        daily_df.filter("units IS NULL")
        .join(sku_factors_df, "sku", "left")
        .join(store_factors_df, "store_num", "left")
        .join(date_factors_df, "day", "left")
        .selectExpr(
            *SERIES_DAY_KEYS,
            "sku_factor",
            "store_factor",
            "date_factor",
            "sku_factor * store_factor * date_factor AS expected_units",
        )
    )


def fit_factors(
    observed_df: DataFrame, n_iterations: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit SKU, store and date factors from one row of ``units`` per store, SKU and ``day`` number.

    All factors start at 1. Each iteration updates SKUs, then stores, then dates, setting each factor
    to its total units divided by the sum of the other two factors' product over its observations.
    """
    if n_iterations < 1:
        raise ValueError("At least one sweep is needed")
    spark = observed_df.sparkSession
    units_by_day = dict(sorted(observed_df.groupBy("day").sum("units").collect()))
    calendar_df = spark.sql(
        f"SELECT posexplode({_array_literal_sql(list(units_by_day), 'int')}) AS (slot, day)"
    )
    slots = F.sort_array(F.collect_list("slot")).alias("slots")
    series_df = (
        observed_df.join(calendar_df, "day", "left")
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("units").alias("units"), slots)
        .repartition(
            compute_partition_count(spark, observed_df.count(), OBSERVATIONS_PER_TASK),
            "sku",
        )
        .sortWithinPartitions("sku")
        .persist()
    )
    weighted_df = series_df.selectExpr("*", "1D AS store_factor")
    date_factors = [1.0] * len(units_by_day)
    try:
        for _ in range(n_iterations):
            with_sku_factors_df = _update_sku_factors(
                weighted_df, _array_literal_sql(date_factors)
            )
            store_days_df = stage(
                _update_store_factors(
                    with_sku_factors_df, _array_literal_sql(date_factors)
                ),
                "factors",
            )
            date_factors = _update_date_factors(
                store_days_df, list(units_by_day.values())
            )
            store_factors_df = store_days_df.filter("is_first").select(
                "store_num", "store_factor"
            )
            weighted_df = series_df.join(store_factors_df, "store_num", "left")
        sku_factors_df = stage(
            with_sku_factors_df.select("sku", "sku_factor").distinct(), "factors"
        )
    finally:
        series_df.unpersist()
    return (
        sku_factors_df,
        store_factors_df,
        calendar_df.selectExpr(
            "day", f"{_array_literal_sql(date_factors)}[slot] AS date_factor"
        ),
    )


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stock-out demand from SKU, store and date factors fitted across all stores."""
    return estimate_by_factors(Dataset(spark, data_dir).daily_features)


def _array_literal_sql(values: list, element_type: str = "double") -> str:
    """Build SQL for a constant array, using a single literal regardless of its length."""
    return f"from_json('{json.dumps(values)}', 'array<{element_type}>')"


def _factor_sql(exposure_sql: str, partition_key: str) -> str:
    """Build SQL for total units divided by total exposure per key, or 0 if there is no exposure."""
    over_clause = f"OVER (PARTITION BY {partition_key})"
    return f"coalesce(try_divide(sum(units) {over_clause}, sum({exposure_sql}) {over_clause}), 0)"


def _update_sku_factors(series_df: DataFrame, date_factors_sql: str) -> DataFrame:
    """Add ``sku_factor``. Each window partition has one row per store that carries the SKU."""
    date_sum_sql = (
        f"aggregate(slots, 0D, (total, slot) -> total + {date_factors_sql}[slot])"
    )
    return series_df.selectExpr(
        "*", _factor_sql(f"store_factor * {date_sum_sql}", "sku") + " AS sku_factor"
    )


def _update_store_factors(series_df: DataFrame, date_factors_sql: str) -> DataFrame:
    """Sum the observed SKUs' factors per store and date, and add the updated ``store_factor``."""
    store_days_df = (
        series_df.selectExpr("*", "posexplode(slots) AS (position, slot)")
        .groupBy("store_num", "slot")
        .agg(
            F.expr("sum(sku_factor) AS skus"),
            F.expr("sum(IF(position = 0, units, 0)) AS units"),
        )
    )
    return store_days_df.selectExpr(
        "*",
        _factor_sql(f"skus * {date_factors_sql}[slot]", "store_num")
        + " AS store_factor",
        "slot = min(slot) OVER (PARTITION BY store_num) AS is_first",
    )


def _update_date_factors(
    store_days_df: DataFrame, daily_units: list[int]
) -> list[float]:
    exposure = dict(
        store_days_df.groupBy("slot").agg(F.expr("sum(skus * store_factor)")).collect()
    )
    return [
        total / exposure[slot] if exposure[slot] else 0.0
        for slot, total in enumerate(daily_units)
    ]
