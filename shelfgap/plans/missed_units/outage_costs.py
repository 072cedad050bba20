"""Missed units and revenue per outage, since stock is reordered per outage rather than per day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.operators.ranking import running_totals
from shelfgap.plans.cascade.steps import load_stockouts
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage


def compute_outage_missed_units(stockouts: DataFrame) -> DataFrame:
    """Group consecutive estimated stock-out days into outages and sum their missed units.

    A day with multiple rows counts once, using its maximum estimate.
    """
    missed_units = F.sum("units").alias("missed_units")
    return _aggregate_outages(
        _daily_missed_units(stockouts), F.count("*").alias("n_days"), missed_units
    )


def attach_prices(series_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``price_cents`` to each series-day, or null if no positive price is valid on that date.

    Promotions overlap longer price periods, so precedence goes to the latest start date, then the
    latest load, then the lowest price. Each period is deduplicated before the join, so the number
    of rows per series on both sides is bounded by the calendar.
    """
    precedence = F.struct(
        "valid_from", "loaded_at", -F.col("price_cents"), "price_cents"
    )
    periods = (
        prices.filter("price_cents > 0")
        .groupBy(*SERIES_KEYS, "valid_from", "valid_to")
        .agg(F.max(precedence).alias("offer"))
    )
    is_in_period = F.expr(
        "post_date BETWEEN valid_from AND coalesce(valid_to, post_date)"
    )
    candidates = series_days.join(
        periods,
        [*(series_days[key] == periods[key] for key in SERIES_KEYS), is_in_period],
        "left",
    )
    effective_price = F.max("offer")["price_cents"].alias("price_cents")
    return candidates.groupBy(*(series_days[name] for name in series_days.columns)).agg(
        effective_price
    )


def compute_outage_missed_revenue(stockouts: DataFrame, prices: DataFrame) -> DataFrame:
    """Value the outages of ``compute_outage_missed_units`` at daily prices and rank by revenue.

    ``missed_cents`` is null for an outage with no priced day, and such outages rank last.
    """
    is_unpriced = F.col("price_cents").isNull()
    outages = _aggregate_outages(
        attach_prices(_daily_missed_units(stockouts), prices),
        F.sum("units").alias("missed_units"),
        F.sum(F.col("units") * F.col("price_cents")).alias("missed_cents"),
        F.count_if(is_unpriced).alias("unpriced_days"),
        sum_if(is_unpriced, "units").alias("unpriced_units"),
    )
    sort_order = [F.desc_nulls_last("missed_cents"), *SERIES_KEYS, "start_date"]
    ranked = running_totals(stage(outages, "outages"), [], sort_order, outages=F.lit(1))
    return ranked.selectExpr(*outages.columns, "outages_before + 1 AS position")


def missed_units_by_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outage with its duration and rule-based estimate of missed units."""
    return compute_outage_missed_units(load_stockouts(Dataset(spark, data_dir)))


def missed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every outage's missed units at the daily selling price and rank by missed revenue."""
    data = Dataset(spark, data_dir)
    return compute_outage_missed_revenue(load_stockouts(data), data.selling_prices)


def _daily_missed_units(stockouts: DataFrame) -> DataFrame:
    return stockouts.groupBy(*SERIES_DAY_KEYS).agg(
        F.max("sls_ut_qn_pred").alias("units")
    )


def _aggregate_outages(series_days: DataFrame, *agg_exprs: Column) -> DataFrame:
    date_window = Window.partitionBy("sku", "store_num").orderBy("post_date")
    # Gaps and islands: date minus row number is constant only within a run of consecutive days.
    runs = series_days.withColumn(
        "run", F.unix_date("post_date") - F.row_number().over(date_window)
    )
    date_bounds = F.min("post_date").alias("start_date"), F.max("post_date").alias(
        "end_date"
    )
    return runs.groupBy(*SERIES_KEYS, "run").agg(*date_bounds, *agg_exprs).drop("run")
