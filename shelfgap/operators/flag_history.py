"""Per-series flag state, kept as partial aggregates that can be merged in any order.

``*_facts`` reduces flags to partial aggregates, and ``merge_*`` combines them into one row per
series. Flags are aggregated by date first, so array sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.stock import (
    has_stock_flag,
    is_flagged_in_stock,
    is_flagged_stockout,
)
from shelfgap.operators.forest.cohort import MIN_IN_STOCK
from shelfgap.schemas import SERIES_KEYS


def outage_facts(flags: DataFrame) -> DataFrame:
    """Compute ``last_in_date`` and the stock-out ``open_dates`` per series and block of days."""
    grouped = flags.filter(has_stock_flag()).groupBy(
        *SERIES_KEYS, day_sets.block_index("post_date").alias("n")
    )
    block_stats = grouped.agg(
        F.max(F.when(is_flagged_in_stock(), F.col("post_date"))).alias("last_in_date"),
        day_sets.collect("post_date", is_flagged_stockout()).alias("out"),
    )
    open_dates = F.when(F.col("out") != 0, day_sets.to_dates(F.col("out"), F.col("n")))
    return block_stats.select(
        *SERIES_KEYS, "last_in_date", open_dates.alias("open_dates")
    )


def merge_outage_facts(facts: DataFrame) -> DataFrame:
    """Merge per series, dropping dates up to ``last_in_date``, which late flags cannot reopen."""
    merged = facts.groupBy(*SERIES_KEYS).agg(
        F.max("last_in_date").alias("last_in_date"),
        F.array_distinct(F.flatten(F.collect_list("open_dates"))).alias("open_dates"),
    )
    open_dates_sql = (
        "filter(open_dates, day -> last_in_date IS NULL OR day > last_in_date)"
    )
    return merged.withColumn("open_dates", F.sort_array(F.expr(open_dates_sql)))


def eligibility_facts(flags: DataFrame) -> DataFrame:
    """Compute in-stock and other flag counts, ``first_in_dates`` and ``first_other_date``."""
    in_stock = is_flagged_in_stock()
    post_date = F.col("post_date")
    date_counts = flags.groupBy(
        *SERIES_KEYS, F.when(in_stock, post_date).alias("in_date")
    ).agg(
        F.count_if(in_stock).alias("n_inv"),
        F.count_if(~in_stock).alias("n_other"),
        F.min(F.when(~in_stock, post_date)).alias("first_other_date"),
    )
    repeat_count = F.least("n_inv", F.lit(MIN_IN_STOCK)).cast("int")
    return date_counts.withColumn(
        "first_in_dates", F.array_repeat("in_date", repeat_count)
    ).drop("in_date")


def merge_eligibility_facts(facts: DataFrame) -> DataFrame:
    """Merge into one fixed-size row per series, keeping only the dates that decide eligibility."""
    in_stock_dates = F.sort_array(F.flatten(F.collect_list("first_in_dates")))
    return facts.groupBy(*SERIES_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_inv", "n_other")),
        F.min("first_other_date").alias("first_other_date"),
        F.slice(in_stock_dates, 1, MIN_IN_STOCK).alias("first_in_dates"),
    )
