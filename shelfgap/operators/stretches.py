"""Find contiguous date intervals (gaps and islands) from change events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions import day_sets


def day_sets_to_change_events(
    blocks_df: DataFrame, keys: Sequence[str], *day_set_cols: str
) -> DataFrame:
    """Convert day sets (one row per key and ``block``) to ``day``, ``signal`` and ``step`` events.

    Each day set column becomes a signal, with a step of +1 on the first day of each consecutive
    run and -1 on the day after it ends.
    """
    exploded_sets = day_sets.explode_sets({name: F.col(name) for name in day_set_cols})
    signals_df = blocks_df.select(*keys, "block", exploded_sets.alias("signal", "days"))
    edges = day_sets.edges(F.col("days"), F.col("block"))
    return signals_df.filter("days != 0").select(*keys, "signal", F.inline(edges))


def find_date_intervals(
    events_df: DataFrame, keys: Sequence[str], signals: Sequence[str], condition: Column
) -> DataFrame:
    """Find the maximal date intervals in which ``condition`` holds for the signal levels.

    Returns the keys, ``start_date``, ``end_date``, ``n_days``, ``stretch_no`` and each signal's
    level on the day after the interval as ``<signal>_after``. Levels (running sums of ``step``)
    start and end at 0, where the condition must be false. The window has at most one row per key
    and date, and the cost of an interval is independent of its length.
    """
    step_sums = (
        F.expr(f"sum(IF(signal = '{name}', step, 0)) AS {name}") for name in signals
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    levels_df = (
        events_df.groupBy(*keys, "day")
        .agg(*step_sums)
        .withColumns({name: F.sum(name).over(day_window) for name in signals})
        .withColumn("holds", condition)
    )
    lagged_df = levels_df.withColumn(
        "held", F.lag("holds", default=False).over(day_window)
    )
    next_change_date = F.lead("day").over(day_window)
    intervals_df = lagged_df.filter("holds != held").select(
        *keys,
        "holds",
        F.col("day").alias("start_date"),
        F.date_sub(next_change_date, 1).alias("end_date"),
        F.datediff(next_change_date, "day").cast("bigint").alias("n_days"),
        F.count_if("holds").over(day_window).alias("stretch_no"),
        *(F.lead(name).over(day_window).alias(f"{name}_after") for name in signals),
    )
    return intervals_df.filter("holds").drop("holds")
