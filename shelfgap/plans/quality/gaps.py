"""Detect days within a presentation period that are missing from the daily export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.operators.cascade.panel import (
    parse_posting_dates,
    parse_presentation_dates,
)
from shelfgap.operators.stretches import day_sets_to_change_events, find_date_intervals
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage


def find_gaps(daily: DataFrame, presentation: DataFrame) -> DataFrame:
    """Find intervals within the export's date range where a series is on display but has no rows.

    Periods are never exploded into days. Each one increments the ``due`` signal on its start date
    and decrements it the day after its end date, which also merges overlapping periods. A period
    with an unparseable end date is treated as open-ended.
    """
    blocks = (
        parse_posting_dates(daily)
        .groupBy(*SERIES_KEYS, day_sets.block_index("post_date").alias("block"))
        .agg(day_sets.collect("post_date").alias("reported"))
    )
    reported_events = stage(
        day_sets_to_change_events(blocks, SERIES_KEYS, "reported"), "reported"
    )
    date_range = reported_events.agg(
        F.min("day").cast("string"), F.max("day").cast("string")
    ).first()
    range_start, range_end_exclusive = (F.lit(day).cast("date") for day in date_range)

    periods = (
        parse_presentation_dates(presentation)
        .filter("pres_eff_date IS NOT NULL")
        .select(
            *SERIES_KEYS,
            F.greatest("pres_eff_date", range_start).alias("start"),
            F.least(F.date_add("pres_disc_date", 1), range_end_exclusive).alias(
                "after"
            ),
        )
    )
    due_events = periods.filter(
        range_start.isNotNull() & (F.col("start") < F.col("after"))
    ).selectExpr(
        *SERIES_KEYS, "'due' AS signal", "stack(2, start, 1, after, -1) AS (day, step)"
    )
    is_missing = F.expr("due > 0 AND reported = 0")
    gaps = find_date_intervals(
        reported_events.unionByName(due_events),
        SERIES_KEYS,
        ["due", "reported"],
        is_missing,
    )
    return gaps.selectExpr(
        *SERIES_KEYS, "start_date AS gap_start", "end_date AS gap_end", "n_days"
    )


def presentation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-display intervals that have no daily rows, which neither estimator covers."""
    dataset = Dataset(spark, data_dir)
    return find_gaps(dataset.daily_stock, dataset.presentation_dates)
