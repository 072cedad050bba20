"""Streaming jobs on warehouse flags: weekly rates, eligibility, open outages and mismatches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.functions import day_sets
from shelfgap.functions.keys import series_key
from shelfgap.functions.stock import is_flagged_stockout
from shelfgap.operators.delivery import with_week
from shelfgap.operators.flag_history import (
    eligibility_facts,
    merge_eligibility_facts,
    merge_outage_facts,
    outage_facts,
)
from shelfgap.operators.forest.cohort import is_eligible
from shelfgap.operators.joins import join_back
from shelfgap.operators.readings import (
    FLAG,
    UNITS,
    aggregate_status_days,
    status_days_column,
)
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.streaming.output import StreamOutput, BatchHandler
from shelfgap.streaming.replay import replay_as_stream

STORE_WEEK_KEYS = ("store_num", "week_start")
ALERT_DAYS = 7

# Tables with one row per series are partitioned into ranges of this many store numbers.
STORE_GROUP, STORES_PER_GROUP = "store_group", 16

Transform = Callable[[DataFrame], DataFrame]


def start_weekly_rates(flags: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Maintain each store's weekly stock-out rate in ``weekly``, counting each series-day once.

    ``series_weeks`` tracks the days seen as one pair of bitmasks per series and week. Only the
    weeks affected by a micro-batch are read and recomputed.
    """
    state_table = output.table("series_weeks", partition_by="week_start")
    weekly_table = output.table("weekly", partition_by="week_start")

    def merge_day_sets(days_df: DataFrame) -> DataFrame:
        agg_exprs = (F.bit_or(name).alias(name) for name in ("any_flag", "out"))
        return days_df.groupBy(*STORE_WEEK_KEYS, "sku").agg(*agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Days in the same week always map to different bits, so no block number is needed.
        days_df = batch_df.groupBy(*STORE_WEEK_KEYS, "sku").agg(
            day_sets.collect("post_date").alias("any_flag"),
            day_sets.collect("post_date", is_flagged_stockout()).alias("out"),
        )
        by_store_week = state_table.merge(days_df, merge_day_sets, batch_id).groupBy(
            *STORE_WEEK_KEYS
        )
        counts_df = by_store_week.agg(
            F.sum(day_sets.size("any_flag")).alias("n_days"),
            F.sum(day_sets.size("out")).alias("stockout_days"),
        )
        rates_df = counts_df.selectExpr("*", "stockout_days / n_days AS stockout_rate")
        weekly_table.replace_partitions(rates_df, batch=batch_id)

    return [output.each_batch(with_week(flags), "weekly", process_batch)]


def start_eligibility(flags: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Maintain the model-eligible series in ``eligible``, with the date each first qualified.

    Each micro-batch is aggregated and merged into ``flag_counts``, which has one fixed-size row
    per series. Only the affected store groups are read and written.
    """

    def select_eligible(state_df: DataFrame) -> DataFrame:
        return state_df.filter(
            is_eligible(F.col("n_inv"), F.expr("n_inv + n_other"))
        ).select(
            series_key(*SERIES_KEYS).alias("store_sku"),
            *("n_inv", "n_other"),
            F.greatest(F.array_max("first_in_dates"), "first_other_date").alias(
                "eligible_from"
            ),
            STORE_GROUP,
        )

    transforms = eligibility_facts, merge_eligibility_facts, select_eligible
    process_batch = _make_series_state_handler(
        output, "flag_counts", "eligible", *transforms
    )
    return [output.each_batch(flags, "eligible", process_batch)]


def start_open_outages(
    flags: DataFrame, output: StreamOutput, alert_days: int = ALERT_DAYS
) -> list[StreamingQuery]:
    """Maintain the currently out-of-stock series in ``outages``, removing those back in stock.

    Each micro-batch is aggregated and merged into ``open_days``, which holds each series' last
    in-stock date and later stock-out dates. Only the affected store groups are read and written.
    """

    def select_open_outages(state_df: DataFrame) -> DataFrame:
        return state_df.filter("size(open_dates) > 0").selectExpr(
            *SERIES_KEYS,
            "last_in_date",
            "array_min(open_dates) AS out_since",
            "array_max(open_dates) AS last_out_date",
            "bigint(size(open_dates)) AS out_days",
            f"size(open_dates) >= {alert_days} AS alert",
            STORE_GROUP,
        )

    transforms = outage_facts, merge_outage_facts, select_open_outages
    process_batch = _make_series_state_handler(
        output, "open_days", "outages", *transforms
    )
    return [output.each_batch(flags, "outages", process_batch)]


def start_mismatches(
    daily: DataFrame, flags: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Append each series-day whose flag contradicts its units to ``mismatches``, exactly once.

    A stream-stream join would keep every row of both inputs indefinitely. The state here is a few
    bitmasks per series and block of days, and a micro-batch reads only the weeks of its mismatches.
    """
    masks_by_kind = {
        "false_stockout": day_sets.intersect(
            status_days_column(FLAG, "out"), status_days_column(UNITS, "in")
        ),
        "false_in_stock": day_sets.intersect(
            status_days_column(FLAG, "in"), status_days_column(UNITS, "out")
        ),
    }
    mismatches_df = (
        aggregate_status_days(daily, flags)
        .select(
            *SERIES_KEYS,
            "block",
            day_sets.explode_sets(masks_by_kind).alias("kind", "days"),
        )
        .filter("days != 0")
        .withColumn(
            "post_date", F.explode(day_sets.to_dates(F.col("days"), F.col("block")))
        )
        .select(*SERIES_DAY_KEYS, "kind")
        .transform(with_week)
    )
    table = output.batches("mismatches", partition_by="week_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.exists():
            batch_df = join_back(
                batch_df,
                table.read_beside(batch_df),
                mismatches_df.columns,
                "left_anti",
            )
        table.append(batch_df, batch_id)

    return [output.each_update(mismatches_df, "mismatches", process_batch)]


def stream_weekly_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flags as a stream and return each store's weekly stock-out rate."""
    return (
        replay_as_stream(start_weekly_rates, Dataset(spark, data_dir).stock_flags)
        .table("weekly")
        .read()
    )


def stream_series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flags and return the model-eligible series with the date each first qualified."""
    output = replay_as_stream(start_eligibility, Dataset(spark, data_dir).stock_flags)
    return output.table("eligible").read().drop(STORE_GROUP)


def stream_open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flags and return the series still out of stock, with an alert after a week."""
    output = replay_as_stream(start_open_outages, Dataset(spark, data_dir).stock_flags)
    return output.table("outages").read().drop(STORE_GROUP)


def stream_flag_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the flags and daily rows and return series-days whose flag contradicts the units."""
    dataset = Dataset(spark, data_dir)
    output = replay_as_stream(
        start_mismatches, dataset.daily_stock, dataset.stock_flags
    )
    return output.batches("mismatches").read().drop("week_start")


def _make_series_state_handler(
    output: StreamOutput,
    state_name: str,
    report_name: str,
    aggregate: Transform,
    merge: Transform,
    build_report: Transform,
) -> BatchHandler:
    """Build a batch handler that updates the state and report for the affected store groups."""
    state_table, report_table = (
        output.table(name, STORE_GROUP) for name in (state_name, report_name)
    )

    def with_store_group(df: DataFrame) -> DataFrame:
        return df.withColumn(STORE_GROUP, F.expr(f"store_num DIV {STORES_PER_GROUP}"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = state_table.partitions_of(with_store_group(batch_df))
        facts_df = aggregate(batch_df)
        if state_table.exists():
            facts_df = facts_df.unionByName(
                state_table.read(partitions).drop(STORE_GROUP)
            )
        state_table.replace_partitions(
            with_store_group(merge(facts_df)), batch=batch_id
        )
        report_table.replace_partitions(
            build_report(state_table.read(partitions)), partitions, batch_id
        )

    return process_batch
