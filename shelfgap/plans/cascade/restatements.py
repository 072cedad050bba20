"""Nightly job: ingest a delivery, publish the updated estimate and record the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import weekday_name
from shelfgap.operators.cascade.imputation import is_imputed
from shelfgap.operators.delivery import is_valid_line, parse_lines
from shelfgap.plans.cascade.refresh import build_output_estimate, write_estimate
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.plans.ingest.csv_lines import select_quarantine_lines
from shelfgap.plans.ingest.merge import merge_rows, write_daily_table
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.batch_folder import BatchFolder
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import create_scratch_dir, scratch_step, stage


class NightlyTables:
    """The ``daily``, ``estimate``, ``quarantine`` and ``changes`` tables under one directory.

    ``quarantine`` and ``changes`` hold one batch per delivery, keyed by delivery number.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.daily = PublishedTable(spark, f"{folder}/daily")
        self.estimate = PublishedTable(spark, f"{folder}/estimate")
        self.quarantine = BatchFolder(spark, f"{folder}/quarantine")
        self.changes = BatchFolder(spark, f"{folder}/changes")

    def start(self, daily: DataFrame, displays: DataFrame) -> None:
        """Write the initial daily table and its estimate before the first delivery."""
        with scratch_step():
            write_daily_table(daily, self.daily.path)
            write_estimate(self._days(), displays, self.estimate.path)

    def restate(
        self, lines: DataFrame, displays: DataFrame, delivery: int
    ) -> DataFrame:
        """Apply a delivery and return the estimates it changed. Delivery numbers must increase.

        Only the stores in the delivery are recomputed. Writes are idempotent per delivery number
        and the estimate is replaced last, so a run that fails at any point is safe to retry.
        """
        last_started = self.quarantine.last_batch()
        last_completed = self.estimate.last_batch()
        if last_completed < last_started != delivery:
            raise ValueError(
                f"Delivery {last_started} stopped midway and must be run again first"
            )
        if delivery > last_completed:
            with scratch_step():
                self._apply(stage(parse_lines(lines), "lines"), displays, delivery)
        return self.changes.read(delivery)

    def _apply(self, parsed_df: DataFrame, displays: DataFrame, delivery: int) -> None:
        valid_df = parsed_df.filter(is_valid_line())
        self.quarantine.append(select_quarantine_lines(parsed_df), delivery)
        merge_rows(valid_df, self.daily.path, delivery)

        affected_stores = stage(valid_df.select("store_num").distinct(), "stores")
        affected_daily = self._days().join(affected_stores, "store_num", "left_semi")
        new_estimate = build_output_estimate(
            affected_daily, displays, refreshed=True, reusable=True
        )
        store_partitions = self.estimate.partitions_of(affected_stores)
        old_estimate = self.estimate.read(store_partitions)

        merged_df = self.daily.read(self.daily.partitions_of(valid_df))
        actions = merged_df.select(*SERIES_DAY_KEYS, "action").join(
            valid_df, list(SERIES_DAY_KEYS), "left_semi"
        )
        changes = compare_estimates(old_estimate, new_estimate).join(
            actions, list(SERIES_DAY_KEYS), "left"
        )
        self.changes.append(changes.fillna({"action": "kept"}), delivery)
        self.estimate.replace_partitions(new_estimate, store_partitions, delivery)

    def _days(self) -> DataFrame:
        return self.daily.read().withColumn("dayofweek_nm", weekday_name("post_date"))


def compare_estimates(old_estimate: DataFrame, new_estimate: DataFrame) -> DataFrame:
    """Return the series-days whose missed units differ between two published estimates.

    Only stock-outs have an imputed value, so a change is ``added``, ``withdrawn`` or ``revised``.
    """

    def select_imputed_units(estimate: DataFrame, units_col: str) -> DataFrame:
        key_cols = (F.col(key).cast("bigint").alias(key) for key in SERIES_KEYS)
        units = F.col("sls_ut_qn_pred").alias(units_col)
        return estimate.filter(is_imputed()).select("post_date", *key_cols, units)

    change_type_expr = """
        CASE WHEN old_units IS NULL THEN 'added'
             WHEN new_units IS NULL THEN 'withdrawn'
             ELSE 'revised' END AS change_type"""
    return (
        select_imputed_units(old_estimate, "old_units")
        .unionByName(
            select_imputed_units(new_estimate, "new_units"), allowMissingColumns=True
        )
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.sum("old_units").alias("old_units"), F.sum("new_units").alias("new_units")
        )
        .filter("old_units IS DISTINCT FROM new_units")
        .selectExpr("*", change_type_expr)
    )


def estimate_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock-out estimates that the next delivery adds, withdraws or revises."""
    data = Dataset(spark, data_dir)
    tables = NightlyTables(spark, create_scratch_dir(spark, "nightly"))
    displays = load_displays(data)
    tables.start(data.daily_stock, displays)
    return tables.restate(data.daily_csv_lines, displays, delivery=1)
