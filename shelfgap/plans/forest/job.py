"""End-to-end forest job: extract, fit, validate, score and append."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.operators.forest.cohort import DEPARTMENTS
from shelfgap.operators.forest.estimate import DESCRIPTIVE_COLUMNS, estimate_by_forest
from shelfgap.operators.forest.model_input import (
    TEST,
    VAL,
    has_role,
    skipped_series,
    split_cohort,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, STYLE_MODEL, ModelSpec
from shelfgap.plans.forest.steps import read_cohort
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import release_staged, create_scratch_dir, stage
from shelfgap.sources.tables import Table, append_results, read_table

log = logging.getLogger(__name__)


class ForestRun(NamedTuple):
    """Output of one run: the result rows and the skipped series with their skip reasons."""

    results: DataFrame
    skipped: DataFrame


def run_forest(
    spark: SparkSession,
    features_source: Table | str,
    flags_source: Table | str,
    target: Table | str,
    spec: ModelSpec = DEPARTMENT_MODEL,
    departments: Sequence[int] = DEPARTMENTS,
    skipped_target: Table | str | None = None,
) -> ForestRun:
    """Fit a model for each series in the cohort and append the results to ``target``.

    Each source and the target may have its own format and options. A series that cannot be
    modelled does not fail the run. It is appended with its skip reason to ``skipped_target``, which
    defaults to ``<target>_skipped``; if neither gives a location, it is only returned.
    """
    target = Table.of(target)
    split_df = split_cohort(
        read_cohort(spark, features_source, flags_source, departments),
        spec,
        DESCRIPTIVE_COLUMNS,
    )
    estimate_df = estimate_by_forest(split_df, spec)
    results_df = append_results(estimate_df, target, repeatable=True)
    log.info("Appended %s to %s", spec.name, target)

    skipped_df = skipped_series(split_df).withColumn("model", F.lit(spec.name))
    if skipped_target or target.location:
        skipped_df = append_results(
            skipped_df, skipped_target or target.beside("skipped")
        )
    else:
        skipped_df = stage(skipped_df, "skipped")
    # Results not read back from the target still depend on the staged split and its scores.
    if results_df is not estimate_df:
        release_staged(split_df)
    return ForestRun(results_df, skipped_df)


def result_agg_exprs() -> list[Column]:
    """Return aggregates over result rows: ``n_rows``, ``n_test`` and stock-out ``missed_units``."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(has_role(TEST)).alias("n_test"),
        sum_if(has_role(TEST), "pred").alias("missed_units"),
    ]


def compare_models(results_df: DataFrame) -> DataFrame:
    """Compute coverage, missed units and validation accuracy per model and department."""
    is_correct = (F.col("pred") == F.col("sls_ut_qn")).cast("int")
    return results_df.groupBy("model", "department_id").agg(
        F.count_distinct("product_key").alias("n_series"),
        *result_agg_exprs(),
        F.avg(F.when(has_role(VAL), is_correct)).alias("val_accuracy"),
    )


def forest_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stock-out days with one random forest per series, including its validation metrics."""
    dataset = Dataset(spark, data_dir)
    target = f"{create_scratch_dir(spark, 'forest')}/results"
    return run_forest(
        spark, dataset.path("daily_features"), dataset.path("stock_flags"), target
    ).results


def forest_results_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append results for two feature sets to one table, then read it back and compare them."""
    dataset = Dataset(spark, data_dir)
    target = f"{create_scratch_dir(spark, 'forest')}/results"
    for spec in (DEPARTMENT_MODEL, STYLE_MODEL):
        run_forest(
            spark,
            dataset.path("daily_features"),
            dataset.path("stock_flags"),
            target,
            spec,
        )
    return compare_models(read_table(spark, target))
