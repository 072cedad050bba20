"""Run the forest job from the raw daily export, for chains without a data warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.stock import is_flagged_stockout
from shelfgap.operators.forest.cohort import DEPARTMENTS
from shelfgap.operators.forest.model_input import (
    TEST,
    TOO_FEW_IN_STOCK,
    TRAIN,
    has_role,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.plans.forest.feature_table import build_feature_table
from shelfgap.plans.forest.job import ForestRun, run_forest
from shelfgap.plans.forest.saved_models import SCORED
from shelfgap.schemas import SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import create_scratch_dir
from shelfgap.sources.tables import Table


def run_from_export(
    spark: SparkSession,
    daily_source: Table | str,
    sku_source: Table | str,
    features_location: str,
    target: Table | str,
    spec: ModelSpec = DEPARTMENT_MODEL,
    departments: Sequence[int] = DEPARTMENTS,
) -> DataFrame:
    """Publish features to ``features_location``, run the forest job on them and append to ``target``.

    The feature table also serves as the flag table, and is overwritten on a rerun (see
    ``build_feature_table``). Returns the output of ``reconcile_stockouts`` for this run.
    """
    feature_table = build_feature_table(
        spark, daily_source, sku_source, features_location
    )
    run = run_forest(
        spark, features_location, features_location, target, spec, departments
    )
    return reconcile_stockouts(feature_table.read(), run, departments)


def reconcile_stockouts(
    features_df: DataFrame, run: ForestRun, departments: Sequence[int] = DEPARTMENTS
) -> DataFrame:
    """Return each stock-out in a built feature table with its estimate, or a reason in ``status``.

    A series in ``departments`` that the run neither modelled nor skipped was ineligible. Since it
    has a stock-out, the only possible reason is too few in-stock days.
    """
    train_by_series = run.results.filter(has_role(TRAIN)).groupBy("product_key")
    series_df = train_by_series.agg(
        F.lit(SCORED).alias("status"), F.count("*").alias("n_train")
    )
    series_df = series_df.unionByName(
        run.skipped.drop("model"), allowMissingColumns=True
    )
    estimate_cols = ("pred", "max_prob", "accuracy")
    scores_df = run.results.filter(has_role(TEST)).select(
        *SERIES_DAY_KEYS, *estimate_cols
    )
    is_in_scope = F.col("department_id").isin(list(departments))
    status = F.when(is_in_scope, F.coalesce("status", F.lit(TOO_FEW_IN_STOCK)))
    return (
        features_df.filter(is_flagged_stockout())
        .join(series_df, "product_key", "left")
        .join(scores_df, list(SERIES_DAY_KEYS), "left")
        .select(
            *(*SERIES_DAY_KEYS, "department_id", "division_id", "color_id", "size_id"),
            status.otherwise("other_department").alias("status"),
            *("n_train", *estimate_cols),
        )
    )


def forest_from_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock-out in the raw daily export with its forest estimate, or why it has none."""
    dataset = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "forest")
    sources = dataset.path("daily_stock"), dataset.path("sku_info")
    return run_from_export(
        spark, *sources, f"{work_dir}/features", f"{work_dir}/results"
    )
