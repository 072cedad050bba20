"""Fit and persist the per-series models, then score later stock-outs without refitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators.forest.learning import PER_SERIES, fit_models, score_with_models
from shelfgap.operators.forest.model_input import (
    NULL_FEATURE,
    has_all_measures,
    filter_screened_rows,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.plans.forest.steps import load_model_input
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.lookups import read_lookup_table, write_lookup_table
from shelfgap.sources.scratch import create_scratch_dir, stage
from shelfgap.sources.tables import append_results

SCORED, NO_MODEL = "scored", "no_model"

# Readers buffer up to one row group, and a model is thousands of times larger than a typical row.
_MODEL_FILE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def save_models(
    train: DataFrame,
    path: str,
    spec: ModelSpec = DEPARTMENT_MODEL,
    models_per_file: int = 500,
) -> None:
    """Fit a forest per series and save it, with its features and labels, to a new directory.

    The models are sorted by series key, and therefore by store. Scoring reads only the files that
    contain the requested series, so smaller files suit smaller batches.
    """
    options = _MODEL_FILE_OPTIONS | {"maxRecordsPerFile": models_per_file}
    write_lookup_table(fit_models(train, spec), path, PER_SERIES, **options)


def score_stockouts(
    stockouts: DataFrame, models_path: str, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Score model input rows using only the saved models.

    Every row is returned with a ``status``: scored, no_model or null_feature. ``n_train`` is the
    series' training row count; ``pred`` and ``max_prob`` are null for unscored rows.
    """
    stockouts = stage(stockouts, "requests")
    models = read_lookup_table(models_path, stockouts)
    train_counts = models.select(*PER_SERIES, "n_train")
    status = (
        F.when(F.col("n_train").isNull(), NO_MODEL)
        .when(has_all_measures(spec), SCORED)
        .otherwise(NULL_FEATURE)
    )
    with_status = stockouts.join(train_counts, list(PER_SERIES), "left").withColumn(
        "status", status
    )
    with_status = with_status.fillna({"n_train": 0})
    scored = score_with_models(
        with_status.filter(F.col("status") == SCORED), models, spec
    )
    return scored.select(*with_status.columns, "pred", "max_prob").unionByName(
        with_status.filter(F.col("status") != SCORED), allowMissingColumns=True
    )


def forest_store_and_score(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 11)
) -> DataFrame:
    """Save models trained on dates before ``cutoff`` and score the stock-outs on or after it."""
    work_dir = create_scratch_dir(spark, "models")
    screened = filter_screened_rows(load_model_input(Dataset(spark, data_dir)))
    before_cutoff = F.col("post_date") < F.lit(cutoff)

    save_models(
        screened.filter(is_flagged_in_stock() & before_cutoff), f"{work_dir}/models"
    )
    scored = score_stockouts(
        screened.filter(is_flagged_stockout() & ~before_cutoff), f"{work_dir}/models"
    )
    columns = ("product_key", "post_date", "status", "n_train", "pred", "max_prob")
    return append_results(scored.select(*columns), f"{work_dir}/scores")
