"""Cross-validation, time-based hold-out, leakage check and grid search for per-series models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.stock import is_flagged_in_stock
from shelfgap.operators.forest.learning import (
    PER_SERIES,
    predict_out_of_fold,
    predict_per_series,
)
from shelfgap.operators.forest.model_input import (
    TRAIN,
    VAL,
    has_role,
    validation_row_count,
    filter_modelled_rows,
    filter_screened_rows,
    assign_random_positions,
    with_series_department,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.operators.joins import join_back, disable_broadcast
from shelfgap.plans.forest.steps import load_model_input, load_split
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage

# Measures that sum the units sold by a group of SKUs, including the row's own SKU.
SALES_MEASURES = ("department_sales", "class_sales", "style_sales")


def cross_validate(
    model_input: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL, max_folds: int = 5
) -> DataFrame:
    """Compute out-of-fold predictions for every in-stock row, cross-validating within each series.

    Rows are assigned to folds round-robin, stratified by label, which balances fold sizes and
    labels. The starting fold is random, so that no fold always gets the smallest label.
    """
    shuffled = filter_modelled_rows(
        assign_random_positions(model_input, spec, strata=["label"])
    ).filter(is_flagged_in_stock())
    with_folds = shuffled.selectExpr(
        *model_input.columns,
        f"int(least(n_inv, {max_folds})) AS n_folds",
        f"int(pmod(position + hash(product_key, {spec.seed}), n_folds)) + 1 AS fold",
    )
    columns = (*PER_SERIES, "post_date", "label", "n_folds", "fold")
    scored = stage(
        predict_out_of_fold(stage(with_folds, "folds"), spec, columns), "scores"
    )
    accuracy = scored.groupBy(*PER_SERIES).agg(
        F.expr("avg(int(pred = label)) AS cv_accuracy")
    )
    return join_back(scored, accuracy, PER_SERIES)


def validate_on_latest_days(
    model_input: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Predict each series' latest in-stock dates from earlier ones, with a majority baseline."""
    in_stock = filter_screened_rows(model_input, spec).filter(is_flagged_in_stock())
    series_day_keys = [*PER_SERIES, "post_date"]
    series_window = Window.partitionBy(*PER_SERIES)
    dates = (
        in_stock.select(series_day_keys)
        .distinct()
        .withColumn("n_dates", F.count("*").over(series_window))
    )
    recency_rank = F.row_number().over(series_window.orderBy(F.desc("post_date")))
    is_held_out = (recency_rank <= validation_row_count(F.col("n_dates"), spec)).alias(
        "held_out"
    )
    dates = dates.filter("n_dates >= 2").select(*series_day_keys, is_held_out)
    holdout_split = stage(
        join_back(in_stock, disable_broadcast(dates), series_day_keys, "inner"),
        "holdout",
    )

    train = holdout_split.filter("NOT held_out")
    label_counts = train.groupBy(*PER_SERIES, "label").agg(F.count("*").alias("n"))
    baseline = label_counts.groupBy(*PER_SERIES).agg(
        F.expr("sum(n) AS n_train"),
        F.expr("min_by(label, struct(-n, label)) AS baseline_pred"),
    )
    scored = predict_per_series(train, holdout_split.filter("held_out"), spec)
    return join_back(scored, baseline, PER_SERIES).select(
        *series_day_keys, "label", "n_train", "baseline_pred", "pred", "max_prob"
    )


def measure_leakage(split: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL) -> DataFrame:
    """Compare validation metrics per department with and without target leakage.

    The sales measures include a row's own units. That helps on validation rows but not on
    stock-outs, whose own units are 0. The ``blind`` metrics subtract those units, so they reflect
    the expected performance on stock-outs. ``split`` must include ``department_id``.
    """
    modelled = filter_modelled_rows(split)
    val = with_series_department(modelled).filter(has_role(VAL))
    masked_units = F.when(F.col("blind"), F.col("label")).otherwise(0)
    val_variants = val.withColumn("blind", F.explode(F.lit([False, True]))).withColumns(
        {
            name: F.col(name) - masked_units
            for name in spec.measures
            if name in SALES_MEASURES
        }
    )
    scored = predict_per_series(modelled.filter(has_role(TRAIN)), val_variants, spec)
    return scored.groupBy("department_id").agg(
        F.expr("count_if(blind) AS n_val"),
        F.expr("sum(label) FILTER (WHERE blind) AS units_sold"),
        F.expr("sum(pred) FILTER (WHERE NOT blind) AS predicted_units"),
        F.expr("sum(pred) FILTER (WHERE blind) AS blind_units"),
        F.expr("avg(int(pred = label)) FILTER (WHERE NOT blind) AS accuracy"),
        F.expr("avg(int(pred = label)) FILTER (WHERE blind) AS blind_accuracy"),
    )


def run_grid_search(
    split: DataFrame,
    spec: ModelSpec = DEPARTMENT_MODEL,
    depths: Sequence[int] = (3, 6, 0),
    split_features: Sequence[int] = (3, 10),
) -> DataFrame:
    """Compute validation accuracy per department and hyperparameter combination.

    A depth-limited tree is a truncation of the full tree, so one forest serves all ``depths``.
    Ties go to the simplest model. ``split`` must include ``department_id``.
    """
    modelled = filter_modelled_rows(split)
    train = modelled.filter(has_role(TRAIN))
    val = with_series_department(modelled).filter(has_role(VAL))
    predictions = (
        predict_per_series(
            train, val, replace(spec, split_features=n), depths=depths
        ).withColumn("split_features", F.lit(n))
        for n in split_features
    )
    scores = (
        reduce(DataFrame.unionByName, predictions)
        .groupBy("department_id", "max_depth", "split_features")
        .agg(
            F.expr("count(DISTINCT product_key) AS n_series"),
            F.expr("count(*) AS n_val"),
            F.expr("count_if(pred = label) AS n_hits"),
        )
    )
    rank_window = Window.partitionBy("department_id").orderBy(
        F.desc("n_hits"), F.nullifzero("max_depth").asc_nulls_last(), "split_features"
    )
    is_best = F.row_number().over(rank_window) == 1
    return scores.withColumns(
        {"accuracy": F.expr("n_hits / n_val"), "is_best": is_best}
    )


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of each series' model on all its in-stock days."""
    return cross_validate(load_model_input(Dataset(spark, data_dir)))


def forest_time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each series' model on its latest in-stock days against a majority-class baseline."""
    return validate_on_latest_days(load_model_input(Dataset(spark, data_dir)))


def forest_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much validation accuracy comes from features that include a row's own sales."""
    return measure_leakage(load_split(Dataset(spark, data_dir), "department_id"))


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best tree depth and number of features per split for each department."""
    return run_grid_search(load_split(Dataset(spark, data_dir), "department_id"))
