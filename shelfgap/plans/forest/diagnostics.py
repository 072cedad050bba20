"""Feature importance, calibration and validation metrics for the per-series models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import deterministic_sum
from shelfgap.functions.stock import is_flagged_in_stock
from shelfgap.operators.forest.estimate import score_split
from shelfgap.operators.forest.learning import PER_SERIES, impurity_decrease
from shelfgap.operators.forest.model_input import (
    TRAIN,
    VAL,
    has_role,
    filter_modelled_rows,
    one_hot_weekday,
    with_series_department,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.operators.joins import join_back, disable_broadcast
from shelfgap.operators.metrics import area_under_roc
from shelfgap.plans.forest.steps import load_split
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import stage


def compute_feature_importance(
    split_df: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Compute each feature's share of the total impurity decrease in each series' forest.

    The join and the ranking both partition by series, so the feature rows are shuffled only once.
    """
    modelled_df = filter_modelled_rows(split_df)
    map_entries_sql = ", ".join(
        f"'{name}', min({name}) < max({name})" for name in spec.features
    )
    variation_df = (
        one_hot_weekday(modelled_df.filter(is_flagged_in_stock()))
        .groupBy(*PER_SERIES)
        .agg(F.expr(f"map({map_entries_sql}) AS varying"))
    )
    rank_window = Window.partitionBy(*PER_SERIES).orderBy(F.desc("decrease"), "feature")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    importance = F.coalesce(
        F.try_divide("decrease", F.sum("decrease").over(full_window)), F.lit(0.0)
    )
    rank = F.row_number().over(rank_window.orderBy(F.desc("importance"), "feature"))
    return (
        impurity_decrease(modelled_df.filter(has_role(TRAIN)), spec)
        .join(disable_broadcast(variation_df), list(PER_SERIES))
        .withColumn("varies", F.expr("varying[feature]"))
        .select(*PER_SERIES, "feature", "varies", importance.alias("importance"))
        .withColumn("position", rank)
    )


def compute_calibration(scored_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the accuracy of scored rows per bin of top-class probability, including empty bins."""
    confidence = F.col("max_prob")
    mean_confidence = deterministic_sum(confidence) / F.count("*")
    bin_index = F.least(F.floor(confidence * n_bins), F.lit(n_bins - 1)).cast("int")
    counts_df = scored_df.groupBy(bin_index.alias("bin")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(pred = label) AS n_hits"),
        # Clamp the mean so that floating-point error cannot push it out of its bin.
        F.greatest(
            F.min(confidence), F.least(F.max(confidence), mean_confidence)
        ).alias("mean_confidence"),
    )
    bins_df = scored_df.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    filled_df = bins_df.join(counts_df, "bin", "left").fillna(0, ["n_rows", "n_hits"])
    return filled_df.selectExpr(
        "bin",
        "sum(n_rows) OVER () AS total_val",
        "n_rows",
        "n_hits",
        "try_divide(n_hits, n_rows) AS hit_rate",
        "mean_confidence",
    )


def build_quality_report(
    split_df: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Compute validation metrics per department, plus an overall row with a null department.

    ``sale_auc`` is the ROC AUC of the predicted probability of selling at least one unit.
    ``split_df`` must include ``department_id``.
    """
    scored_df = score_split(with_series_department(split_df), spec, VAL)
    sale_probs_sql = (
        "zip_with(labels, chances, (units, chance) -> IF(units > 0, chance, 0D))"
    )
    # Round to 12 decimal places so that equal probabilities tie, whichever classes were summed.
    sale_score_sql = (
        f"rint(aggregate({sale_probs_sql}, 0D, (sum, chance) -> sum + chance) * 1e12)"
    )
    val_df = scored_df.selectExpr(
        *PER_SERIES,
        "department_id",
        "n_val",
        "label",
        "pred",
        f"{sale_score_sql} AS sale_score",
    )
    val_df = stage(val_df.withColumn("sold", F.col("label") > 0), "validated")
    val_df = val_df.withColumn(
        "department_id", F.expr("explode(array(department_id, NULL))")
    )
    metrics_df = val_df.groupBy("department_id").agg(
        F.expr("count(DISTINCT product_key) AS n_series"),
        F.expr("count(*) AS n_val"),
        F.expr("count_if(n_val = 1) AS thin_series"),
        F.expr("avg(int(pred = label)) AS accuracy"),
        F.expr("avg(abs(pred - label)) AS mae"),
    )
    auc_df = area_under_roc(val_df, ["department_id"], "sale_score", "sold")
    return join_back(
        metrics_df, auc_df.withColumnRenamed("auc", "sale_auc"), ["department_id"]
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of the ten features in each series' model."""
    return compute_feature_importance(load_split(Dataset(spark, data_dir)))


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models' top-class probability with their accuracy on validation rows."""
    return compute_calibration(
        score_split(load_split(Dataset(spark, data_dir)), DEPARTMENT_MODEL, VAL)
    )


def forest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the per-series validation results by department and overall."""
    return build_quality_report(load_split(Dataset(spark, data_dir), "department_id"))
