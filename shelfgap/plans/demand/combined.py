"""Compare the cascade and forest estimators and blend them into one demand table for planning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.operators.cascade.imputation import is_imputed
from shelfgap.operators.forest.estimate import predict_stockouts, score_split
from shelfgap.operators.forest.model_input import TEST, TRAIN, VAL, has_role
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL
from shelfgap.plans.cascade.steps import load_estimate, load_stockouts
from shelfgap.plans.forest.steps import load_split
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import create_scratch_dir

# Demand sources, from lowest to highest priority.
SOURCES = ("cascade", "forest", "observed")


def compare_estimators(
    cascade_stockouts: DataFrame, forest_stockouts: DataFrame
) -> DataFrame:
    """Compute each estimator's stock-out coverage and their agreement on shared days, per series."""
    cascade_df = cascade_stockouts.selectExpr(
        *SERIES_DAY_KEYS, "sls_ut_qn_pred AS cascade"
    )
    forest_df = forest_stockouts.selectExpr(*SERIES_DAY_KEYS, "pred AS forest")
    daily_df = (
        cascade_df.unionByName(forest_df, allowMissingColumns=True)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.max("cascade").alias("cascade"), F.max("forest").alias("forest"))
    )
    cascade = F.col("cascade")
    forest = F.col("forest")
    has_both = cascade.isNotNull() & forest.isNotNull()
    return daily_df.groupBy(*SERIES_KEYS).agg(
        F.count_if(has_both).alias("both_days"),
        F.count_if(forest.isNull()).alias("cascade_only_days"),
        F.count_if(cascade.isNull()).alias("forest_only_days"),
        sum_if(has_both, cascade).alias("cascade_units"),
        sum_if(has_both, forest).alias("forest_units"),
        F.count_if(cascade == forest).alias("agree_days"),
        sum_if(has_both, F.abs(cascade - forest)).alias("abs_gap"),
    )


def blend_demand(
    cascade_estimate: DataFrame, forest_predictions: DataFrame
) -> DataFrame:
    """Return one demand value per series-day from the highest-priority source available.

    Ties within a source are broken by highest units, then by highest confidence.
    """

    def source_priority(is_estimate: Column, estimator: str) -> Column:
        return F.when(is_estimate, SOURCES.index(estimator)).otherwise(
            SOURCES.index("observed")
        )

    cascade_df = cascade_estimate.select(
        *SERIES_DAY_KEYS,
        source_priority(is_imputed(), "cascade"),
        "sls_ut_qn_pred",
        "probability"
    )
    forest_df = forest_predictions.filter(has_role(TRAIN, VAL, TEST)).select(
        *SERIES_DAY_KEYS, source_priority(has_role(TEST), "forest"), "pred", "max_prob"
    )
    rank_cols = ["trust", "demand_units", "confidence"]
    candidates_df = cascade_df.union(forest_df).toDF(*SERIES_DAY_KEYS, *rank_cols)
    best_df = candidates_df.groupBy("sku", "store_num", "post_date").agg(
        F.max(F.struct(rank_cols)).alias("best")
    )
    source = F.lit(list(SOURCES))[F.col("best.trust")].alias("source")
    return best_df.select(
        *SERIES_DAY_KEYS, source, "best.demand_units", "best.confidence"
    )


def publish_demand(dataset: Dataset, location: str) -> PublishedTable:
    """Run both estimators and replace the planning table, which is partitioned by date."""
    table = PublishedTable(dataset.spark, location, partition_by="post_date")
    table.replace(
        blend_demand(load_estimate(dataset), predict_stockouts(load_split(dataset)))
    )
    return table


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-based cascade and random forest estimates for each series."""
    dataset = Dataset(spark, data_dir)
    forest_df = score_split(load_split(dataset), DEPARTMENT_MODEL, TEST)
    return compare_estimators(load_stockouts(dataset), forest_df)


def unconstrained_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per series-day: sales if in stock, else the forest or cascade fallback estimate."""
    return publish_demand(
        Dataset(spark, data_dir), create_scratch_dir(spark, "demand")
    ).read()
