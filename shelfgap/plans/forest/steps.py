"""Intermediate results of the forest estimator, for inspection and as input to other jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgap.functions.keys import series_key
from shelfgap.operators.forest.cohort import (
    DEPARTMENTS,
    attach_flag_counts,
    count_flags_per_series,
    select_cohort,
)
from shelfgap.operators.forest.estimate import score_split
from shelfgap.operators.forest.model_input import (
    TEST,
    decode_weekday,
    filter_modelled_rows,
    one_hot_weekday,
    screen_series,
    select_model_input,
    split_cohort,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL
from shelfgap.operators.ranking import apply_with_skew_handling
from shelfgap.schemas import DAILY_FEATURES, SERIES_KEYS, SERIES_FLAGS
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.tables import Table, read_table


def read_cohort(
    spark: SparkSession,
    features: Table | str,
    flags: Table | str,
    departments: Sequence[int] = DEPARTMENTS,
) -> DataFrame:
    """Read both sources, in any format, and apply ``select_cohort``. Fails on a missing column."""
    return select_cohort(
        read_table(spark, features, DAILY_FEATURES),
        read_table(spark, flags, SERIES_FLAGS),
        departments,
    )


def extract_cohort(
    spark: SparkSession,
    features: Table | str,
    flags: Table | str,
    departments: Sequence[int] = DEPARTMENTS,
) -> DataFrame:
    """Return the deduplicated cohort rows, with all 42 columns unchanged.

    Each task holds its distinct rows in full, so series are balanced across tasks by row count.
    """
    cohort = read_cohort(spark, features, flags, departments).drop("row_id")
    return apply_with_skew_handling(
        cohort, ["product_key"], lambda df, _: df.distinct()
    )


def load_model_input(data: Dataset, *extra_columns: str) -> DataFrame:
    """Load a dataset's model input, passing through ``extra_columns`` from the feature table."""
    return select_model_input(
        select_cohort(data.daily_features, data.stock_flags), carry=extra_columns
    )


def load_split(data: Dataset, *extra_columns: str) -> DataFrame:
    """Load the model input, screen each series and assign rows to train, validation or test."""
    return split_cohort(
        select_cohort(data.daily_features, data.stock_flags), carry=extra_columns
    )


def explode_class_probabilities(scored: DataFrame) -> DataFrame:
    """Return one row per scored row and class, with P(quantity = class) and P(quantity >= class)."""
    tail_prob_expr = "aggregate(slice(chances, class_index + 1, size(chances)), 0D, (sum, p) -> sum + p)"
    by_class = scored.selectExpr("*", "posexplode(labels) AS (class_index, units)")
    return by_class.selectExpr(
        "product_key",
        "post_date",
        "class_index",
        "units",
        "chances[class_index] AS probability",
        f"IF(class_index = 0, 1D, least({tail_prob_expr}, 1D)) AS at_least",
        "units = pred AS is_pred",
    )


def series_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' in-stock and stock-out flag counts, and whether it is eligible."""
    return count_flags_per_series(Dataset(spark, data_dir).stock_flags)


def window_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flag row with its flag count and series total, to reveal one-off flags."""
    return attach_flag_counts(Dataset(spark, data_dir).stock_flags).select(
        "post_date",
        series_key(*SERIES_KEYS).alias("store_sku"),
        "ooo_flag",
        "flag_ct",
        "tot_ct",
    )


def cohort_extract(
    spark: SparkSession, data_dir: str, departments: Sequence[int] = DEPARTMENTS
) -> DataFrame:
    """Return the distinct feature rows of series in stock at least twice, but not always."""
    data = Dataset(spark, data_dir)
    sources = data.path("daily_features"), data.path("stock_flags")
    return extract_cohort(spark, *sources, departments)


def series_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which series in the cohort can be modelled, and why the others are skipped."""
    return screen_series(load_model_input(Dataset(spark, data_dir)))


def model_input_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each modelled row's label, ten features and train/validation/test assignment."""
    return one_hot_weekday(
        filter_modelled_rows(load_split(Dataset(spark, data_dir)))
    ).select(
        "product_key",
        "post_date",
        "ooo_flag",
        "label",
        *DEPARTMENT_MODEL.features,
        decode_weekday().alias("decoded_weekday"),
        "train_test_val",
        "n_val",
    )


def forest_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of each class (quantity) for every scored stock-out day."""
    split = load_split(Dataset(spark, data_dir))
    return explode_class_probabilities(score_split(split, DEPARTMENT_MODEL, TEST))
