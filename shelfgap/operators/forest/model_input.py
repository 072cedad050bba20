"""Prepare model input from cohort rows: screening, features and the train/validation split."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import WEEKDAYS
from shelfgap.functions.numbers import is_finite
from shelfgap.functions.stock import (
    has_stock_flag,
    is_flagged_in_stock,
    is_flagged_stockout,
    units_sold_or_raise,
)
from shelfgap.operators.forest.cohort import (
    MIN_IN_STOCK,
    deduplicate_feature_rows,
    filter_by_series_keys,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, WEEKDAY_FEATURES, ModelSpec
from shelfgap.operators.joins import join_back
from shelfgap.operators.ranking import RunningTotalsFn, apply_with_skew_handling
from shelfgap.sources.scratch import stage

TRAIN, VAL, TEST = "Train", "Val", "Test"
MODELLED = "modelled"
NULL_FEATURE = "null_feature"
TOO_FEW_IN_STOCK = "too_few_in_stock"


def has_role(*roles: str) -> Column:
    """True for the rows whose ``train_test_val`` is one of ``roles``."""
    return F.col("train_test_val").isin(*roles)


def has_all_measures(spec: ModelSpec) -> Column:
    """True unless one of the model's measures is null, NaN or infinite."""
    return F.least(F.lit(True), *map(is_finite, spec.measures))


def validation_row_count(total: Column, spec: ModelSpec) -> Column:
    """Return ``val_fraction`` of ``total``, rounded up. Decimals avoid float rounding errors."""
    return F.ceil(total * F.lit(Decimal(str(spec.val_fraction)))).cast("bigint")


def one_hot_weekday(rows: DataFrame) -> DataFrame:
    """Add seven 0/1 weekday indicators. All are 0 for a missing or misspelt weekday."""
    indicators = zip(WEEKDAY_FEATURES, WEEKDAYS)
    return rows.selectExpr(
        "*",
        *(f"int(dayofweek_nm <=> '{day}') AS {feature}" for feature, day in indicators),
    )


def decode_weekday() -> Column:
    """Return the weekday whose indicator is set, defaulting to the first in alphabetical order."""
    weekday_cases = (
        F.when(F.col(feature) == 1, day)
        for feature, day in zip(WEEKDAY_FEATURES, WEEKDAYS)
    )
    return F.coalesce(*weekday_cases, F.lit(min(WEEKDAYS)))


def select_model_input(
    cohort_df: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate cohort rows and select the model columns plus the columns in ``carry``."""
    labelled_df = cohort_df.withColumn("label", units_sold_or_raise())
    columns = (
        "product_key",
        "ooo_flag",
        "label",
        "dayofweek_nm",
        *spec.measures,
        *carry,
    )
    return deduplicate_feature_rows(labelled_df, columns)


def screen_series(
    rows: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL, *extra_aggs: Column
) -> DataFrame:
    """Aggregate model input to one row per series with row counts, ``extra_aggs``, ``status``."""
    counts = (
        F.count_if(condition).alias(name)
        for name, condition in _row_count_conditions(spec).items()
    )
    return (
        rows.groupBy("product_key")
        .agg(*counts, *extra_aggs)
        .withColumn("status", _screening_status())
    )


def filter_screened_rows(
    rows: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Filter model input to the series that pass screening, for jobs that need no random split."""
    rows = stage(rows, "input")
    return filter_by_series_keys(
        rows, stage(filter_modelled_rows(screen_series(rows, spec)), "series")
    )


def assign_random_positions(
    rows: DataFrame, spec: ModelSpec, strata: Sequence[str] = ()
) -> DataFrame:
    """Add the ``screen_series`` columns to every row and number the in-stock rows in random order.

    ``position`` is a zero-based index over a series' in-stock rows, ordered by stratum and then by
    row hash, so it is deterministic across runs and independent of other series.
    """
    add_positions = partial(_add_positions_and_status, spec=spec, strata=strata)
    return apply_with_skew_handling(
        stage(rows, "input"), ["product_key"], add_positions
    )


def split_train_val(rows: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL) -> DataFrame:
    """Add the series' ``status`` and ``n_val``, and each row's role in ``train_test_val``.

    Stock-outs form the test set. Of the in-stock rows, ``val_fraction`` (rounded up) are held out
    for validation and the rest are used for training. Rows with any other flag get a null role.
    """
    return _assign_roles(assign_random_positions(rows, spec), spec)


def split_cohort(
    cohort_df: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply ``select_model_input`` then ``split_train_val``, without staging the rows in between.

    For a typical series, deduplication and position assignment share one shuffle. Skewed series
    take a separate, more expensive branch of the same query plan.
    """

    def select_and_add_positions(
        series_df: DataFrame, totals: RunningTotalsFn
    ) -> DataFrame:
        return _add_positions_and_status(
            select_model_input(series_df, spec, carry), totals, spec
        )

    return _assign_roles(
        apply_with_skew_handling(cohort_df, ["product_key"], select_and_add_positions),
        spec,
    )


def filter_modelled_rows(rows: DataFrame) -> DataFrame:
    """Return the rows of the series that passed screening."""
    return rows.filter(F.col("status") == MODELLED).drop("status")


def skipped_series(split_df: DataFrame) -> DataFrame:
    """Return the series that failed screening, with the reason in ``status``."""
    return (
        split_df.filter(F.col("status") != MODELLED)
        .select("product_key", "status")
        .distinct()
    )


def with_series_department(rows: DataFrame) -> DataFrame:
    """Replace each row's ``department_id`` with the minimum for its series."""
    min_department_df = rows.groupBy("product_key").agg(
        F.min("department_id").alias("department_id")
    )
    return join_back(rows.drop("department_id"), min_department_df, ["product_key"])


def _add_positions_and_status(
    rows: DataFrame,
    totals: RunningTotalsFn,
    spec: ModelSpec,
    strata: Sequence[str] = (),
) -> DataFrame:
    indicators = {
        name: condition.cast("bigint")
        for name, condition in _row_count_conditions(spec).items()
    }
    order_by = [*strata, F.xxhash64("row_id", F.lit(spec.seed)), "post_date"]
    running_totals_df = totals(rows, ["product_key"], order_by, indicators)
    count_exprs = (f"{name}_total AS {name}" for name in indicators)
    positioned_df = running_totals_df.selectExpr(
        *rows.columns, *count_exprs, "n_inv_before AS position"
    )
    return positioned_df.withColumn("status", _screening_status())


def _assign_roles(positioned_df: DataFrame, spec: ModelSpec) -> DataFrame:
    n_val = validation_row_count(F.col("n_inv"), spec)
    role = F.when(is_flagged_stockout(), TEST).when(
        is_flagged_in_stock(), F.when(F.col("position") < n_val, VAL).otherwise(TRAIN)
    )
    split_df = positioned_df.withColumns({"train_test_val": role, "n_val": n_val})
    return stage(split_df.drop(*_row_count_conditions(spec), "position"), "split")


def _row_count_conditions(spec: ModelSpec) -> dict[str, Column]:
    has_known_flag = has_stock_flag()
    return {
        "n_inv": is_flagged_in_stock(),
        "n_stockout": is_flagged_stockout(),
        "n_other": ~has_known_flag,
        "n_incomplete": has_known_flag & ~has_all_measures(spec),
    }


def _screening_status() -> Column:
    return (
        F.when(F.col("n_inv") < MIN_IN_STOCK, TOO_FEW_IN_STOCK)
        .when(F.col("n_stockout") == 0, "no_stockout")
        .when(F.col("n_incomplete") > 0, NULL_FEATURE)
        .otherwise(MODELLED)
    )
