"""Leave-one-out backtest of the rule-based estimator on days with known sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import DEFAULT, round_with_confidence
from shelfgap.operators.cascade.profiles import (
    PRIOR_FLOORSET,
    PROFILE_KEYS,
    TIER_KEYS,
    cell_agg_exprs,
    choose_tier,
    cell_merge_exprs,
    period_bucket,
    add_tier_totals,
    prior_floorset_sum,
)
from shelfgap.operators.cascade.states import IN_STOCK
from shelfgap.plans.cascade.steps import load_states
from shelfgap.schemas import SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset

# Totals used to compute a profile's mean. Its date counts do not affect the estimated units.
_MEAN_INPUT_COLUMNS = ("n_rows", "units")


def backtest(states: DataFrame) -> DataFrame:
    """Compute the leave-one-day-out error on in-stock rows, per store and method.

    Each series-day's contribution is subtracted from the tier totals, so profiles are not
    recomputed per row. Neither the prelaunch rule nor the cap is applied.
    """
    leave_one_out_totals = {}
    for tier in TIER_KEYS:
        holdout_prefix = "own_prior" if tier == PRIOR_FLOORSET else "own"
        for metric in _MEAN_INPUT_COLUMNS:
            leave_one_out_totals[f"{tier}_{metric}"] = F.col(
                f"{tier}_{metric}"
            ) - F.col(f"{holdout_prefix}_{metric}")
    estimate, _ = round_with_confidence()
    return (
        choose_tier(
            add_tier_totals(_build_backtest_cases(states)).withColumns(
                leave_one_out_totals
            )
        )
        .withColumns(
            {"estimate": estimate, "method": F.coalesce("tier", F.lit(DEFAULT))}
        )
        .groupBy("store_num", "method")
        .agg(
            F.expr("sum(n_tested) AS n_rows"),
            F.expr("sum(IF(estimate = sls_ut_qn, n_tested, 0)) AS n_hits"),
            F.expr("sum(n_tested * sls_ut_qn) AS units_sold"),
            F.expr("sum(n_tested * estimate) AS units_estimated"),
            F.expr("sum(n_tested * abs(estimate - sls_ut_qn)) / sum(n_tested) AS mae"),
        )
    )


def cascade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rule-based estimator's error by holding out each in-stock day in turn."""
    return backtest(load_states(Dataset(spark, data_dir)))


def _build_backtest_cases(states: DataFrame) -> DataFrame:
    """Aggregate in-stock rows into cells with equal units sold and series-day contributions.

    A series with two displays can have the same day in two floorsets, so a day may also contribute
    to the row's prior floorset.
    """
    day_keys = ("sku", "store_num", "post_date", "dayofweek_nm")
    holdout_totals = {}
    for metric in _MEAN_INPUT_COLUMNS:
        holdout_totals[f"own_{metric}"] = F.sum(metric).over(
            Window.partitionBy(*day_keys, "floorset")
        )
        holdout_totals[f"own_prior_{metric}"] = prior_floorset_sum(
            metric, Window.partitionBy(*day_keys)
        )
    return (
        states.filter(F.col("state") == IN_STOCK)
        .groupBy(*SERIES_DAY_KEYS, *PROFILE_KEYS, "sls_ut_qn")
        .agg(*cell_agg_exprs())
        .withColumns({**holdout_totals, "period": period_bucket()})
        .groupBy("store_num", *PROFILE_KEYS, "period", "sls_ut_qn", *holdout_totals)
        .agg(*cell_merge_exprs())
        .withColumn("n_tested", F.col("n_rows"))
    )
