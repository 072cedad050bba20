"""Breakdown of how each stock-out estimate was derived, so that planners can audit it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import (
    round_with_confidence,
    finalize_estimates,
)
from shelfgap.operators.cascade.profiles import (
    TIER_KEYS,
    join_stockouts_to_tiers,
    add_tier_totals,
    aggregate_cells,
)
from shelfgap.plans.cascade.steps import load_states
from shelfgap.schemas import SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset


def explain_estimates(states: DataFrame) -> DataFrame:
    """Return each stock-out with every tier's mean, the selected rule and the cap.

    A tier's mean is null if it has no in-stock rows. ``uncapped_units`` is the selected rule's
    estimate before ``max_units`` is applied.
    """
    tier_means = {f"{tier}_mean": _mean_units(tier) for tier in TIER_KEYS}
    estimate = finalize_estimates(
        join_stockouts_to_tiers(
            states, add_tier_totals(aggregate_cells(states)).withColumns(tier_means)
        )
    )
    units, _ = round_with_confidence()
    return estimate.select(
        *SERIES_DAY_KEYS,
        "floorset",
        "first_sale_date",
        *tier_means,
        "method",
        F.when(F.col("method") == F.col("tier"), units)
        .otherwise(0)
        .alias("uncapped_units"),
        "max_units",
        "sls_ut_qn_pred",
    )


def cascade_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier means, selected rule and effect of the cap for every stock-out."""
    return explain_estimates(load_states(Dataset(spark, data_dir)))


def _mean_units(tier: str) -> Column:
    return F.try_divide(f"{tier}_units", f"{tier}_n_rows")
