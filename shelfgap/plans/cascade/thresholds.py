"""Sensitivity of the rule-based estimate to its two life-cycle thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import deterministic_sum
from shelfgap.operators.cascade.imputation import (
    is_before_first_sale,
    finalize_estimates,
)
from shelfgap.operators.cascade.panel import SKU_KEYS, LifeCycle
from shelfgap.operators.cascade.profiles import (
    PROFILE_GROUP_KEYS,
    cell_agg_exprs,
    choose_tier,
    repartition_by_profile_group,
    cell_merge_exprs,
    period_bucket,
    add_tier_totals_prepartitioned,
)
from shelfgap.operators.cascade.states import IN_STOCK, STOCKOUT
from shelfgap.plans.cascade.steps import load_states
from shelfgap.sources.dataset import Dataset

THRESHOLD_GRID = tuple(LifeCycle(*days) for days in product((14, 21, 28), (15, 30, 45)))

_THRESHOLD_COLUMNS = ("newness_days", "eol_days")
_CELL_KEYS = ("store_num", "dayofweek_nm", *SKU_KEYS, "period", "max_units")


def sweep_thresholds(
    states: DataFrame, grid: Sequence[LifeCycle] = THRESHOLD_GRID
) -> DataFrame:
    """Compute stock-out counts and missed units per life cycle in ``grid`` and method.

    Stock states do not depend on the thresholds, so the daily rows are aggregated once. The
    aggregates are replicated per setting only after their last shuffle, and only for profile groups
    with a stock-out, since the profiles of other groups are never used.
    """
    settings = [_floorset_struct(life_cycle) for life_cycle in dict.fromkeys(grid)]
    group_window = Window.partitionBy(*PROFILE_GROUP_KEYS, "store_num")
    cells = (
        repartition_by_profile_group(
            _aggregate_day_buckets(states, grid), copies=len(settings)
        )
        .withColumn("family_n_out", F.sum("n_out").over(group_window))
        .filter("family_n_out > 0")
        .select("*", F.inline(F.array(*settings)))
        .groupBy(*_THRESHOLD_COLUMNS, *_CELL_KEYS, "floorset")
        .agg(
            *cell_merge_exprs(),
            *(F.sum(name).alias(name) for name in ("n_out", "n_unsold")),
        )
    )
    stockout_cells = choose_tier(
        add_tier_totals_prepartitioned(
            cells, ("store_num", *_THRESHOLD_COLUMNS)
        ).filter("n_out > 0")
    )
    stockouts = stockout_cells.selectExpr(
        "*", "stack(2, true, n_unsold, false, n_out - n_unsold) AS (unsold, weight)"
    )
    weight = F.col("weight")
    return (
        finalize_estimates(stockouts.filter(weight > 0), unsold=F.col("unsold"))
        .groupBy(*_THRESHOLD_COLUMNS, "method")
        .agg(
            F.sum(weight).alias("stockout_rows"),
            F.sum(weight * F.col("sls_ut_qn_pred")).alias("missed_units"),
            (deterministic_sum(weight * F.col("probability")) / F.sum(weight)).alias(
                "mean_probability"
            ),
        )
    )


def floorset_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the estimate's sensitivity to the two life-cycle thresholds over nine settings."""
    return sweep_thresholds(load_states(Dataset(spark, data_dir)))


def _aggregate_day_buckets(states: DataFrame, grid: Sequence[LifeCycle]) -> DataFrame:
    """Aggregate rows into cells, bucketing the day counts at the thresholds in ``grid``.

    Stock-outs are carried as counts (``n_out`` in total, ``n_unsold`` before the first sale) in
    cells keyed by their cap, which avoids a join between stock-outs and profiles.
    """
    is_stockout = F.col("state") == STOCKOUT
    age_boundaries = [
        life_cycle.newness_days + offset for life_cycle in grid for offset in (0, 1)
    ]
    bucketed = states.filter(F.col("state").isin(IN_STOCK, STOCKOUT)).withColumns(
        {
            "days_started": _bucketize("days_started", age_boundaries),
            "days_to_eol": _bucketize(
                "days_to_eol", [life_cycle.eol_days for life_cycle in grid]
            ),
            "period": period_bucket(),
            "max_units": F.when(is_stockout, F.col("max_units")),
        }
    )
    return bucketed.groupBy(*_CELL_KEYS, "days_started", "days_to_eol").agg(
        *cell_agg_exprs(),
        F.count_if(is_stockout).alias("n_out"),
        F.count_if(is_stockout & is_before_first_sale()).alias("n_unsold"),
    )


def _bucketize(column: str, boundaries: Sequence[int]) -> Column:
    """Map a value to its bucket's inclusive upper bound, or to ``max(boundaries) + 1`` above that.

    The result is on the same side of every boundary as the original value.
    """
    when_clauses = " ".join(
        f"WHEN {column} <= {bound} THEN {bound}" for bound in sorted(set(boundaries))
    )
    return F.expr(
        f"CASE {when_clauses} WHEN {column} IS NOT NULL THEN {max(boundaries) + 1} END"
    )


def _floorset_struct(life_cycle: LifeCycle) -> Column:
    return F.struct(
        F.lit(life_cycle.newness_days).alias("newness_days"),
        F.lit(life_cycle.eol_days).alias("eol_days"),
        life_cycle.floorset().alias("floorset"),
    )
