"""Demand profiles: sales on comparable in-stock days, aggregated at four fallback tiers.

All tiers compare days within a profile group: the same store, style and weekday.

    exact            same floorset, size and color
    any_color        same floorset and size
    style            same floorset
    prior_floorset   same size and color, in the previous floorset

Daily rows are pre-aggregated into cells, one per profile group, floorset, size, color and period.
Window functions over the cells then compute all four tiers in one shuffle. A window holds only the
few cells of one group, regardless of row count, so large stores and duplicates do not cause skew.

A tier's profile is its four ``PROFILE_TOTAL_COLUMNS``, in columns named ``<tier>_<total>``. Totals
can be added and subtracted, which lets the past-only estimate and the backtest share this module.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.dates import weekday_number
from shelfgap.functions.numbers import sum_if
from shelfgap.functions.stock import has_net_sales
from shelfgap.operators.cascade.panel import CARRYOVER, EOL, NEWNESS
from shelfgap.operators.cascade.states import (
    IN_STOCK,
    STOCKOUT,
    STORE_SCOPE,
    stockout_rows,
)
from shelfgap.operators.joins import join_back
from shelfgap.session import repartition_by_row_count
from shelfgap.sources.scratch import stage

EXACT = "exact"
ANY_COLOR = "any_color"
STYLE = "style"
PRIOR_FLOORSET = "prior_floorset"

PROFILE_GROUP_KEYS = ("style_id", "dayofweek_nm")

# Tiers in fallback order, with the key columns each adds to the profile group.
TIER_KEYS = {
    EXACT: ("floorset", "size_id", "color_id"),
    ANY_COLOR: ("floorset", "size_id"),
    STYLE: ("floorset",),
    PRIOR_FLOORSET: ("floorset", "size_id", "color_id"),
}
PROFILE_KEYS = (*PROFILE_GROUP_KEYS, *TIER_KEYS[EXACT])

NEXT_FLOORSET = {NEWNESS: CARRYOVER, CARRYOVER: EOL}

PROFILE_TOTAL_COLUMNS = ("n_rows", "units", "stock_dates", "sale_dates")

# A task holds each of its cells in several sort buffers or hash tables at once.
CELLS_PER_TASK = 150_000

_CELL_SUMS = ("n_rows", "units")
_CELL_SETS = ("stock_days", "sale_days")
_PRECEDING = (Window.unboundedPreceding, -1)


def period_bucket(past_only: bool = False) -> Column:
    """Return the time bucket of a cell: a single day if ``past_only``, where date order matters.

    Otherwise a bucket spans 63 dates on the same weekday, since a profile group has one weekday.
    """
    return (
        F.unix_date("post_date")
        if past_only
        else day_sets.block_index("post_date", every=7)
    )


def with_weekday(df: DataFrame) -> DataFrame:
    """Add the ``weekday`` number, which is the partition column of stored profiles."""
    return df.withColumn("weekday", weekday_number(F.col("dayofweek_nm")))


def cell_agg_exprs() -> list[Column]:
    """Return the expressions that aggregate the in-stock rows of a cell."""
    in_stock = F.col("state") == IN_STOCK
    return [
        F.count_if(in_stock).alias("n_rows"),
        sum_if(in_stock, "sls_ut_qn").alias("units"),
        day_sets.collect("post_date", in_stock, every=7).alias("stock_days"),
        day_sets.collect("post_date", in_stock & has_net_sales(), every=7).alias(
            "sale_days"
        ),
    ]


def cell_merge_exprs() -> list[Column]:
    """Return the expressions that roll up cells of one period to a coarser grain."""
    return [
        *(F.sum(name).alias(name) for name in _CELL_SUMS),
        *(F.bit_or(name).alias(name) for name in _CELL_SETS),
    ]


def profile_agg_exprs() -> list[Column]:
    """Return the expressions that sum cells, one per period, into ``PROFILE_TOTAL_COLUMNS``."""
    measures = (*_CELL_SUMS, *map(day_sets.size, _CELL_SETS))
    return [
        F.sum(measure).alias(total)
        for measure, total in zip(measures, PROFILE_TOTAL_COLUMNS)
    ]


def aggregate_cells(
    states: DataFrame, scope: Sequence[str] = STORE_SCOPE, past_only: bool = False
) -> DataFrame:
    """Aggregate in-stock rows into cells. Cells with only stock-outs are kept, with zero totals."""
    return (
        states.filter(F.col("state").isin(IN_STOCK, STOCKOUT))
        .groupBy(*scope, *PROFILE_KEYS, period_bucket(past_only).alias("period"))
        .agg(
            *cell_agg_exprs(),
            F.bool_or(F.col("state") == STOCKOUT).alias("has_stockout"),
        )
    )


def repartition_by_profile_group(cells: DataFrame, copies: int = 1) -> DataFrame:
    """Repartition cells by profile group, sizing partitions for ``copies`` copies of each cell."""
    cells = stage(cells, "cells")
    return repartition_by_row_count(
        cells,
        (*STORE_SCOPE, *PROFILE_GROUP_KEYS),
        copies * cells.count(),
        CELLS_PER_TASK,
    )


def add_tier_totals(
    cells: DataFrame, scope: Sequence[str] = STORE_SCOPE, past_only: bool = False
) -> DataFrame:
    """Add each tier's totals to every cell, using only earlier periods if ``past_only``.

    Cells may have a finer grain than ``aggregate_cells`` produces and keep their other columns, but
    the date counts are correct only if no date occurs in two cells with the same keys.
    """
    return add_tier_totals_prepartitioned(
        repartition_by_profile_group(cells), scope, past_only
    )


def add_tier_totals_prepartitioned(
    cells: DataFrame, scope: Sequence[str] = STORE_SCOPE, past_only: bool = False
) -> DataFrame:
    """Add tier totals without a shuffle to cells from ``repartition_by_profile_group``."""
    # A leading hash key lets the sorts distinguish groups with a single numeric comparison.
    group_keys = ("family_hash", *scope, *PROFILE_GROUP_KEYS)
    hashed_cells = cells.withColumn(
        "family_hash", F.xxhash64(*scope, *PROFILE_GROUP_KEYS)
    )

    def build_window(*keys: str) -> WindowSpec:
        base_window = Window.partitionBy(*group_keys, *keys)
        return (
            base_window.orderBy("period").rangeBetween(*_PRECEDING)
            if past_only
            else base_window
        )

    windows = {
        tier: build_window(*TIER_KEYS[tier]) for tier in (EXACT, ANY_COLOR, STYLE)
    }
    cross_floorset_window = build_window("size_id", "color_id")
    totals = {}
    for total in PROFILE_TOTAL_COLUMNS:
        for tier, window in windows.items():
            totals[f"{tier}_{total}"] = F.sum(
                _contribution_column_name(tier, total)
            ).over(window)
        prior_sum = prior_floorset_sum(
            _contribution_column_name(EXACT, total), cross_floorset_window
        )
        totals[f"{PRIOR_FLOORSET}_{total}"] = prior_sum
    tier_totals = hashed_cells.withColumns(
        _incremental_date_counts(group_keys)
    ).withColumns(totals)
    return tier_totals.selectExpr(
        *cells.drop(*_CELL_SUMS, *_CELL_SETS).columns, *totals
    )


def prior_floorset_sum(column: str, window: WindowSpec) -> Column:
    """Sum a column over the window's rows in the floorset preceding the current row's."""
    sums = []
    for earlier, later in NEXT_FLOORSET.items():
        earlier_sum = F.expr(f"sum(IF(floorset = '{earlier}', {column}, 0))").over(
            window
        )
        sums.append(F.when(F.col("floorset") == later, earlier_sum))
    return F.coalesce(*sums)


def choose_tier(tier_totals: DataFrame) -> DataFrame:
    """Select the first matching ``tier`` and its totals; all are null if no tier matches.

    A tier matches if it has at least one in-stock row, even one with no sales.
    """
    selected_columns = {
        "tier": _first_matching_tier_value({tier: f"'{tier}'" for tier in TIER_KEYS})
    }
    for total in PROFILE_TOTAL_COLUMNS:
        selected_columns[total] = _first_matching_tier_value(
            {tier: f"{tier}_{total}" for tier in TIER_KEYS}
        )
    tier_columns = (
        f"{tier}_{total}" for tier in TIER_KEYS for total in PROFILE_TOTAL_COLUMNS
    )
    return with_rates(tier_totals.withColumns(selected_columns).drop(*tier_columns))


def with_rates(profiles: DataFrame) -> DataFrame:
    """Add the mean units per in-stock row, and the share of in-stock dates that had a sale."""
    return profiles.selectExpr(
        "*",
        "units / n_rows AS mean_units",
        "sale_dates / stock_dates AS sale_probability",
    )


def attach_profiles(
    states: DataFrame, scope: Sequence[str] = STORE_SCOPE, past_only: bool = False
) -> DataFrame:
    """Return the stock-out rows of ``states``, each with its first matching tier and profile."""
    tier_totals = add_tier_totals(
        aggregate_cells(states, scope, past_only), scope, past_only
    )
    return join_stockouts_to_tiers(states, tier_totals, scope, past_only)


def join_stockouts_to_tiers(
    states: DataFrame,
    tier_totals: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    past_only: bool = False,
) -> DataFrame:
    """Join each stock-out row to its cell's tier, which is selected once per cell."""
    cell_profiles = choose_tier(tier_totals.filter("has_stockout").drop("has_stockout"))
    stockouts = stockout_rows(states).withColumn("period", period_bucket(past_only))
    return join_back(stockouts, cell_profiles, [*scope, *PROFILE_KEYS, "period"]).drop(
        "period"
    )


def shift_floorset(profiles: DataFrame) -> DataFrame:
    """Duplicate each exact profile as the ``prior_floorset`` profile of the next floorset."""
    next_floorset_map = F.create_map(
        *(F.lit(name) for pair in NEXT_FLOORSET.items() for name in pair)
    )
    floorset, tier = F.col("floorset"), F.col("tier")
    has_successor = (tier == EXACT) & floorset.isin(*NEXT_FLOORSET)
    tiers = F.when(has_successor, F.lit([EXACT, PRIOR_FLOORSET])).otherwise(
        F.array(tier)
    )
    target_floorset = F.when(
        tier == PRIOR_FLOORSET, next_floorset_map[floorset]
    ).otherwise(floorset)
    return profiles.withColumn("tier", F.explode(tiers)).withColumn(
        "floorset", target_floorset
    )


def build_profile_table(states: DataFrame) -> DataFrame:
    """Compute totals for each tier and group with in-stock rows. Keys a tier ignores are null.

    After repartitioning by profile group, the aggregations need no further shuffle or sort.
    """
    stack_expr = f"""stack(3,
        '{EXACT}', size_id, color_id,
        '{ANY_COLOR}', size_id, NULL,
        '{STYLE}', NULL, NULL) AS (tier, size_id, color_id)"""
    cells = repartition_by_profile_group(
        aggregate_cells(states.filter(F.col("state") == IN_STOCK))
    )
    profile_keys = ("tier", *STORE_SCOPE, *PROFILE_KEYS)
    return (
        cells.selectExpr(*cells.drop("size_id", "color_id").columns, stack_expr)
        .groupBy(*profile_keys, "period")
        .agg(*cell_merge_exprs())
        .groupBy(*profile_keys)
        .agg(*profile_agg_exprs())
        .transform(shift_floorset)
    )


def lookup_profiles(stockouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Like ``attach_profiles``, but using the stored output of ``build_profile_table``."""
    for tier, tier_keys in TIER_KEYS.items():
        join_keys = [*STORE_SCOPE, *PROFILE_GROUP_KEYS, *tier_keys]
        totals = (f"{total} AS {tier}_{total}" for total in PROFILE_TOTAL_COLUMNS)
        tier_profiles = profiles.filter(F.col("tier") == tier).selectExpr(
            *join_keys, *totals
        )
        stockouts = join_back(stockouts, tier_profiles, join_keys)
    return choose_tier(stockouts)


def _incremental_date_counts(group_keys: Sequence[str]) -> dict[str, Column]:
    """Count, per tier, the dates in a cell that occur in no preceding cell of the same group.

    Summing these over a group gives its distinct date count. Both windows share one sort.
    """
    period_keys = (*group_keys, "floorset", "period")
    windows = {
        ANY_COLOR: Window.partitionBy(*period_keys, "size_id").orderBy("color_id"),
        STYLE: Window.partitionBy(*period_keys).orderBy("size_id", "color_id"),
    }
    counts = {}
    for bitmask_col, total in zip(_CELL_SETS, ("stock_dates", "sale_dates")):
        counts[_contribution_column_name(EXACT, total)] = day_sets.size(bitmask_col)
        for tier, window in windows.items():
            seen = F.zeroifnull(
                F.bit_or(bitmask_col).over(window.rowsBetween(*_PRECEDING))
            )
            counts[_contribution_column_name(tier, total)] = day_sets.size(
                day_sets.difference(F.col(bitmask_col), seen)
            )
    return counts


def _contribution_column_name(tier: str, total: str) -> str:
    """Return the name of the column holding a cell's contribution to one total of a tier."""
    return total if total in _CELL_SUMS else f"{tier}_new_{total}"


def _first_matching_tier_value(sql_by_tier: Mapping[str, str]) -> Column:
    """Return the value of the first matching tier, given a SQL expression for each tier."""
    cases = (
        f"WHEN {tier}_n_rows > 0 THEN {value}" for tier, value in sql_by_tier.items()
    )
    return F.expr(f"CASE {' '.join(cases)} END")
