"""Persist the rule-based estimator's statistics as lookup tables for scoring later stock-outs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import finalize_estimates
from shelfgap.operators.cascade.panel import prepare_panel
from shelfgap.operators.cascade.profiles import (
    PROFILE_GROUP_KEYS,
    build_profile_table,
    lookup_profiles,
    with_weekday,
)
from shelfgap.operators.cascade.states import classify_stock_state, summarize_series
from shelfgap.operators.joins import join_back
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.lookups import read_lookup_table, write_lookup_table
from shelfgap.sources.scratch import scratch_step, stage

ROWS_PER_FILE = 2_000_000


def save_history(
    daily: DataFrame,
    displays: DataFrame,
    history_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the first sale dates, caps and profiles of ``daily`` to a new directory.

    Profiles are partitioned by weekday, so scoring one day's stock-outs reads a seventh of them
    regardless of the number of stores. Each partition is sorted by store and style, so a lookup
    for a few stores reads only a few files. Use smaller files for smaller batches.
    """

    def write_sorted(
        df: DataFrame, name: str, sort_cols: Sequence[str], partition_by: str | None
    ) -> None:
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        path = f"{history_dir}/{name}"
        lookup_keys = sort_cols[:-1]
        write_lookup_table(
            sorted_df, path, lookup_keys, partition_by, maxRecordsPerFile=rows_per_file
        )

    panel = prepare_panel(daily, displays)
    with scratch_step():
        series = stage(summarize_series(panel).filter("active"), "series")
        profiles = stage(
            build_profile_table(classify_stock_state(panel, series)), "profiles"
        )
        series_stats = series.select(
            *SERIES_KEYS, "active", "first_sale_date", "max_units"
        )
        write_sorted(series_stats, "series", SERIES_KEYS, None)
        write_sorted(
            with_weekday(profiles),
            "profiles",
            ["weekday", "store_num", "style_id"],
            "weekday",
        )


def read_stored_profiles(stockouts: DataFrame, history_dir: str) -> DataFrame:
    """Read the profiles for the stock-outs' profile groups, pruning files by weekday and store."""
    profile_groups = stockouts.select("store_num", *PROFILE_GROUP_KEYS).distinct()
    profiles = read_lookup_table(f"{history_dir}/profiles", with_weekday(stockouts))
    return profiles.join(profile_groups, profile_groups.columns, "left_semi")


def estimate_from_history(stockouts: DataFrame, history_dir: str) -> DataFrame:
    """Estimate a panel's stock-out rows using the lookup tables written by ``save_history``.

    Series missing from the history get the method ``unscored``.
    """
    series = read_lookup_table(f"{history_dir}/series", stockouts)
    profiles = stage(read_stored_profiles(stockouts, history_dir), "profiles")
    has_history = F.col("active")
    return finalize_estimates(
        lookup_profiles(join_back(stockouts, series, SERIES_KEYS), profiles)
    ).select(
        *SERIES_DAY_KEYS,
        "floorset",
        F.when(has_history, F.col("method")).otherwise("unscored").alias("method"),
        *(
            F.when(has_history, F.col(name)).alias(name)
            for name in ("sls_ut_qn_pred", "probability")
        ),
    )
