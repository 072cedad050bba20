"""Build the forest job's stock flags and twelve measures from the raw daily export."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap import schemas
from shelfgap.functions.dates import WEEKDAYS, posting_date, weekday_name
from shelfgap.functions.keys import series_key
from shelfgap.functions.numbers import safe_ratio
from shelfgap.functions.stock import (
    FLAG_IN_STOCK,
    FLAG_STOCKOUT,
    is_in_stock_by_units,
    is_stockout_by_units,
)
from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.operators.delivery import VERSION_ORDER, latest_versions, with_week
from shelfgap.operators.joins import attach_sku_attributes, join_back
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS, UNIT_COLUMNS
from shelfgap.session import shuffles_sized_for
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import create_scratch_dir, scratch_step, stage
from shelfgap.sources.tables import Table, read_table, get_sibling_location

# Merchandise hierarchy levels, mapped to the short names used in weekly index columns.
_LEVELS = {"department": "dept", "class": "class", "style": "style"}
_LEVEL_ID_COLUMNS = tuple(f"{level}_id" for level in _LEVELS)
# Weekly index column prefixes, mapped to their grouping columns.
_INDEX_SCOPES = {"store": "store_num", "dpt_grade": "dept_store_grade"}
# Daily total column suffixes, mapped to the source columns they sum.
_MEASURE_COLUMNS = {"inventory": "inv_oh_ut_qn", "sales": "sls_ut_qn"}
_TOTAL_COLUMNS = tuple(
    f"{level}_{measure}" for level in _LEVELS for measure in _MEASURE_COLUMNS
)
# Rows that share these keys have the same indexes and, for any given day, the same totals.
_CELL_KEYS = ("store_num", "week_start", "dept_store_grade", *_LEVEL_ID_COLUMNS)
_WEEKDAY_INDICES = range(len(WEEKDAYS))


def build_feature_table(
    spark: SparkSession, daily_source: Table | str, sku_source: Table | str, target: str
) -> PublishedTable:
    """Compute features from the daily and SKU sources and overwrite the table ``target``.

    The table has all 42 columns that the forest job reads; descriptive columns missing from the
    sources are null. If ``target`` is a table name, the current rows are available under it in the
    catalog. Rows with unparseable dates overwrite ``<target>_quarantine`` in the same way.
    """
    export_df = read_table(spark, daily_source, schemas.DAILY_STOCK)
    sku_info_df = read_table(spark, sku_source, schemas.SKU_INFO)
    invalid_dates_df = export_df.filter(posting_date(F.col("post_date")).isNull())
    PublishedTable(spark, get_sibling_location(target, "quarantine")).replace(
        invalid_dates_df
    )
    table = PublishedTable(spark, target)
    with scratch_step(), shuffles_sized_for(export_df):
        features_df = add_derived_columns(
            attach_measures(
                stage(get_latest_daily_records(export_df, sku_info_df), "days")
            )
        )
        table.replace(features_df.to(schemas.DAILY_FEATURES))
    return table


def get_latest_daily_records(export_df: DataFrame, sku_info_df: DataFrame) -> DataFrame:
    """Return the latest version of each series-day, joined with its SKU attributes."""
    latest_df = latest_versions(
        filter_valid_dates(export_df), (*VERSION_ORDER, "dept_store_grade")
    )
    daily_df = latest_df.select(*SERIES_DAY_KEYS, "dept_store_grade", *UNIT_COLUMNS)
    return attach_sku_attributes(
        daily_df, sku_info_df, *sku_info_df.drop("sku").columns
    )


def add_derived_columns(daily_df: DataFrame) -> DataFrame:
    """Add the key, weekday and flag strings, which are derived per row and need not be shuffled."""
    flag = F.when(is_in_stock_by_units(), FLAG_IN_STOCK).when(
        is_stockout_by_units(), FLAG_STOCKOUT
    )
    key = series_key(*SERIES_KEYS)
    weekday = weekday_name("post_date")
    return daily_df.withColumns(
        {"product_key": key, "dayofweek_nm": weekday, "ooo_flag": flag}
    )


def attach_measures(daily_df: DataFrame) -> DataFrame:
    """Add daily inventory and sales totals and weekly indexes for each row's groups.

    Rows are first aggregated into weekly cells, with the seven days pivoted into columns. All
    measures are computed from and joined to those cells, so the daily rows need only one join. A
    measure is null if any of its grouping keys is null.
    """
    daily_df = with_week(daily_df)
    day_offset = F.datediff("post_date", "week_start")
    daily_aggs = (
        F.sum(F.when(day_offset == day, F.col(column))).alias(f"{measure}_{day}")
        for measure, column in _MEASURE_COLUMNS.items()
        for day in _WEEKDAY_INDICES
    )
    weekly_aggs = "count(*) AS n_rows", "sum(sls_ut_qn) AS units"
    cells_df = stage(
        daily_df.groupBy(*_CELL_KEYS).agg(*map(F.expr, weekly_aggs), *daily_aggs),
        "cells",
    )
    measures_df = cells_df.select(*_CELL_KEYS)
    for weekly_df in _compute_weekly_measures(cells_df):
        join_keys = [name for name in weekly_df.columns if name in _CELL_KEYS]
        measures_df = measures_df.join(weekly_df, join_keys, "left")
    daily_totals = {name: F.col(name)[day_offset] for name in _TOTAL_COLUMNS}
    return (
        join_back(daily_df, measures_df, _CELL_KEYS)
        .withColumns(daily_totals)
        .drop("week_start")
    )


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stock-out flag and twelve measures for each series-day from the daily export."""
    dataset = Dataset(spark, data_dir)
    target = f"{create_scratch_dir(spark, 'features')}/features"
    sources = dataset.path("daily_stock"), dataset.path("sku_info")
    index_cols = (
        f"{scope}_{level}_si" for scope in _INDEX_SCOPES for level in _LEVELS.values()
    )
    base_cols = (
        *SERIES_DAY_KEYS,
        "product_key",
        "dayofweek_nm",
        "dept_store_grade",
        *_LEVEL_ID_COLUMNS,
        *UNIT_COLUMNS,
    )
    features_df = build_feature_table(spark, *sources, target).read()
    return features_df.select(*base_cols, "ooo_flag", *_TOTAL_COLUMNS, *index_cols)


def _compute_weekly_measures(cells_df: DataFrame) -> Iterator[DataFrame]:
    """Yield weekly indexes (weekly mean units / overall mean) per group, plus store daily totals.

    Window partitions have one row per week. The wide store-level DataFrames are yielded last so
    that they pass through fewer joins.
    """
    for prefix, scope in reversed(_INDEX_SCOPES.items()):
        for level, short_name in _LEVELS.items():
            group_keys = scope, f"{level}_id"
            aggs = [F.sum(name).alias(name) for name in ("n_rows", "units")]
            if scope == "store_num":
                aggs += [
                    _daily_totals(name).alias(f"{level}_{name}")
                    for name in _MEASURE_COLUMNS
                ]
            weekly_df = cells_df.groupBy(*group_keys, "week_start").agg(*aggs)
            group_window = Window.partitionBy(*group_keys)
            overall_mean = F.sum("units").over(group_window) / F.sum("n_rows").over(
                group_window
            )
            seasonal_index = safe_ratio(F.col("units") / F.col("n_rows"), overall_mean)
            yield weekly_df.withColumn(
                f"{prefix}_{short_name}_si", seasonal_index
            ).drop("n_rows", "units")


def _daily_totals(measure: str) -> Column:
    """Aggregate cells into an array of the measure's total for each day of the week."""
    return F.array(
        *(
            F.zeroifnull(F.sum(f"{measure}_{day}")).cast("double")
            for day in _WEEKDAY_INDICES
        )
    )
