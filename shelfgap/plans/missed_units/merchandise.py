"""Missed units by merchandise: hierarchy rollup, SKU Pareto ranking and size curves.

The functions take the output of ``aggregate_series_totals`` or ``impute_stockouts``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import exact_product, safe_ratio
from shelfgap.operators.cascade.imputation import aggregate_series_totals
from shelfgap.operators.joins import attach_sku_attributes
from shelfgap.operators.ranking import running_totals
from shelfgap.plans.cascade.steps import load_panel, load_stockouts
from shelfgap.sources.dataset import Dataset

HIERARCHY = ("division", "department", "class", "style")
_METRIC_COLUMNS = ("n_rows", "stockout_rows", "units_sold", "missed_units")


def roll_up_hierarchy(series_totals: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Aggregate units sold and missed for the whole chain and at each level of the hierarchy."""
    id_columns = [f"{level}_id" for level in HIERARCHY]
    level = F.lit(["total", *HIERARCHY])[len(id_columns) - F.bit_count(F.grouping_id())]
    level_totals = (
        attach_sku_attributes(_aggregate_by_sku(series_totals), sku_info, *id_columns)
        .rollup(*id_columns)
        .agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
        )
    )
    missed = F.col("missed_units")
    missed_share = safe_ratio(missed, F.col("units_sold") + missed).alias(
        "missed_share"
    )
    return level_totals.select("level", *id_columns, *_METRIC_COLUMNS, missed_share)


def rank_skus(
    stockouts: DataFrame, band_a_percent: int = 80, band_b_percent: int = 95
) -> DataFrame:
    """Rank SKUs with missed units, descending, with ABC bands by preceding cumulative share."""
    missed = F.col("missed_units")
    per_sku = stockouts.groupBy("sku").agg(
        F.sum("sls_ut_qn_pred").alias("missed_units"),
        F.count_distinct("store_num").alias("n_stores"),
    )
    ranked = running_totals(
        per_sku.filter(missed > 0),
        [],
        [missed.desc(), "sku"],
        skus=F.lit(1),
        missed=missed,
    )
    missed_before = F.col("missed_before")
    missed_total = F.col("missed_total")

    def is_prior_share_below(percent: int) -> Column:
        return exact_product(missed_before, F.lit(100)) < exact_product(
            missed_total, F.lit(percent)
        )

    band = F.when(is_prior_share_below(band_a_percent), "A").when(
        is_prior_share_below(band_b_percent), "B"
    )
    return ranked.select(
        *per_sku.columns,
        (F.col("skus_before") + 1).alias("position"),
        ((missed_before + missed) / missed_total).alias("cumulative_share"),
        band.otherwise("C").alias("band"),
    )


def compute_size_shares(series_totals: DataFrame, sku_info: DataFrame) -> DataFrame:
    """Compute each size's share of its style's sales and demand, flagging understated sizes."""
    size_totals = (
        attach_sku_attributes(
            _aggregate_by_sku(series_totals), sku_info, "style_id", "size_id"
        )
        .dropna(subset=["style_id", "size_id"])
        .groupBy(
            *(
                F.col(name).cast("string").alias(name)
                for name in ("style_id", "size_id")
            )
        )
        .agg(
            F.expr("sum(units_sold) AS units_sold"),
            F.expr("sum(units_sold + missed_units) AS demand_units"),
        )
    )
    sold = F.col("units_sold")
    demand = F.col("demand_units")
    style_window = Window.partitionBy("style_id")
    style_sold = F.sum(sold).over(style_window)
    style_demand = F.sum(demand).over(style_window)
    has_higher_demand_share = exact_product(demand, style_sold) > exact_product(
        sold, style_demand
    )
    return size_totals.withColumns(
        {
            "sold_share": safe_ratio(sold, style_sold),
            "demand_share": safe_ratio(demand, style_demand),
            "understated": (style_sold > 0)
            & (style_demand > 0)
            & has_higher_demand_share,
        }
    )


def missed_units_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and units missed at every level of the merchandise hierarchy."""
    data = Dataset(spark, data_dir)
    return roll_up_hierarchy(aggregate_series_totals(load_panel(data)), data.sku_info)


def missed_units_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs chain-wide by missed units and classify them into A, B and C bands."""
    return rank_skus(load_stockouts(Dataset(spark, data_dir)))


def size_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each style's size distribution by sales and by demand, to guide purchasing."""
    data = Dataset(spark, data_dir)
    return compute_size_shares(aggregate_series_totals(load_panel(data)), data.sku_info)


def _aggregate_by_sku(series_totals: DataFrame) -> DataFrame:
    return series_totals.groupBy("sku").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )
