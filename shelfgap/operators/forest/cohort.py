"""Cohort selection: the distinct feature rows of the series eligible for modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.keys import fingerprint, series_key
from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators.joins import join_back
from shelfgap.schemas import DAILY_FEATURES, SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.scratch import hint_broadcast_or_shuffle_hash, stage

DEPARTMENTS = (1, 2, 3, 4, 5)
MIN_IN_STOCK = 2

# Deduplication key for the feature table: the series-day plus a hash of all columns.
ROW_KEY = (*SERIES_DAY_KEYS, "row_id")


def is_eligible(
    n_in_stock: Column, n_rows: Column, min_in_stock: int = MIN_IN_STOCK
) -> Column:
    """True if a series has enough in-stock rows to train on but was not always in stock."""
    return (n_in_stock >= min_in_stock) & (n_in_stock < n_rows)


def count_flags_per_series(
    flags: DataFrame, min_in_stock: int = MIN_IN_STOCK
) -> DataFrame:
    """Pivot flag counts to one row per series; the count is null for a flag that never occurs."""
    counts = flags.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("tot_ct"),
        F.count_if(is_flagged_in_stock()).alias("flag_inv"),
        F.count_if(is_flagged_stockout()).alias("flag_stockout"),
    )
    return counts.select(
        series_key("store_num", "sku").alias("store_sku"),
        *SERIES_KEYS,
        "tot_ct",
        *(F.nullifzero(name).alias(name) for name in ("flag_inv", "flag_stockout")),
        is_eligible(F.col("flag_inv"), F.col("tot_ct"), min_in_stock).alias("eligible"),
    )


def attach_flag_counts(flags: DataFrame) -> DataFrame:
    """Add the row count per series and flag (``flag_ct``) and per series (``tot_ct``)."""
    keys = [*SERIES_KEYS, "ooo_flag"]
    counts = flags.groupBy(keys).agg(F.count("*").alias("flag_ct"))
    total = F.sum("flag_ct").over(Window.partitionBy(*SERIES_KEYS))
    return join_back(flags, counts.withColumn("tot_ct", total), keys)


def find_eligible_series(
    flags: DataFrame, min_in_stock: int = MIN_IN_STOCK
) -> DataFrame:
    """Return the ``product_key`` of every eligible series."""
    return (
        count_flags_per_series(flags, min_in_stock)
        .filter("eligible")
        .selectExpr("store_sku AS product_key")
    )


def filter_by_series_keys(features: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``product_key`` is in ``keys``."""
    keys = hint_broadcast_or_shuffle_hash(keys).select("product_key")
    return join_back(features, keys, ["product_key"], "left_semi")


def filter_departments(
    features: DataFrame, departments: Sequence[int] = DEPARTMENTS
) -> DataFrame:
    """Keep the rows of the given departments."""
    return features.filter(F.col("department_id").isin(list(departments)))


def select_cohort(
    features: DataFrame, flags: DataFrame, departments: Sequence[int] = DEPARTMENTS
) -> DataFrame:
    """Select eligible series in the given departments, adding ``row_id`` and keeping duplicates.

    The hash is computed before the join, so a job that needs few columns shuffles only those. If
    there are too many series to broadcast, a shuffle hash join avoids sorting the daily rows.
    """
    department_rows = with_row_id(filter_departments(features, departments))
    eligible_series = hint_broadcast_or_shuffle_hash(
        stage(find_eligible_series(flags), "eligible")
    )
    return department_rows.join(eligible_series, "product_key").select(
        department_rows.columns
    )


def with_row_id(features: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of all 42 columns, unless it is already present."""
    if "row_id" in features.columns:
        return features
    return features.withColumn("row_id", fingerprint(DAILY_FEATURES.names))


def deduplicate_feature_rows(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all 42 columns, returning only ``ROW_KEY`` and ``columns``.

    The other columns, some of which hold long strings, are represented in the shuffle only by
    ``row_id``. Distinct rows collide only if they share a series-day and a 64-bit hash.
    """
    return with_row_id(features).select(*dict.fromkeys((*ROW_KEY, *columns))).distinct()
