"""Data quality checks that count input rows violating the estimators' assumptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.dates import weekday_name
from shelfgap.functions.keys import series_key
from shelfgap.functions.numbers import sum_if
from shelfgap.functions.stock import has_stock_flag
from shelfgap.operators.cascade.panel import (
    SKU_KEYS,
    parse_posting_dates,
    parse_presentation_dates,
)
from shelfgap.operators.forest.cohort import with_row_id
from shelfgap.operators.forest.model_input import has_all_measures
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from shelfgap.sources.dataset import Dataset


def check_daily_stock(
    daily: DataFrame, sku_info: DataFrame, presentation: DataFrame
) -> DataFrame:
    """Count violations per rule in the daily export, in one scan that aggregates before joining."""
    post_date = F.col("post_date")
    on_hand = F.col("inv_oh_ut_qn")
    units_sold = F.col("sls_ut_qn")
    row_rules = {
        "unreadable_date": post_date.isNull(),
        "null_stock": on_hand.isNull(),
        "negative_stock": on_hand < 0,
        "stock_below_sales": on_hand < units_sold,
        "negative_sales": units_sold < 0,
        "null_days_to_eol": F.col("days_to_eol").isNull(),
        "wrong_weekday": post_date.isNotNull() & _has_weekday_mismatch(),
    }
    block_counts = (
        parse_posting_dates(daily)
        .groupBy(*SERIES_KEYS, day_sets.block_index(post_date))
        .agg(
            F.count("*").alias("n_rows"),
            (F.count(post_date) - day_sets.size(day_sets.collect(post_date))).alias(
                "repeated_key"
            ),
            *(
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ),
        )
        .join(_distinct_keys_with_marker(sku_info, ["sku"], "listed"), "sku", "left")
        .join(
            _distinct_keys_with_marker(presentation, SERIES_KEYS, "displayed"),
            list(SERIES_KEYS),
            "left",
        )
    )
    counts = {rule: F.sum(rule) for rule in (*row_rules, "repeated_key")}
    counts["unknown_sku"] = sum_if(F.col("listed").isNull(), "n_rows")
    counts["no_presentation"] = sum_if(F.col("displayed").isNull(), "n_rows")
    return _aggregate_rule_counts("daily_stock", block_counts, F.sum("n_rows"), counts)


def check_sku_info(sku_info: DataFrame) -> DataFrame:
    """Count violations per rule in the product master."""
    has_null_attribute = F.expr(" OR ".join(f"{name} IS NULL" for name in SKU_KEYS))
    counts = {"missing_attribute": F.count_if(has_null_attribute)}
    return _aggregate_rule_counts("sku_info", sku_info, F.count("*"), counts)


def check_presentation_dates(presentation: DataFrame) -> DataFrame:
    """Count violations per rule in the presentation periods."""
    series_counts = (
        parse_presentation_dates(presentation)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - 1 AS repeated_key"),
            F.expr("count_if(pres_eff_date IS NULL) AS unreadable_start"),
            F.expr("count_if(pres_disc_date < pres_eff_date) AS ends_before_start"),
        )
    )
    rules = ("unreadable_start", "ends_before_start", "repeated_key")
    counts = {rule: F.sum(rule) for rule in rules}
    return _aggregate_rule_counts(
        "presentation_dates", series_counts, F.sum("n_rows"), counts
    )


def check_features(
    features: DataFrame, flags: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Count the feature table's duplicate rows, conflicting days and rule violations per store."""
    row_rules = {
        "wrong_key": ~F.col("product_key").eqNullSafe(series_key("store_num", "sku")),
        "odd_flag": ~has_stock_flag(),
        "wrong_weekday": _has_weekday_mismatch(),
        "missing_feature": ~has_all_measures(spec),
        "null_department": F.col("department_id").isNull(),
    }
    day_counts = (
        with_row_id(features)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("row_id").alias("n_versions"),
            *(
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in row_rules.items()
            ),
        )
    )
    return (
        day_counts.join(
            _distinct_keys_with_marker(flags, SERIES_KEYS, "flagged"),
            list(SERIES_KEYS),
            "left",
        )
        .groupBy("store_num")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(n_rows - n_versions) AS repeated_rows"),
            F.expr("count_if(n_versions > 1) AS conflicting_days"),
            *(F.sum(rule).alias(rule) for rule in row_rules),
            sum_if(F.col("flagged").isNull(), "n_rows").alias("unflagged"),
        )
    )


def cascade_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many input rows violate each assumption of the rule-based job."""
    dataset = Dataset(spark, data_dir)
    return (
        check_daily_stock(
            dataset.daily_stock, dataset.sku_info, dataset.presentation_dates
        )
        .unionByName(check_sku_info(dataset.sku_info))
        .unionByName(check_presentation_dates(dataset.presentation_dates))
    )


def feature_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature table issues that silently drop or distort a series, per store."""
    dataset = Dataset(spark, data_dir)
    return check_features(dataset.daily_features, dataset.stock_flags)


def _has_weekday_mismatch() -> Column:
    return ~F.col("dayofweek_nm").eqNullSafe(weekday_name("post_date"))


def _distinct_keys_with_marker(
    df: DataFrame, keys: Sequence[str], marker_column: str
) -> DataFrame:
    """Return the distinct keys with a marker column that is null for unmatched left-join rows."""
    return df.select(*keys).distinct().withColumn(marker_column, F.lit(True))


def _aggregate_rule_counts(
    table_name: str, df: DataFrame, n_rows: Column, counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate a table into one row per rule, even if the table is empty."""
    totals = df.agg(
        n_rows.alias("n_rows"), *(count.alias(rule) for rule, count in counts.items())
    )
    rule_counts = totals.fillna(0).unpivot("n_rows", list(counts), "rule", "n_bad")
    return rule_counts.select(
        F.lit(table_name).alias("table_name"), "rule", "n_rows", "n_bad"
    )
