"""Tests for how much data the feature table shuffles to compute its measures."""

from shelfgap.plans.forest.feature_table import attach_measures
from shelfgap.session import DAILY_ROWS_PER_TASK, shuffles_sized_for


def test_measures_use_one_aggregate_row_per_week(spark):
    daily_df = spark.range(28).selectExpr(
        "date_add(DATE '2024-01-07', int(id % 14)) AS post_date",
        "id DIV 14 AS sku",
        "'A' AS dept_store_grade",
        *(
            f"1L AS {name}"
            for name in ("store_num", "department_id", "class_id", "style_id")
        ),
        "nullif(id % 14 * 10, 30) AS inv_oh_ut_qn",
        "id % 14 AS sls_ut_qn",
    )
    features_df = attach_measures(daily_df)
    assert spark.read.parquet(*features_df.inputFiles()).count() == 2
    first_sku_df = features_df.filter("sku = 0").orderBy("post_date")
    assert first_sku_df.select(
        "class_sales", "style_inventory", "store_dept_si"
    ).collect() == [
        (2 * n, 0 if n == 3 else 20 * n, (3 if n < 7 else 10) / 6.5) for n in range(14)
    ]


def test_shuffle_partitions_scale_up_with_row_count_but_not_down(spark):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    with shuffles_sized_for(session.range(20 * DAILY_ROWS_PER_TASK)):
        assert session.conf.get(config_key) == "20"
    with shuffles_sized_for(session.range(5)):
        assert session.conf.get(config_key) == "8"
