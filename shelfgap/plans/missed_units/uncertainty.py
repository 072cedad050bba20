"""Bootstrap confidence intervals for each department's missed units."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.cascade.imputation import aggregate_series_totals
from shelfgap.operators.joins import attach_sku_attributes
from shelfgap.plans.cascade.steps import load_panel
from shelfgap.sources.dataset import Dataset


def bootstrap_departments(
    series_totals: DataFrame,
    n_resamples: int = 1000,
    tail_rank: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap each department's series to get a standard error and interval for their sum.

    The interval runs from the ``tail_rank``-th smallest sum to the ``tail_rank``-th largest. Series
    with equal totals are interchangeable, so a resample is one multinomial draw over the histogram
    of totals. This is exact, and its cost does not grow with the number of series.
    """

    def resample(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("missed_units")
        totals = histogram["missed_units"].to_numpy()
        counts = histogram["count"].to_numpy()
        rng = np.random.default_rng(histogram["seed"][0].as_py() % 2**64)
        n_series = counts.sum()
        sums = [
            rng.multinomial(n_series, counts / n_series) @ totals
            for _ in range(n_resamples)
        ]
        return pa.table(
            {
                "department_id": histogram["department_id"][:1],
                "n_series": [n_series],
                "missed_units": [counts @ totals],
                "sums": [sums],
            }
        )

    base_schema = "department_id bigint, n_series bigint, missed_units bigint"
    resampled = (
        series_totals.groupBy("department_id", "missed_units")
        .count()
        .withColumn("seed", F.xxhash64(F.lit(seed), "department_id"))
        .groupBy("department_id")
        .applyInArrow(resample, f"{base_schema}, sums array<bigint>")
        .selectExpr("*", "posexplode(sort_array(sums)) AS (rank, total)")
    )
    return resampled.groupBy("department_id", "n_series", "missed_units").agg(
        F.stddev("total").alias("std_error"),
        F.expr(f"max(total) FILTER (WHERE rank < {tail_rank}) AS low_units"),
        F.expr(
            f"min(total) FILTER (WHERE rank >= {n_resamples - tail_rank}) AS high_units"
        ),
    )


def missed_units_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's missed units with a standard error and 95% confidence interval."""
    data = Dataset(spark, data_dir)
    series_totals = aggregate_series_totals(load_panel(data))
    return bootstrap_departments(
        attach_sku_attributes(series_totals, data.sku_info, "department_id")
    )
