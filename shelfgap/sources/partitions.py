"""Parquet folders that are partitioned by one column of dates or whole numbers, never null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_values(df: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct partition values in ``df``, formatted as in directory names."""
    values_df = df.select(column).distinct().select(F.col(column).cast("string"))
    return sorted(value for (value,) in values_df.collect())


def write_partitioned(df: DataFrame, path: str, column: str | None) -> None:
    """Write a new directory, with one file per small partition and skewed ones split across tasks."""
    if column:
        df = df.hint("rebalance", column)
    df.write.parquet(path, partitionBy=column)
