"""Spark session settings that the jobs depend on."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache holds, and batches reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily rows compress to a few bytes each, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Number of daily rows that one task can sort or join in a few hundred megabytes of memory.
DAILY_ROWS_PER_TASK = 500_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | dict(settings or {})).getOrCreate()
    )


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = RUNTIME_DEFAULTS
) -> SparkSession:
    """Apply ``defaults`` without overriding settings already configured on the session."""
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def compute_partition_count(
    spark: SparkSession, n_items: int, items_per_partition: int
) -> int:
    """Return a partition count for work Spark cannot size, as a multiple of default parallelism."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, ceil(n_items / items_per_partition / cores))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``n_rows`` to limit task size.

    AQE sizes partitions by compressed bytes, a small fraction of the memory used by sorts and hash
    tables, and never exceeds ``spark.sql.shuffle.partitions``. Sizing is therefore left to AQE only
    when the data fits in a single wave of tasks.
    """
    spark = df.sparkSession
    n_partitions = compute_partition_count(spark, n_rows, rows_per_task)
    if n_partitions == spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n_partitions, shuffle_partitions), *keys)


@contextmanager
def shuffles_sized_for(daily: DataFrame) -> Iterator[None]:
    """Temporarily set enough shuffle partitions to process ``daily`` without spilling."""
    spark = daily.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = max(
        ceil(daily.count() / DAILY_ROWS_PER_TASK), int(spark.conf.get(conf_key))
    )
    with temporary_settings(spark, {conf_key: str(n_partitions)}):
        yield


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
