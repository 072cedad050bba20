"""Structured Streaming sources for files that arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfgap.functions.csv_fields import source_file_name

# Micro-batch size limit when processing a backlog. A larger file gets a batch of its own.
MAX_BATCH_BYTES = 64 << 30


def watch_parquet_files(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from incoming Parquet files using the declared schema."""
    return (
        _create_stream_reader(spark, max_batch_bytes).schema(schema).parquet(input_dir)
    )


def watch_csv_files(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream unparsed lines from incoming text files, each with its source file name."""
    lines = _create_stream_reader(spark, max_batch_bytes).text(input_dir)
    return lines.select(
        source_file_name().alias("file_name"), F.col("value").alias("line_text")
    )


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    )
