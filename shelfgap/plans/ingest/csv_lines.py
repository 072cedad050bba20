"""Ingest delivered CSV lines: load valid rows into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.csv_fields import source_file_name
from shelfgap.operators.delivery import should_quarantine, is_valid_line, parse_lines
from shelfgap.operators.ranking import running_totals
from shelfgap.schemas import DAILY_EXPORT
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import create_scratch_dir, stage
from shelfgap.sources.tables import append_results

LINE_KEY = ("file_name", "line_no")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at ``path``, numbered from 1 per file. Large files remain splittable."""
    lines = spark.read.text(path).select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered = running_totals(
        lines, ["file_name"], ["block_start", "read_order"], lines=F.lit(1)
    )
    return numbered.selectExpr("file_name", "lines_before + 1 AS line_no", "line_text")


def select_quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number, text and ``reason``."""
    return parsed.filter(should_quarantine()).selectExpr(
        *LINE_KEY, "line_text", "status AS reason"
    )


def ingest_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Append valid lines to ``table_path`` and invalid ones, with a reason, to ``quarantine_path``.

    Returns every line with its status and typed values.
    """
    parsed = stage(parse_lines(lines), "lines")
    append_results(
        parsed.filter(is_valid_line()).select(*LINE_KEY, *DAILY_EXPORT.names),
        table_path,
    )
    append_results(select_quarantine_lines(parsed), quarantine_path)
    return parsed.select(*LINE_KEY, "status", *DAILY_EXPORT.names)


def daily_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily CSV and return every line with its status and, if valid, typed values."""
    work_dir = create_scratch_dir(spark, "ingest")
    lines = Dataset(spark, data_dir).daily_csv_lines
    return ingest_lines(lines, f"{work_dir}/daily", f"{work_dir}/quarantine")
