"""Ingest CSV files from a landing directory exactly once, with a per-file audit ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.operators.delivery import (
    SKIPPED_STATUSES,
    should_quarantine,
    is_valid_line,
    parse_lines,
)
from shelfgap.schemas import DAILY_EXPORT
from shelfgap.streaming.output import StreamOutput, held


def build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    """Summarize each file: line counts by status, and the date range and units of valid lines."""
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_valid_line()).alias("n_ok"),
        F.count_if(F.col("status").isin(*SKIPPED_STATUSES)).alias("n_skipped"),
        F.count_if(should_quarantine()).alias("n_bad"),
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
        F.sum("sls_ut_qn").alias("units_sold"),
    )


def start_csv_ingest(lines: DataFrame, output: StreamOutput) -> list[StreamingQuery]:
    """Append to ``daily``, ``quarantine`` and ``ledger``. A file never spans micro-batches."""
    parsed_df = parse_lines(lines)
    for name, df in _build_output_tables(parsed_df).items():
        output.batches(name).create(df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            for name, df in _build_output_tables(batch_df).items():
                output.batches(name).append(df, batch_id)

    return [output.each_batch(parsed_df, "ledger", process_batch)]


def _build_output_tables(parsed_df: DataFrame) -> dict[str, DataFrame]:
    quarantine_df = parsed_df.filter(should_quarantine())
    return {
        "daily": parsed_df.filter(is_valid_line()).select(
            "file_name", *DAILY_EXPORT.names
        ),
        "quarantine": quarantine_df.selectExpr(
            "file_name", "line_text", "status AS reason"
        ),
        "ledger": build_ledger_entries(parsed_df),
    }
