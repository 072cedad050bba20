"""Line parsing and deduplication for deliveries of the daily export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfgap.functions.csv_fields import unquote_field, split_fields, parse_bigint
from shelfgap.functions.dates import posting_date, week_start
from shelfgap.schemas import DAILY_EXPORT, SERIES_DAY_KEYS

OK = "ok"
SKIPPED_STATUSES = ("blank", "header")

# Value columns stored per series-day in the daily tables.
DAILY_VALUES = ("days_to_eol", "inv_oh_ut_qn", "sls_ut_qn")

# The latest load of a series-day wins; the value columns are only deterministic tie-breakers.
VERSION_ORDER = ("loaded_at", "sls_ut_qn", "inv_oh_ut_qn", "days_to_eol")


def is_valid_line() -> Column:
    """True for a line that holds a valid row."""
    return F.col("status") == OK


def should_quarantine() -> Column:
    """True for an invalid line that is neither blank nor a header."""
    return ~F.col("status").isin(OK, *SKIPPED_STATUSES)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and the typed export columns, null unless it is ok.

    The status is the first failed check, in the order blank, bad_shape, header, bad_date,
    bad_number and missing_value. Malformed lines never fail the job. Supports streaming DataFrames.
    """
    column_names = DAILY_EXPORT.names
    numeric_columns = [
        field.name for field in DAILY_EXPORT if field.dataType == LongType()
    ]
    fields = F.col("fields")
    text_columns = {
        f"{name}_text": unquote_field(fields[i]) for i, name in enumerate(column_names)
    }
    typed_columns = {name: F.col(f"{name}_text") for name in column_names}
    typed_columns |= {
        name: parse_bigint(typed_columns[name]) for name in numeric_columns
    }
    typed_columns["post_date"] = posting_date(typed_columns["post_date"])
    bad_number_sql = " OR ".join(
        f"{name}_text IS NOT NULL AND {name} IS NULL" for name in numeric_columns
    )
    status_sql = f"""
        CASE WHEN line_text IS NULL OR line_text = '' THEN 'blank'
             WHEN fields IS NULL THEN 'bad_shape'
             WHEN lower(post_date_text) = 'post_date' THEN 'header'
             WHEN post_date IS NULL THEN 'bad_date'
             WHEN {bad_number_sql} THEN 'bad_number'
             WHEN sku IS NULL OR store_num IS NULL OR sls_ut_qn IS NULL THEN 'missing_value'
             ELSE '{OK}' END"""
    return (
        lines.withColumn("fields", split_fields(F.col("line_text"), len(column_names)))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *lines.columns,
            "status",
            *(f"IF(status = '{OK}', {name}, NULL) AS {name}" for name in column_names),
        )
    )


def latest_versions(rows: DataFrame, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep the greatest row per series-day by ``order`` (nulls lowest) and add ``week_start``."""
    version = F.struct(*dict.fromkeys((*order, *DAILY_VALUES)))
    latest = rows.groupBy("sku", "store_num", "post_date").agg(
        F.max(version).alias("version")
    )
    return with_week(latest.select(*SERIES_DAY_KEYS, "version.*"))


def with_week(rows: DataFrame) -> DataFrame:
    """Add ``week_start``, the Sunday on or before ``post_date``."""
    return rows.withColumn("week_start", week_start("post_date"))
