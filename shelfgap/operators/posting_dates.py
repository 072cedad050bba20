"""Parse each distinct date string once, for jobs that scan a stored export several times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import posting_date
from shelfgap.sources.scratch import stage


def parse_dates_via_lookup(export_df: DataFrame) -> DataFrame:
    """Parse ``post_date`` into a date, or null if it is invalid.

    The broadcast lookup stays small: it holds only valid date strings, at most four per day.
    """
    raw_df = export_df.withColumnRenamed("post_date", "date_text")
    date_strings_df = stage(raw_df.select("date_text").distinct(), "dates")
    lookup_df = date_strings_df.withColumn(
        "post_date", posting_date(F.col("date_text"))
    ).dropna()
    return raw_df.join(F.broadcast(lookup_df), "date_text", "left").select(
        export_df.columns
    )
