"""Load the stores' display date exports, regardless of column order and date format."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.date_spellings import (
    CANDIDATE_DATE_FORMATS,
    AmbiguousDateFormatError,
    select_best_formats,
    unpivot_date_columns,
    parse_date_by_format_index,
)
from shelfgap.schemas import DISPLAY_DATES, PRESENTATION_DATES, SERIES_KEYS
from shelfgap.sources.csv_files import Options, read_csv_input
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import scratch_step, stage
from shelfgap.sources.tables import get_sibling_location

log = logging.getLogger(__name__)


class DisplayLoadResult(NamedTuple):
    """Tables written by a load: typed rows, per-file date formats and series with no start date."""

    rows: DataFrame
    files: DataFrame
    undated: DataFrame


def load_display_exports(
    spark: SparkSession,
    input_dir: str,
    target: str,
    refuse_ambiguous: bool = False,
    date_formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
    options: Options | None = None,
) -> DisplayLoadResult:
    """Overwrite the table ``target`` with the rows of all CSV files under ``input_dir``.

    Each file's columns are resolved by header, and its dates are parsed with the entry of
    ``date_formats`` that matches the most values; the rest become null. Each row also gets that
    format's index (``spelling``) and whether its file's day/month order is ``ambiguous``. Ambiguous
    files use the earlier format and log a warning, or with ``refuse_ambiguous`` fail the job before
    anything is written. A file with a missing column also fails the job before any write.

    ``<target>_files`` records each file's detected format, and ``<target>_undated`` lists the
    series with no parseable start date, which the rule-based job excludes.
    """
    options = {"recursiveFileLookup": True, **(options or {})}
    with scratch_step():
        raw_rows = read_csv_input(
            spark, input_dir, PRESENTATION_DATES, options, file_column="file"
        )
        raw_rows = stage(raw_rows, "display-lines")
        date_strings = unpivot_date_columns(raw_rows, DISPLAY_DATES, "file")
        file_formats = stage(
            select_best_formats(date_strings, ["file"], date_formats), "spellings"
        )
        _report_ambiguity(file_formats, refuse_ambiguous)

        parsed_dates = (
            parse_date_by_format_index(
                F.col(name), F.col("spelling"), date_formats
            ).alias(name)
            for name in DISPLAY_DATES
        )
        typed_rows = raw_rows.join(file_formats, "file", "left").select(
            *SERIES_KEYS, *parsed_dates, "spelling", "ambiguous"
        )
        displays = _publish_and_read(typed_rows.fillna({"ambiguous": False}), target)
        file_formats = _publish_and_read(
            file_formats, get_sibling_location(target, "files")
        )

    start_date_counts = displays.groupBy(*SERIES_KEYS).agg(
        F.count("pres_eff_date").alias("n_starts")
    )
    undated = _publish_and_read(
        start_date_counts.filter("n_starts = 0").select(*SERIES_KEYS),
        get_sibling_location(target, "undated"),
    )
    if n_undated := undated.count():
        log.warning(
            "%d series have no readable first day; see %s_undated", n_undated, target
        )
    return DisplayLoadResult(displays, file_formats, undated)


def _report_ambiguity(file_formats: DataFrame, refuse_ambiguous: bool) -> None:
    n_files, example_file = (
        file_formats.filter("ambiguous").agg(F.count("*"), F.min("file")).first()
    )
    if n_files:
        message = f"{n_files} file(s) could have the day or the month first, such as {example_file}"
        if refuse_ambiguous:
            raise AmbiguousDateFormatError(message)
        log.warning(message)


def _publish_and_read(df: DataFrame, location: str) -> DataFrame:
    table = PublishedTable(df.sparkSession, location)
    table.replace(df)
    return table.read()
