"""Strict date parsing and retail calendar helpers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_YEAR = r"(?!0000)\d\d\d\d"
_MONTH_OR_DAY = r"\d\d?"
_YEAR_FIRST_SLASHED = rf"\A{_YEAR}/{_MONTH_OR_DAY}/{_MONTH_OR_DAY}\z"
_YEAR_FIRST_DASHED = rf"\A{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}\z"
_YEAR_LAST = rf"\A({_MONTH_OR_DAY})/({_MONTH_OR_DAY})/({_YEAR})\z"


def posting_date(text: Column) -> Column:
    """Parse ``text`` as year/month/day; null for invalid dates and any other format."""
    dashed = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_YEAR_FIRST_SLASHED), dashed).try_cast("date")


def display_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as year-month-day, year/month/day or month/day/year; null if invalid.

    ``formats`` are additional Spark datetime patterns, such as ``d-MMM-yyyy``, and are tried first.
    """
    dashed = F.when(text.rlike(_YEAR_FIRST_DASHED), text).when(
        text.rlike(_YEAR_LAST), F.regexp_replace(text, _YEAR_LAST, "$3-$1-$2")
    )
    custom_format_dates = (F.try_to_date(text, pattern) for pattern in formats)
    return F.coalesce(*custom_format_dates, dashed.try_cast("date"), posting_date(text))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the days from ``start`` to ``end`` as a bigint; negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("bigint")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def weekday_name(day: Column | str) -> Column:
    """Return the English weekday name of ``day``, regardless of locale."""
    return F.lit(list(WEEKDAYS))[F.weekday(day)]


def weekday_number(name: Column) -> Column:
    """Map exact weekday names to 1 (``Monday``) through 7 (``Sunday``); other text or null to 0."""
    return F.zeroifnull(F.array_position(F.lit(list(WEEKDAYS)), name)).cast("int")


def loaded_before(cutoff: datetime) -> Column:
    """True for rows loaded before ``cutoff``. Both timestamps are timezone-naive."""
    return F.col("loaded_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
