"""Date format inference from the values in the data.

Each candidate format is scored by the number of values it parses as valid dates. Scores are
aggregated over all rows, so a single 31st anywhere resolves the order of day and month.
"""

import re
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if

# Supported Spark datetime patterns. Results refer to them by index, and ties go to the first.
# Two-digit years come last in a date and map to 2000-2099. A time component never shifts the date.
CANDIDATE_DATE_FORMATS = (
    "M/d/yyyy",
    "d/M/yyyy",
    "yyyy.M.d",
    "MMM d, yyyy",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy-MM-dd HH:mm:ss",
    "yyyyMMdd",
    "M-d-yyyy",
    "d-M-yyyy",
    "d-MMM-yyyy",
    "d.M.yyyy",
    "d MMM yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
    "ddMMMyyyy",
    "M/d/yy",
    "d/M/yy",
    "d.M.yy",
    "d-MMM-yy",
    "M/d/yyyy H:mm",
    "d/M/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "d/M/yyyy H:mm:ss",
    "M/d/yyyy h:mm:ss a",
    "d/M/yyyy h:mm:ss a",
    "yyyy/M/d H:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSSSSS",
    "yyyy-MM-dd HH:mm:ss 'UTC'",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS'Z'",
)

# Stripping these characters from a date string or pattern leaves only its punctuation.
_NON_PUNCTUATION_REGEX = "[A-Za-z0-9']"
# Normalize a date string to its layout: both 1/5/2024 and 31/01/2024 become 9/9/9999.
_LAYOUT_REPLACEMENTS = {
    "[0-9]": "9",
    "(?<!9)99(?!9)": "9",
    "[A-Za-z]": "a",
    "a{5,}": "aaaa",
}


class AmbiguousDateFormatError(ValueError):
    """Raised when the data does not determine whether the day or the month comes first."""


def unpivot_date_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot the non-null values of ``columns`` into ``text``, keeping ``id_columns``."""
    return df.select(*id_columns, F.explode(F.array(*columns)).alias("text")).dropna(
        subset="text"
    )


def select_best_formats(
    dates: DataFrame,
    group_keys: Sequence[str],
    formats: Sequence[str] = CANDIDATE_DATE_FORMATS,
) -> DataFrame:
    """Select the format that parses the most values in each group of ``unpivot_date_columns`` rows.

    ``spelling`` is the index of that format, or null if none matches. ``ambiguous`` is true if a
    tied format parses some value as a different date. ``n_dates`` counts the group's values,
    ``n_read`` those parsed by the best format, and ``n_readable`` those parsed by any format.
    ``candidates`` lists the formats that parse at least one value.
    """
    parsed_dates = F.col("days")
    match_counts = F.col("votes")
    best_index = F.col("spelling")
    punctuation = [_extract_pattern_punctuation(pattern) for pattern in formats]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(punctuation)), 2)
        if punctuation[a] == punctuation[b]
    ]
    parse_attempts = F.array(
        *(_try_parse_date(F.col("text"), pattern) for pattern in formats)
    )
    value_counts = (
        dates.groupBy(*group_keys, "text").count().withColumn("days", parse_attempts)
    )
    count_exprs = (
        sum_if(parsed_dates[i].isNotNull(), "count") for i in range(len(formats))
    )
    format_stats = value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_dates"),
        sum_if(F.array_max(parsed_dates).isNotNull(), "count").alias("n_readable"),
        F.array(*count_exprs).alias("votes"),
        F.array(
            *(F.bool_or(parsed_dates[a] != parsed_dates[b]) for a, b in similar_pairs)
        ).alias("disagree"),
    )
    max_matches = F.array_max(match_counts)
    conflicts = (
        (best_index == a) & (match_counts[b] == max_matches) & F.col("disagree")[i]
        for i, (a, b) in enumerate(similar_pairs)
    )
    first_max_index = F.when(
        max_matches > 0, F.array_position(match_counts, max_matches) - 1
    ).cast("int")
    return format_stats.withColumn("spelling", first_max_index).select(
        *group_keys,
        "spelling",
        F.array_max(F.array(F.lit(False), *conflicts)).alias("ambiguous"),
        "n_dates",
        max_matches.alias("n_read"),
        "n_readable",
        F.filter(F.lit(list(formats)), lambda _, i: match_counts[i] > 0).alias(
            "candidates"
        ),
    )


def parse_date_by_format_index(
    text: Column, format_index: Column, formats: Sequence[str] = CANDIDATE_DATE_FORMATS
) -> Column:
    """Parse ``text`` with the format at ``format_index``, returning null if it is invalid."""
    cases = (
        F.when(format_index == i, _try_parse_date(text, pattern))
        for i, pattern in enumerate(formats)
    )
    return F.coalesce(*cases)


def infer_formats(
    df: DataFrame, columns: Sequence[str], explicit_formats: Sequence[str] = ()
) -> list[str]:
    """Return ``explicit_formats`` plus the formats inferred for the values they do not parse.

    Values that differ in punctuation, or in the position of the year or month name, are scored
    separately, so a table may mix formats. Raises ``AmbiguousDateFormatError`` if values with the
    same layout parse as both day-first and month-first, or require a mix of the two.
    """
    dates = unpivot_date_columns(df, columns).distinct()
    for pattern in explicit_formats:
        dates = dates.filter(F.try_to_date("text", pattern).isNull())
    layout_formats = select_best_formats(
        dates.withColumn("layout", _layout_signature(F.col("text"))), ["layout"]
    )
    best_formats = sorted(layout_formats.filter("spelling IS NOT NULL").collect())
    for row in best_formats:
        if row.ambiguous or row.n_read < row.n_readable:
            candidates = row.candidates
            raise AmbiguousDateFormatError(
                f"The dates do not settle which of {candidates} they have; name it"
            )
    return [
        *explicit_formats,
        *dict.fromkeys(CANDIDATE_DATE_FORMATS[row.spelling] for row in best_formats),
    ]


def _try_parse_date(text: Column, pattern: str) -> Column:
    # A failed parse throws a costly JVM exception, so only try when the punctuation matches.
    return F.when(
        _extract_punctuation(text) == _extract_pattern_punctuation(pattern),
        F.try_to_date(text, pattern),
    )


def _layout_signature(text: Column) -> Column:
    for pattern, replacement in _LAYOUT_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _extract_punctuation(text: Column) -> Column:
    return F.regexp_replace(text, _NON_PUNCTUATION_REGEX, "")


def _extract_pattern_punctuation(pattern: str) -> str:
    return re.sub(_NON_PUNCTUATION_REGEX, "", pattern)
