"""Strict parsing of CSV lines and fields.

Spark's CSV reader silently repairs stray quotes. Quarantining requires telling those malformed
lines from valid ones, so line structure is validated with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a line into raw fields; null on a wrong field count or a stray or unclosed quote."""
    plain_fields = F.split(line, ",", n_fields + 1)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN},){{{n_fields - 1}}}{_FIELD_PATTERN}\z"
    )
    return F.when(line.contains('"'), F.when(is_well_formed, quoted_fields)).when(
        F.size(plain_fields) == n_fields, plain_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled ones; null if it is empty."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_bigint(text: Column) -> Column:
    """Parse digits with an optional minus sign and ``.0`` suffix as a bigint; null otherwise."""
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1)
    ).try_cast("bigint")


def source_file_name() -> Column:
    """Return the decoded name of the row's source file, which Spark reports URI-encoded."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
