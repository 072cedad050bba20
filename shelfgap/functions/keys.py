"""String keys and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a null attribute in published results. It groups and joins like any other value,
# so a store's SKUs that have no style are comparable with one another.
NULL_PLACEHOLDER = "nan"


def series_key(first_col: str, second_col: str) -> Column:
    """Concatenate two id columns with a hyphen; null if either is null."""
    return F.concat(
        F.col(first_col).cast("string"), F.lit("-"), F.col(second_col).cast("string")
    )


def to_key_string(column: str) -> Column:
    """Cast the column to a string, replacing null with ``NULL_PLACEHOLDER``."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PLACEHOLDER))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns' values that is deterministic across runs.

    Spark's hash skips nulls, so each value is followed by its null flag. Otherwise (1, null) and
    (null, 1) would collide.
    """
    values_and_flags = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"xxhash64({values_and_flags})")
