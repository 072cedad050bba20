"""Numeric helpers that guard against nulls, division by zero, overflow and nondeterminism."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the group's rows that meet ``condition``; 0 if none do."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def exact_product(first: Column, second: Column) -> Column:
    """Multiply two bigints without overflow, for comparing fractions exactly."""
    return first.cast("decimal(19,0)") * second.cast("decimal(19,0)")


def deterministic_sum(value: Column) -> Column:
    """Sum doubles at 18 decimal places, so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38,18)")).cast("double")


def is_finite(column: str) -> Column:
    """True unless the value is null, NaN or infinite."""
    return F.coalesce(F.abs(column) < float("inf"), F.lit(False))
