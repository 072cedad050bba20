"""Shared join helpers. None forces a broadcast; Spark decides based on table sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_back(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key, using null-safe equality to match grouping.

    Use this instead of a window when groups may be very large. A window processes a whole group
    in one task, whereas adaptive query execution broadcasts the summary if it is small and
    otherwise splits skewed partitions.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    # Put the hash first so that a sort-merge join sorts on a single well-distributed value.
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    conditions += [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    joined_df = rows.join(
        summary.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a join input that scales with the daily data.

    Daily rows compress to a few bytes each, so file size estimates can make millions of rows look
    small enough to broadcast.
    """
    return rows.hint("merge")


def attach_sku_attributes(
    rows: DataFrame, sku_info: DataFrame, *attributes: str
) -> DataFrame:
    """Left join attributes from the product master. Unmatched SKUs get nulls."""
    return rows.join(sku_info.select("sku", *attributes), "sku", "left")
