"""Running totals and row numbers over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.operators.joins import join_back
from shelfgap.session import repartition_by_row_count
from shelfgap.sources.scratch import stage

# Maximum group size for a single window partition. Larger groups are treated as skewed.
MAX_WINDOW_ROWS = 20_000
# Target number of rows that each task hashes and sorts for non-skewed groups.
ROWS_PER_TASK = 150_000

SortOrder = Sequence[Column | str]
# A ``running_totals`` implementation, called with (rows, keys, order, amounts).
RunningTotalsFn = Callable[
    [DataFrame, Sequence[str], SortOrder, Mapping[str, Column]], DataFrame
]


def running_totals(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, /, **amounts: Column
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` columns for each named amount.

    ``<name>_before`` sums the group's preceding rows in ``order``, and ``<name>_total`` sums the
    whole group. ``order`` should have no ties. If ``keys`` is empty, the whole table is treated as
    one group.
    """
    if not keys:
        return _range_partitioned_totals(rows, keys, order, amounts)
    return apply_with_skew_handling(
        stage(rows, "ranked"),
        keys,
        lambda df, totals_fn: totals_fn(df, keys, order, amounts),
    )


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    steps: Callable[[DataFrame, RunningTotalsFn], DataFrame],
) -> DataFrame:
    """Apply ``steps`` separately to non-skewed and skewed groups, and union the results.

    ``steps`` receives a DataFrame of complete groups and the running totals function to use on it.
    Non-skewed groups are pre-partitioned by ``keys``, so their windows and aggregations share one
    shuffle. Only skewed groups are range-partitioned and staged. Computing group sizes reads only
    the key columns.
    """
    group_sizes_df = rows.groupBy(*keys).count()
    n_rows, max_group_size = (
        group_sizes_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_group_size <= MAX_WINDOW_ROWS:
        return steps(
            repartition_by_row_count(rows, keys, n_rows, ROWS_PER_TASK), _window_totals
        )
    hot_keys_df = stage(
        group_sizes_df.filter(F.col("count") > MAX_WINDOW_ROWS).drop("count"),
        "hot-groups",
    )
    non_skewed_df = repartition_by_row_count(
        join_back(rows, hot_keys_df, keys, "left_anti"), keys, n_rows, ROWS_PER_TASK
    )
    result_df = steps(non_skewed_df, _window_totals)
    return result_df.unionByName(
        steps(
            join_back(rows, hot_keys_df, keys, "left_semi"), _range_partitioned_totals
        )
    )


def _range_partitioned_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals within evenly sized range partitions, then add partition offsets."""
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned_df = stage(partitioned_df, "slices")
    partition_keys = [*keys, "slice"]
    subtotals_df = partitioned_df.groupBy(partition_keys).agg(
        *(F.sum(v).alias(name) for name, v in amounts.items())
    )
    offsets_df = _window_totals(
        subtotals_df, keys, ["slice"], {name: F.col(name) for name in amounts}
    )
    offsets_df = offsets_df.select(
        *partition_keys,
        *(F.col(f"{name}_before").alias(f"{name}_offset") for name in amounts),
        *(f"{name}_total" for name in amounts),
    )
    local_totals_df = _window_totals(partitioned_df, partition_keys, order, amounts)
    return (
        join_back(
            local_totals_df.drop(*(f"{name}_total" for name in amounts)),
            offsets_df,
            partition_keys,
        )
        .withColumns(
            {f"{n}_before": F.expr(f"{n}_before + {n}_offset") for n in amounts}
        )
        .drop("slice", *(f"{name}_offset" for name in amounts))
    )


def _window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, amount in amounts.items():
        totals[f"{name}_before"] = F.sum(amount).over(running_window) - amount
        totals[f"{name}_total"] = F.sum(amount).over(full_window)
    return rows.withColumns(totals)
