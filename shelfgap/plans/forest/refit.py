"""Incrementally refresh stored forest results as new dates arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.forest.cohort import filter_by_series_keys, select_cohort
from shelfgap.operators.forest.estimate import DESCRIPTIVE_COLUMNS, estimate_by_forest
from shelfgap.operators.forest.learning import PER_SERIES
from shelfgap.operators.forest.model_input import (
    MODELLED,
    filter_modelled_rows,
    split_cohort,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.plans.forest.job import result_agg_exprs
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import (
    hint_broadcast_or_shuffle_hash,
    release_staged,
    create_scratch_dir,
    scratch_step,
    stage,
)
from shelfgap.sources.tables import read_table, get_sibling_location

_SERIES_KEY_COLUMNS = list(PER_SERIES)


def write_results(
    cohort: DataFrame, location: str, spec: ModelSpec = DEPARTMENT_MODEL
) -> None:
    """Model all series of the cohort and make that the content of a table partitioned by store.

    ``<location>_series`` remembers how each series was screened, also one that was skipped.
    """
    results_table, screening_table = _open_tables(cohort.sparkSession, location)
    with scratch_step():
        split = split_cohort(cohort, spec, DESCRIPTIVE_COLUMNS)
        results_table.replace(estimate_by_forest(split, spec))
        screening_table.replace(split.select(*_SERIES_KEY_COLUMNS, "status").distinct())


def refit_changed(
    cohort: DataFrame, location: str, since: date, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Sync the stored results with ``cohort``, treating rows dated ``since`` or later as new.

    Returns the ``action`` taken for each series: added, refitted, removed or kept. Only the first
    two are fitted, and a series' stored rows are replaced or removed as a whole. Change detection
    uses only keys and dates. Unchanged series keep their stored screening status, so their history
    is not rehashed or recounted, and unchanged store partitions are not rewritten.
    """
    results_table, screening_table = _open_tables(cohort.sparkSession, location)
    has_new_rows = F.bool_or(F.col("post_date") >= F.lit(since)).alias("has_news")
    old_screening = screening_table.read().withColumnRenamed("status", "old_status")
    all_series = stage(
        cohort.groupBy(_SERIES_KEY_COLUMNS)
        .agg(has_new_rows)
        .join(old_screening, _SERIES_KEY_COLUMNS, "full"),
        "series",
    )
    changed_keys = stage(
        all_series.filter("has_news OR old_status IS NULL").select(_SERIES_KEY_COLUMNS),
        "changed",
    )
    split = split_cohort(
        filter_by_series_keys(cohort, changed_keys), spec, DESCRIPTIVE_COLUMNS
    )
    actions = stage(
        _determine_refit_actions(
            all_series, split.select(*_SERIES_KEY_COLUMNS, "status").distinct()
        ),
        "actions",
    )

    stale_keys = stage(
        actions.filter("action != 'kept'").select(_SERIES_KEY_COLUMNS), "outdated"
    )
    stale_stores = filter_by_series_keys(results_table.read(), stale_keys).select(
        "store_num"
    )
    partitions = results_table.partitions_of(
        stale_stores.union(filter_modelled_rows(split).select("store_num"))
    )
    with scratch_step():
        unchanged_rows = results_table.read(partitions).join(
            hint_broadcast_or_shuffle_hash(stale_keys), _SERIES_KEY_COLUMNS, "left_anti"
        )
        results_table.replace_partitions(
            estimate_by_forest(split, spec).unionByName(unchanged_rows), partitions
        )
    # Write the screening table last, so that a retry after a failure detects the same changes.
    screening_table.replace(actions.filter("status IS NOT NULL").drop("action"))
    release_staged(all_series, changed_keys, split, stale_keys)
    return actions.filter("action IS NOT NULL").drop("status")


def forest_incremental_refit(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 3)
) -> DataFrame:
    """Store results as of ``cutoff``, refit with later dates and return each series' action."""
    data = Dataset(spark, data_dir)
    path = f"{create_scratch_dir(spark, 'refit')}/results"
    features = data.daily_features
    flags = data.stock_flags
    before_cutoff = F.col("post_date") < F.lit(cutoff)
    write_results(
        select_cohort(features.filter(before_cutoff), flags.filter(before_cutoff)), path
    )
    actions = refit_changed(select_cohort(features, flags), path, cutoff)
    counts = (
        read_table(spark, path).groupBy(_SERIES_KEY_COLUMNS).agg(*result_agg_exprs())
    )
    return actions.join(counts, _SERIES_KEY_COLUMNS, "left").fillna(0)


def _open_tables(
    spark: SparkSession, location: str
) -> tuple[PublishedTable, PublishedTable]:
    results_table = PublishedTable(spark, location, partition_by="store_num")
    return results_table, PublishedTable(
        spark, get_sibling_location(location, "series")
    )


def _determine_refit_actions(
    all_series: DataFrame, new_screening: DataFrame
) -> DataFrame:
    """Return each series' new ``status`` (null if it left the cohort) and ``action``, if any."""
    status_expr = "coalesce(status, IF(has_news IS NULL, NULL, old_status))"
    action_expr = f"""
        CASE WHEN status <=> '{MODELLED}' AND old_status <=> '{MODELLED}'
                  THEN IF(has_news, 'refitted', 'kept')
             WHEN status = '{MODELLED}' THEN 'added'
             WHEN old_status = '{MODELLED}' THEN 'removed' END AS action"""
    series = all_series.join(new_screening, _SERIES_KEY_COLUMNS, "left").withColumn(
        "status", F.expr(status_expr)
    )
    return series.selectExpr(*_SERIES_KEY_COLUMNS, "status", action_expr)
