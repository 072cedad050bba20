"""Run the forest job in checkpointed batches so that a long run can be stopped and resumed."""

import logging
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators.forest.cohort import select_cohort
from shelfgap.operators.forest.estimate import (
    DESCRIPTIVE_COLUMNS,
    estimate_by_forest,
    select_required_columns,
)
from shelfgap.operators.forest.learning import PER_SERIES
from shelfgap.operators.forest.model_input import (
    MODELLED,
    TRAIN,
    VAL,
    has_role,
    filter_modelled_rows,
    screen_series,
    select_model_input,
    split_cohort,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.operators.joins import join_back
from shelfgap.operators.ranking import running_totals
from shelfgap.plans.forest.job import result_agg_exprs
from shelfgap.sources.batch_folder import BatchFolder
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import (
    hint_broadcast_or_shuffle_hash,
    create_scratch_dir,
    scratch_step,
    stage,
)

log = logging.getLogger(__name__)

BATCH_SIZE = 1000


class BatchedRun:
    """A resumable run that persists all of its state in one folder.

    ``series`` lists every series with its status and batch, ``inputs`` is a snapshot of the cohort
    at planning time, partitioned by batch, and ``results`` has one partition per completed batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: ModelSpec = DEPARTMENT_MODEL
    ):
        self.spec = spec
        self.series = PublishedTable(spark, f"{folder}/series")
        self.inputs = PublishedTable(spark, f"{folder}/inputs", partition_by="batch")
        self.results = BatchFolder(spark, f"{folder}/results")

    def is_planned(self) -> bool:
        """Return whether ``plan`` has completed."""
        return self.series.exists()

    def plan(
        self, cohort_df: DataFrame, batch_size: int = BATCH_SIZE, n_batches: int = 0
    ) -> None:
        """Split the modelled series into batches of ``batch_size``, or into ``n_batches`` if set."""
        if self.is_planned():
            raise ValueError(
                "This run is already planned; resume it or choose a new folder"
            )
        model_input_df = select_model_input(cohort_df, self.spec)
        screened_df = stage(screen_series(model_input_df, self.spec), "screened")
        if n_batches:
            batch_size = max(
                1, ceil(filter_modelled_rows(screened_df).count() / n_batches)
            )
        is_modelled = F.col("status") == MODELLED
        numbered_df = running_totals(
            screened_df, [], PER_SERIES, series=is_modelled.cast("bigint")
        )
        batch_id = F.when(is_modelled, F.floor(F.col("series_before") / batch_size))
        series_df = stage(
            numbered_df.select(*PER_SERIES, "status", batch_id.alias("batch")),
            "batches",
        )
        inputs_df = select_required_columns(cohort_df, self.spec)
        batches_df = filter_modelled_rows(hint_broadcast_or_shuffle_hash(series_df))
        self.inputs.replace(join_back(inputs_df, batches_df, PER_SERIES, "inner"))
        self.series.replace(series_df.withColumn("spec", F.lit(repr(self.spec))))

    def resume(self, max_batches: int | None = None) -> int:
        """Fit and write up to ``max_batches`` pending batches, and return the number processed."""
        max_batch_id, planned_spec = (
            self.series.read().agg(F.max("batch"), F.max("spec")).first()
        )
        if planned_spec not in (None, repr(self.spec)):
            raise ValueError(
                f"The run was planned for {planned_spec}, not for {self.spec}"
            )
        # If there are no series, run one empty batch so that the result table is still created.
        n_batches = (max_batch_id or 0) + 1
        pending_batches = range(self.results.last_batch() + 1, n_batches)[:max_batches]
        for batch_id in pending_batches:
            cohort_df = self.inputs.read([str(batch_id)]).drop("batch")
            with scratch_step():
                split_df = split_cohort(cohort_df, self.spec, DESCRIPTIVE_COLUMNS)
                self.results.append(estimate_by_forest(split_df, self.spec), batch_id)
            log.info(
                "Stored batch %d of %d in %s",
                batch_id + 1,
                n_batches,
                self.results.path,
            )
        return len(pending_batches)

    def summary(self) -> DataFrame:
        """Return every series with its status and the counts of its stored result rows."""
        n_rows, n_test, missed_units = result_agg_exprs()
        n_train = F.count_if(has_role(TRAIN)).alias("n_train")
        n_val = F.count_if(has_role(VAL)).alias("n_val")
        grouped_results = self.results.read().groupBy(*PER_SERIES)
        counts_df = grouped_results.agg(n_rows, n_train, n_val, n_test, missed_units)
        series_df = self.series.read().select(*PER_SERIES, "status")
        return series_df.join(counts_df, list(PER_SERIES), "left").fillna(0)


def forest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the forest job after the first of two batches, then resume it from persisted state."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_dir(spark, "batches")
    interrupted_run = BatchedRun(spark, folder)
    interrupted_run.plan(
        select_cohort(dataset.daily_features, dataset.stock_flags), n_batches=2
    )
    interrupted_run.resume(max_batches=1)

    restarted_run = BatchedRun(spark, folder)
    restarted_run.resume()
    return restarted_run.summary()
