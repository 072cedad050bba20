"""Score incoming stock-outs using the history or models saved by an earlier batch run."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.functions.dates import loaded_before
from shelfgap.functions.stock import is_flagged_stockout, is_stockout_by_units
from shelfgap.operators.cascade.panel import prepare_panel
from shelfgap.operators.cascade.states import stage_panel
from shelfgap.operators.delivery import with_week
from shelfgap.operators.forest.cohort import (
    ROW_KEY,
    deduplicate_feature_rows,
    select_cohort,
)
from shelfgap.operators.forest.model_input import (
    TRAIN,
    has_role,
    filter_modelled_rows,
    split_cohort,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.operators.joins import join_back, disable_broadcast
from shelfgap.plans.cascade.history import estimate_from_history, save_history
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.plans.forest.saved_models import save_models, score_stockouts
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import create_scratch_dir
from shelfgap.streaming.output import StreamOutput
from shelfgap.streaming.replay import replay_as_stream


def start_cascade_scoring(
    daily: DataFrame, displays: DataFrame, history: str, output: StreamOutput
) -> list[StreamingQuery]:
    """Score each incoming stock-out with ``estimate_from_history`` and append to ``estimates``."""
    table = output.batches("estimates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stockouts_df = stage_panel(
            prepare_panel(batch_df, displays).filter(is_stockout_by_units())
        )
        table.append(estimate_from_history(stockouts_df, history), batch_id)

    return [output.each_batch(daily, "estimates", process_batch)]


def start_forest_scoring(
    features: DataFrame,
    models: str,
    output: StreamOutput,
    spec: ModelSpec = DEPARTMENT_MODEL,
) -> list[StreamingQuery]:
    """Score each distinct incoming stock-out with the saved ``models`` and append to ``scores``.

    Rows are deduplicated across micro-batches by matching their ``row_id`` against the table.
    """
    table = output.batches("scores", partition_by="week_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_feature_rows(
            batch_df, ["product_key", "dayofweek_nm", *spec.measures]
        )
        if table.exists():
            existing_keys_df = table.read_beside(with_week(batch_df)).select(*ROW_KEY)
            new_df = join_back(
                new_df, disable_broadcast(existing_keys_df), ROW_KEY, "left_anti"
            )
        scored_df = score_stockouts(new_df, models, spec)
        result_df = scored_df.select(
            *ROW_KEY, "product_key", "status", "pred", "max_prob"
        )
        table.append(with_week(result_df), batch_id)

    return [
        output.each_batch(
            features.filter(is_flagged_stockout()), "scores", process_batch
        )
    ]


def stream_stockout_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 11)
) -> DataFrame:
    """Replay and score the stock-outs loaded from ``cutoff`` onward, using earlier rows as history."""
    dataset = Dataset(spark, data_dir)
    history_dir = create_scratch_dir(spark, "history")
    displays = load_displays(dataset)
    save_history(
        dataset.daily_stock.filter(loaded_before(cutoff)), displays, history_dir
    )
    incoming_df = dataset.daily_stock.filter(~loaded_before(cutoff))
    output = replay_as_stream(
        start_cascade_scoring, incoming_df, displays=displays, history=history_dir
    )
    return output.batches("estimates").read()


def stream_forest_scoring(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 11)
) -> DataFrame:
    """Replay and score the stock-outs from ``cutoff`` onward with models trained on earlier days."""
    dataset = Dataset(spark, data_dir)
    models_dir = f"{create_scratch_dir(spark, 'history')}/models"
    before_cutoff = F.col("post_date") < F.lit(cutoff)
    cohort_df = select_cohort(
        dataset.daily_features.filter(before_cutoff),
        dataset.stock_flags.filter(before_cutoff),
    )
    save_models(
        filter_modelled_rows(split_cohort(cohort_df)).filter(has_role(TRAIN)),
        models_dir,
    )
    output = replay_as_stream(
        start_forest_scoring,
        dataset.daily_features.filter(~before_cutoff),
        models=models_dir,
    )
    return output.batches("scores").read().drop("row_id", "week_start")
