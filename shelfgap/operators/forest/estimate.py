"""Random forest estimate: predictions and validation metrics joined back to the cohort's rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.forest.cohort import ROW_KEY, with_row_id
from shelfgap.operators.forest.learning import PER_SERIES, predict_per_series
from shelfgap.operators.forest.model_input import (
    TEST,
    TRAIN,
    VAL,
    has_role,
    filter_modelled_rows,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, ModelSpec
from shelfgap.operators.joins import join_back
from shelfgap.operators.metrics import classification_metrics
from shelfgap.schemas import DAILY_FEATURES
from shelfgap.sources.scratch import (
    hint_broadcast_or_shuffle_hash,
    hint_shuffle_hash_if_fits,
    stage,
)

# Result table columns, in the order downstream consumers expect.
RESULT_COLUMNS = (
    "post_date",
    "sku",
    "cc",
    "store_num",
    "product_key",
    "dayofweek_nm",
    "brand",
    "dept_store_grade",
    "department_id",
    "department_desc",
    "division_id",
    "division_desc",
    "brand_store_format",
    "class_id",
    "class_desc",
    "color_id",
    "color_desc",
    "style_id",
    "style_desc",
    "size_id",
    "size_desc",
    "str_country",
    "str_state",
    "fiscal_week",
    "ooo_flag",
    "life_cycle_flag",
    "train_test_val",
    "item_cycle_type",
    "inv_oh_ut_qn",
    "sls_ut_qn",
    "pred",
    "probs",
    "accuracy",
    "kappa",
    "f1_macro",
    "max_prob",
    "model",
    "n_val",
)
# Result columns that are copied from the feature table.
DESCRIPTIVE_COLUMNS = tuple(
    name for name in RESULT_COLUMNS if name in DAILY_FEATURES.names
)


def select_required_columns(cohort: DataFrame, spec: ModelSpec) -> DataFrame:
    """Select the cohort columns the estimate needs. ``row_id`` represents all the others."""
    return with_row_id(cohort).select(
        *dict.fromkeys((*ROW_KEY, *DESCRIPTIVE_COLUMNS, *spec.measures))
    )


def score_split(split: DataFrame, spec: ModelSpec, *roles: str) -> DataFrame:
    """Fit on the training rows of the ``split_train_val`` output and score rows in ``roles``."""
    modelled_rows = filter_modelled_rows(split)
    return predict_per_series(
        modelled_rows.filter(has_role(TRAIN)),
        modelled_rows.filter(has_role(*roles)),
        spec,
    )


def attach_predictions(split: DataFrame, scored: DataFrame, *roles: str) -> DataFrame:
    """Return all modelled rows with ``pred``: from ``scored`` for ``roles``, else the label.

    Probabilities are kept for stock-outs only, as a map from quantity to probability.
    """
    is_test = has_role(TEST)
    unscored = filter_modelled_rows(split).filter(~has_role(*roles).eqNullSafe(True))
    predicted = scored.select(
        *unscored.columns,
        "pred",
        F.when(is_test, F.map_from_arrays("labels", "chances")).alias("probs"),
        F.when(is_test, F.col("max_prob")).alias("max_prob"),
    )
    observed = unscored.withColumn("pred", F.col("label"))
    return predicted.unionByName(observed, allowMissingColumns=True)


def predict_stockouts(
    split: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Return all modelled rows with only stock-outs scored, for reports that skip validation."""
    return attach_predictions(split, score_split(split, spec, TEST), TEST)


def attach_metrics(df: DataFrame, scored: DataFrame) -> DataFrame:
    """Join each series' validation metrics to its rows, avoiding a costly sort of the wide rows."""
    metrics = classification_metrics(
        scored.filter(has_role(VAL)), PER_SERIES, "label", "pred"
    )
    metrics = stage(metrics.drop("n_val", "n_hits"), "metrics")
    return join_back(df, hint_broadcast_or_shuffle_hash(metrics), PER_SERIES)


def estimate_by_forest(
    split: DataFrame, spec: ModelSpec = DEPARTMENT_MODEL
) -> DataFrame:
    """Build the result rows for the modelled series in ``split``.

    ``split`` must include ``DESCRIPTIVE_COLUMNS``. They are only passed through to the result, and
    are joined back to the scored rows alone.
    """
    input_columns = (
        *ROW_KEY,
        *PER_SERIES,
        "status",
        "train_test_val",
        "label",
        "dayofweek_nm",
    )
    scored = stage(
        score_split(split.select(*input_columns, *spec.measures), spec, VAL, TEST),
        "scores",
    )
    scores = hint_shuffle_hash_if_fits(scored).select(
        *ROW_KEY, "labels", "chances", "pred", "max_prob"
    )
    enriched_scores = (
        filter_modelled_rows(split)
        .filter(has_role(VAL, TEST))
        .join(scores, list(ROW_KEY))
    )
    result = attach_metrics(
        attach_predictions(split, enriched_scores, VAL, TEST), scored
    )
    return result.withColumn("model", F.lit(spec.name)).selectExpr(*RESULT_COLUMNS)
