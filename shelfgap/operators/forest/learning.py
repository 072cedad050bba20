"""Distributed training and scoring of one random forest per series.

MLlib fits one model per DataFrame, which would require a Spark job for each of millions of series.
Instead, Spark passes small batches of series to an Arrow UDF, so all are fitted in one stage.

The functions take the output of ``select_model_input``. Scoring adds ``labels`` (the quantities
known to the model, in ascending order), ``chances`` (their probabilities), ``pred`` (the most
likely label) and ``max_prob`` (its probability).
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgap.operators.forest import tasks, trees
from shelfgap.operators.forest.groups import ModelGroups
from shelfgap.operators.forest.model_input import one_hot_weekday
from shelfgap.operators.forest.spec import ModelSpec
from shelfgap.operators.joins import join_back
from shelfgap.sources.scratch import stage

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(tasks)
cloudpickle.register_pickle_by_value(trees)

PER_SERIES = ("product_key",)

# Keys of the series to score are hashed into this many buckets, which caps the broadcast size.
_KEY_HASH_BUCKETS = 1 << 21

_SAVED_MODEL_SCHEMA = "labels array<bigint>, trees binary"
_PREDICTION_SCHEMA = "max_depth int, labels array<bigint>, chances array<double>"


def predict_per_series(
    train: DataFrame,
    unseen: DataFrame,
    spec: ModelSpec,
    keys: Sequence[str] = PER_SERIES,
    depths: Sequence[int] = (0,),
) -> DataFrame:
    """Fit a forest per value of ``keys`` and score the ``unseen`` rows that have a matching forest.

    A forest is much larger than its training rows, so it is fitted and applied in the same task to
    avoid shuffling it. Only multi-chunk models are fitted once up front and copied to each chunk.
    Each row is scored once per ``max_depth`` in ``depths``, where 0 means no limit.
    """
    groups = ModelGroups(keys, spec, train, unseen)
    sources_df, chunked_df = groups.set_chunked_apart(
        _build_training_examples(train, groups, spec)
    )
    if chunked_df is not None:
        prefitted_df = stage(
            _apply_per_model(
                chunked_df, groups, spec, tasks.fit_and_save, _SAVED_MODEL_SCHEMA
            ),
            "forests",
        )
        sources_df = sources_df.unionByName(
            prefitted_df.drop("labels"), allowMissingColumns=True
        )
    return _score_chunks(sources_df, unseen, groups, spec, depths)


def predict_out_of_fold(
    df: DataFrame, spec: ModelSpec, columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``columns`` and ``pred`` from a forest trained on its series' other folds.

    ``fold`` ranges from 1 to ``n_folds``. Each series is shuffled to its task once for all folds.
    Only series too long for one task are replicated per fold, then sampled and scored in chunks.
    """
    df = df.filter("n_folds > 1")
    fold_keys = (*PER_SERIES, "fold")
    groups = ModelGroups(PER_SERIES, spec, df)
    short_df, long_df = groups.set_long_apart(df)
    features = _feature_vector(spec).alias("x")
    row_struct = F.struct(*columns).alias("row")
    input_cols = (
        "model",
        "fold",
        _model_seed(spec, fold_keys),
        "label",
        features,
        row_struct,
    )
    partitioned_df = one_hot_weekday(groups.by_model(short_df)).select(*input_cols)
    schema = StructType(
        [partitioned_df.schema["row"], *StructType.fromDDL("pred bigint")]
    )
    scored_df = _map_model_batches(
        partitioned_df, spec, tasks.predict_folds, schema
    ).select("row.*", "pred")
    if long_df is None:
        return scored_df
    train_df = long_df.withColumn(
        "fold", F.expr("explode(array_remove(sequence(1, n_folds), fold))")
    )
    return scored_df.union(
        predict_per_series(train_df, long_df, spec, fold_keys).select(scored_df.columns)
    )


def fit_models(train: DataFrame, spec: ModelSpec) -> DataFrame:
    """Fit and serialize one forest per series. ``n_train`` is its row count before sampling.

    Series are range-partitioned, so the output is sorted by key without shuffling the forests.
    """
    groups = ModelGroups(PER_SERIES, spec, train, in_order=True)
    counts_df = train.groupBy(*PER_SERIES).agg(F.count("*").alias("n_train"))
    examples_df = join_back(
        _build_training_examples(train, groups, spec), counts_df, PER_SERIES
    )
    fit_fn = partial(tasks.fit_and_save, prunable=False)
    models_df = _apply_per_model(
        examples_df, groups, spec, fit_fn, _SAVED_MODEL_SCHEMA, "n_train"
    )
    return models_df.withColumns(
        {"model": F.lit(spec.name), "features": F.lit(list(spec.features))}
    )


def score_with_models(
    unseen: DataFrame, models_df: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Score the ``unseen`` rows whose series has a model in a stored ``fit_models`` table.

    Forests are filtered with a broadcast semi-join as they are read, so they are shuffled only
    once. A forest that passes the filter through a hash collision matches no rows to score.
    """
    features_match = F.col("features") == F.lit(list(spec.features))
    mismatch_error = F.raise_error(
        f"The saved models do not use the features of {spec.name}"
    )
    key_hash = F.pmod(F.xxhash64(*PER_SERIES), F.lit(_KEY_HASH_BUCKETS))
    key_hashes_df = F.broadcast(unseen.select(key_hash.alias("wanted")).distinct())
    matched_models_df = models_df.join(
        key_hashes_df, key_hash == F.col("wanted"), "left_semi"
    )
    validated_trees = (
        F.when(features_match, F.col("trees")).otherwise(mismatch_error).alias("trees")
    )
    groups = ModelGroups(PER_SERIES, spec, unseen=unseen)
    return _score_chunks(
        matched_models_df.select(*PER_SERIES, validated_trees), unseen, groups, spec
    )


def impurity_decrease(train: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the impurity ``decrease`` attributed to each ``feature``, per series."""
    groups = ModelGroups(PER_SERIES, spec, train)
    examples_df = _build_training_examples(train, groups, spec)
    importances_df = _apply_per_model(
        examples_df, groups, spec, tasks.fit_and_explain, "decrease array<double>"
    )
    decrease_by_feature = F.map_from_arrays(F.lit(list(spec.features)), "decrease")
    return importances_df.select(
        *PER_SERIES, F.explode(decrease_by_feature).alias("feature", "decrease")
    )


def _feature_vector(spec: ModelSpec) -> Column:
    return F.expr(f"array({', '.join(f'double({name})' for name in spec.features)})")


def _model_seed(spec: ModelSpec, keys: Sequence[str]) -> Column:
    # Changing any input to this hash would change the seed, and so the forest, of every series.
    return F.xxhash64(F.lit(spec.seed), *keys, F.lit(0)).alias("seed")


def _build_training_examples(
    train: DataFrame, groups: ModelGroups, spec: ModelSpec
) -> DataFrame:
    seed = _model_seed(spec, groups.keys)
    features = F.when(F.col("drawn"), _feature_vector(spec)).alias("x")
    return one_hot_weekday(groups.draw(train)).select(
        *groups.keys, seed, "label", features
    )


def _apply_per_model(
    examples_df: DataFrame,
    groups: ModelGroups,
    spec: ModelSpec,
    task_fn: Callable,
    result_schema: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Reduce each model's examples to one row, keeping its keys and ``passthrough_cols``."""
    examples_df = examples_df.withColumn(
        "series", F.struct(*groups.keys, *passthrough_cols)
    )
    schema = StructType(
        [examples_df.schema["series"], *StructType.fromDDL(result_schema)]
    )
    results_df = _map_model_batches(groups.by_model(examples_df), spec, task_fn, schema)
    return results_df.select("series.*", "*").drop("series")


def _map_model_batches(
    partitioned_df: DataFrame, spec: ModelSpec, task_fn: Callable, schema: StructType
) -> DataFrame:
    """Apply ``task_fn`` to batches of whole models. Input must be from ``ModelGroups.by_model``."""
    hyperparams = spec.n_trees, spec.split_features

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in tasks.rebatch_by_model(batches):
            yield from task_fn(table, *hyperparams).to_batches()

    return partitioned_df.mapInArrow(process_partition, schema)


def _score_chunks(
    sources_df: DataFrame,
    unseen: DataFrame,
    groups: ModelGroups,
    spec: ModelSpec,
    depths: Sequence[int] = (0,),
) -> DataFrame:
    """Cogroup each chunk of ``unseen`` with its training rows or saved forest, and score it."""
    hyperparams = spec.n_trees, spec.split_features, depths

    def score_batch(source_table: pa.Table, unseen_table: pa.Table) -> pa.Table:
        return tasks.score(source_table, unseen_table, *hyperparams)

    encoded_df = one_hot_weekday(unseen.withColumn("row", F.expr("struct(*)")))
    scoring_df = encoded_df.select(
        *groups.keys, "row_id", "row", _feature_vector(spec).alias("x")
    )
    schema = StructType(
        [scoring_df.schema["row"], *StructType.fromDDL(_PREDICTION_SCHEMA)]
    )
    # Assign new column IDs to avoid ambiguous references when both sides come from the same table.
    scoring_df = scoring_df.toDF(*scoring_df.columns)
    cogrouped = groups.for_every_chunk(sources_df).cogroup(groups.in_chunks(scoring_df))
    predictions_df = cogrouped.applyInArrow(score_batch, schema)
    return predictions_df.selectExpr(
        "row.*",
        "max_depth",
        "labels",
        "chances",
        "labels[int(array_position(chances, array_max(chances))) - 1] AS pred",
        "array_max(chances) AS max_prob",
    )
