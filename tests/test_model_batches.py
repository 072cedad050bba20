"""Tests that batching models into one Python call matches running each model individually."""

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.operators.forest import tasks
from shelfgap.operators.forest.groups import (
    MODELS_PER_BATCH,
    ROWS_PER_BATCH,
    ModelGroups,
)
from shelfgap.operators.forest.learning import PER_SERIES, predict_per_series
from shelfgap.operators.forest.model_input import select_model_input
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL
from tests.helpers import make_feature_row, table


def make_examples(model_id, n_rows):
    rng = np.random.default_rng(model_id)
    return pa.table(
        {
            "model": [model_id] * n_rows,
            "series": [f"series {model_id}"] * n_rows,
            "seed": [model_id] * n_rows,
            "row": 1000 * model_id + np.arange(n_rows),
            "x": list(rng.integers([50, 5, 2], size=(n_rows, 3)) / 2),
            "label": rng.poisson(2, n_rows) + model_id,
        }
    )


MODEL_EXAMPLES = [
    make_examples(5, 70),
    make_examples(2, 3),
    make_examples(9, 200),
    make_examples(4, 30),
]


def get_batch_sizes(spark, n_series, n_days):
    df = spark.range(n_series * n_days).selectExpr(
        f"string(id DIV {n_days}) AS product_key"
    )
    batches = ModelGroups(PER_SERIES, DEPARTMENT_MODEL, df).for_every_chunk(df)
    return [batch["count"] for batch in batches.count().collect()]


def test_short_series_batches_are_bounded_by_model_count(spark):
    sizes = get_batch_sizes(
        spark, n_series=1000 * spark.sparkContext.defaultParallelism, n_days=1
    )
    assert MODELS_PER_BATCH / 2 < min(sizes) <= max(sizes) < 2 * MODELS_PER_BATCH


def test_long_series_batches_are_bounded_by_row_count(spark):
    assert max(get_batch_sizes(spark, n_series=2000, n_days=1000)) < 2 * ROWS_PER_BATCH


def test_batch_scoring_matches_per_model_scoring():
    batch = pa.concat_tables(MODEL_EXAMPLES)
    batch = batch.take(np.random.default_rng(0).permutation(len(batch)))
    expected = pa.concat_tables(
        tasks.score(rows, rows, 10, 2, [3, 0]) for rows in MODEL_EXAMPLES
    )
    sort_keys = [("row", "ascending"), ("max_depth", "ascending")]
    assert tasks.score(batch, batch, 10, 2, [3, 0]).sort_by(
        sort_keys
    ) == expected.sort_by(sort_keys)


def test_batch_scoring_skips_rows_without_model():
    scored = tasks.score(
        pa.concat_tables(MODEL_EXAMPLES[:2]),
        pa.concat_tables(MODEL_EXAMPLES[1:]),
        10,
        2,
        [0],
    )
    assert scored["row"] == MODEL_EXAMPLES[1]["row"]
    assert tasks.score(MODEL_EXAMPLES[0], MODEL_EXAMPLES[1], 10, 2, [0]).num_rows == 0


@pytest.mark.parametrize("n_rows", [1, 70, 100, 1000])
def test_rebatching_keeps_model_rows_together_and_in_order(n_rows):
    batches = pa.concat_tables(MODEL_EXAMPLES).combine_chunks().to_batches(n_rows)
    actual = [
        tasks.fit_and_explain(rows, 10, 2) for rows in tasks.rebatch_by_model(batches)
    ]
    expected = [tasks.fit_and_explain(rows, 10, 2) for rows in MODEL_EXAMPLES]
    assert pa.concat_tables(actual) == pa.concat_tables(expected)


def test_batched_folds_are_isolated_and_each_input_is_shuffled_once(spark, capsys):
    features = [
        make_feature_row(sku, n, "Inv", 10 * sku + n)
        for sku in range(20)
        for n in range(5)
    ]
    features = select_model_input(table(spark, "daily_features", features))
    features = spark.createDataFrame(
        features.selectExpr("*", "nullif(label % 10, 0) AS fold").toArrow()
    )
    spec = replace(DEPARTMENT_MODEL, n_trees=3)
    scored_df = predict_per_series(features, features, spec, keys=(*PER_SERIES, "fold"))
    scored_df.explain()
    assert len(re.findall("Exchange", capsys.readouterr().out)) == 2
    assert [row.labels == [row.label] for row in scored_df.collect()] == [True] * 100
