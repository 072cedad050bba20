"""Tests that cross-validation shuffles each series once and matches fitting a forest per fold."""

from dataclasses import replace

import pytest

from shelfgap.operators.forest.learning import PER_SERIES, predict_per_series
from shelfgap.operators.forest.model_input import select_model_input
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL
from shelfgap.plans.forest import validation
from tests.helpers import assert_same_rows, make_feature_row, collect_rows, table

SPEC = replace(DEPARTMENT_MODEL, n_trees=4)


@pytest.fixture
def model_input(spark):
    rows = [
        make_feature_row(
            sku, n, "Inv" if n else "StockOut", n * n % 7, style_sales=n * 5 % 11 / 2
        )
        for sku, n_in_stock in enumerate([2, 3, 20, 21, 60])
        for n in range(n_in_stock + 1)
    ]
    return select_model_input(table(spark.newSession(), "daily_features", rows))


@pytest.mark.parametrize("max_train_rows", [20, SPEC.max_train_rows])
def test_each_fold_is_scored_by_forest_trained_on_other_folds(
    model_input, max_train_rows
):
    spec = replace(SPEC, max_train_rows=max_train_rows)
    join_keys = [*PER_SERIES, "post_date"]
    actual_df = validation.cross_validate(model_input, spec).drop("cv_accuracy")
    folds_df = model_input.join(actual_df.drop("label", "pred"), join_keys)
    folds_df = folds_df.sparkSession.createDataFrame(folds_df.toArrow())
    pairs_df = folds_df.selectExpr(
        "*", "explode(sequence(1, n_folds)) AS other"
    ).filter("other != fold")
    train_df = pairs_df.drop("fold").withColumnRenamed("other", "fold")
    expected_df = predict_per_series(
        train_df, folds_df, spec, keys=(*PER_SERIES, "fold")
    )
    assert actual_df.count() == 106
    assert_same_rows(
        collect_rows(actual_df), collect_rows(expected_df.select(actual_df.columns))
    )


def test_series_is_shuffled_once_for_all_folds(model_input, monkeypatch, capsys):
    original_stage, staged_dfs = validation.stage, {}

    def spy_on_stage(df, purpose):
        staged_dfs[df.sparkSession, purpose] = df
        return original_stage(df, purpose)

    monkeypatch.setattr(validation, "stage", spy_on_stage)
    validation.cross_validate(model_input, SPEC)
    staged_dfs[model_input.sparkSession, "scores"].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "explode" not in plan
