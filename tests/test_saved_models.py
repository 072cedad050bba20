"""Tests for the serialized size and shuffle cost of saved forests."""

import io
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.operators.forest import tasks
from shelfgap.operators.forest.model_input import select_model_input
from shelfgap.operators.forest.trees import grow
from shelfgap.plans.forest.saved_models import save_models, score_stockouts
from tests.helpers import make_feature_row, table

X = np.random.default_rng(0).integers([200, 20, 2, 2], size=(80, 4)) / 3
LABEL = np.random.default_rng(1).poisson(2, 80)
ROWS = pa.table(
    {
        "series": ["a"] * 80,
        "row": range(80),
        "seed": [5] * 80,
        "x": list(X),
        "label": LABEL,
    }
)


@pytest.mark.parametrize(("prunable", "depths"), [(False, [0]), (True, [0, 2])])
def test_serialized_forest_is_compact_and_scores_identically(prunable, depths):
    saved_model = tasks.fit_and_save(ROWS, 100, 3, prunable)
    n_nodes = len(grow(X, LABEL, 100, 3, 5).feature)
    assert len(saved_model["trees"][0].as_py()) < (4 if prunable else 3) * n_nodes
    assert tasks.score(saved_model, ROWS, 100, 3, depths) == tasks.score(
        ROWS, ROWS, 100, 3, depths
    )


def test_forest_saved_as_plain_arrays_still_loads():
    buffer = io.BytesIO()
    np.savez(buffer, **grow(X, LABEL, 100, 3, 5)._asdict())
    saved_model = pa.table({"trees": [buffer.getvalue()]})
    assert tasks.score(saved_model, ROWS, 100, 3, [0]) == tasks.score(
        ROWS, ROWS, 100, 3, [0]
    )


def test_saved_forests_are_shuffled_once(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    features = [make_feature_row(sku, n, "Inv") for sku in range(3) for n in range(2)]
    features = select_model_input(table(session, "daily_features", features))
    save_models(features, str(tmp_path))
    score_stockouts(features, str(tmp_path)).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("trees" in columns for columns in shuffle_inputs) == 1
