"""Executor-side training and scoring on Arrow tables. ``learning`` builds the batches of models.

Training rows contain ``x``, ``label`` and ``seed``; a row with null ``x`` only registers a label
for its series. Scoring rows contain ``x`` and ``row``, a struct that is passed through unchanged.
The ``model`` column holds each row's model ID; a table without it is treated as a single model.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa

from shelfgap.operators.forest.trees import LEAF, Forest, grow_batched


def score(
    source: pa.Table,
    unseen: pa.Table,
    n_trees: int,
    split_features: int,
    depths: Sequence[int],
) -> pa.Table:
    """Score ``unseen`` once for each pruning depth in ``depths``.

    For each model, ``source`` holds training rows or one row with ``trees`` from ``fit_and_save``.
    """
    if not source.num_rows or not unseen.num_rows:
        return pa.table({})
    source = source.filter(np.isin(_get_model_ids(source), _get_model_ids(unseen)))
    unseen = unseen.filter(np.isin(_get_model_ids(unseen), _get_model_ids(source)))
    if not unseen.num_rows:
        return pa.table({})

    x = _to_feature_matrix(unseen)
    indices_by_model = _row_indices_by_model(unseen)
    predictions = []
    for model_id, forest in _load_or_fit(source, n_trees, split_features):
        indices = indices_by_model[model_id]
        labels = np.tile(forest.labels.astype(np.int64), len(indices))
        n_labels = np.full(len(indices), len(forest.labels))
        for depth in depths:
            probs = forest.probabilities(x[indices], depth).ravel()
            predictions.append(
                (
                    indices,
                    np.full(len(indices), depth, np.int32),
                    n_labels,
                    labels,
                    probs,
                )
            )
    indices, max_depth, n_labels, labels, probs = map(np.concatenate, zip(*predictions))
    offsets = np.append(0, n_labels.cumsum())
    return pa.table(
        {
            "row": unseen["row"].take(indices),
            "max_depth": max_depth,
            "labels": pa.ListArray.from_arrays(offsets, labels),
            "chances": pa.ListArray.from_arrays(offsets, probs),
        }
    )


def predict_folds(rows: pa.Table, n_trees: int, split_features: int) -> pa.Table:
    """Return each ``row`` with the ``pred`` of a forest trained on its model's other folds.

    Rows are used for both training and scoring, and each carries the ``seed`` of its own ``fold``.
    """
    x = _to_feature_matrix(rows)
    holdout_indices = []
    training_sets = []
    fold, label, seed = (rows[name].to_numpy() for name in ("fold", "label", "seed"))
    for indices in _row_indices_by_model(rows).values():
        for is_holdout in fold[indices] == np.unique(fold[indices])[:, None]:
            holdout_idx = indices[is_holdout]
            train_idx = indices[~is_holdout]
            holdout_indices.append(holdout_idx)
            training_sets.append(
                (x[train_idx], label[train_idx], int(seed[holdout_idx[0]]))
            )
    pred = np.empty(len(rows), np.int64)
    for index, forest in grow_batched(training_sets, n_trees, split_features):
        holdout_idx = holdout_indices[index]
        pred[holdout_idx] = forest.labels[
            forest.probabilities(x[holdout_idx]).argmax(axis=1)
        ]
    return pa.table({"row": rows["row"], "pred": pred})


def fit_and_save(
    train: pa.Table, n_trees: int, split_features: int, prunable: bool = True
) -> pa.Table:
    """Fit the forests and return one row each. Trees are serialized as plain arrays, not pickled.

    Only pruning needs the class data of internal nodes, so it is dropped unless ``prunable``.
    """
    serialized = {
        model_id: (
            forest.labels,
            _serialize_forest(
                forest if prunable else _drop_internal_node_classes(forest)
            ),
        )
        for model_id, forest in _fit(train, n_trees, split_features)
    }
    return _build_model_results(
        train, serialized, labels=pa.list_(pa.int64()), trees=pa.binary()
    )


def fit_and_explain(train: pa.Table, n_trees: int, split_features: int) -> pa.Table:
    """Fit the forests and return one row each with the impurity decrease per feature."""
    n_features = len(train["x"].drop_null()[0])
    forests = _fit(train, n_trees, split_features)
    decreases = {
        model_id: (forest.impurity_decrease(n_features),)
        for model_id, forest in forests
    }
    return _build_model_results(train, decreases, decrease=pa.list_(pa.float64()))


def rebatch_by_model(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a stream so no model spans two tables. Each model's rows must be contiguous."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        model_ids = _get_model_ids(table)
        if last_model_start := int(np.argmax(model_ids == model_ids[-1])):
            yield table[:last_model_start]
        pending_batches = table[last_model_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def grow(
    x: np.ndarray, drawn: pa.Table, n_trees: int, split_features: int
) -> Iterator[tuple[int, Forest]]:
    """Yield the ID and fitted forest of each model in ``drawn``, whose feature matrix is ``x``."""
    label = drawn["label"].to_numpy()
    seed = drawn["seed"].to_numpy()
    model_ids, index_groups = zip(*_row_indices_by_model(drawn).items())
    training_sets = [
        (x[indices], label[indices], int(seed[indices[0]])) for indices in index_groups
    ]
    for index, forest in grow_batched(training_sets, n_trees, split_features):
        yield model_ids[index], forest


def _load_or_fit(
    source: pa.Table, n_trees: int, split_features: int
) -> Iterator[tuple[int, Forest]]:
    if "trees" in source.column_names:
        saved_models = source.filter(source["trees"].is_valid())
        for model_id, row_idx in zip(
            *np.unique(_get_model_ids(saved_models), return_index=True)
        ):
            yield int(model_id), _deserialize_forest(
                saved_models["trees"][row_idx].as_py()
            )
        source = source.filter(source["trees"].is_null())
    if source.num_rows:
        yield from _fit(source, n_trees, split_features)


def _fit(
    train: pa.Table, n_trees: int, split_features: int
) -> Iterator[tuple[int, Forest]]:
    sampled = train.filter(train["x"].is_valid()) if train["x"].null_count else train
    label = train["label"].to_numpy()
    indices_by_model = _row_indices_by_model(train)
    for model_id, forest in grow(
        _to_feature_matrix(sampled), sampled, n_trees, split_features
    ):
        labels = np.unique(label[indices_by_model[model_id]])
        class_index = labels.searchsorted(forest.labels)[forest.class_index]
        yield model_id, forest._replace(labels=labels, class_index=class_index)


def _get_model_ids(rows: pa.Table) -> np.ndarray:
    return (
        rows["model"].to_numpy()
        if "model" in rows.column_names
        else np.zeros(len(rows), int)
    )


def _row_indices_by_model(rows: pa.Table) -> dict[int, np.ndarray]:
    """Map each model ID to its row indices, with models in order of first appearance."""
    model_ids = _get_model_ids(rows)
    sort_order = model_ids.argsort(kind="stable")
    index_groups = np.split(sort_order, np.diff(model_ids[sort_order]).nonzero()[0] + 1)
    return {
        int(model_ids[indices[0]]): indices
        for indices in sorted(index_groups, key=lambda indices: indices[0])
    }


def _build_model_results(
    train: pa.Table, results: dict[int, tuple], **column_types: pa.DataType
) -> pa.Table:
    """Build one row per model with its ``series`` struct and results, in training row order."""
    indices_by_model = _row_indices_by_model(train)
    series = train["series"].take([indices[0] for indices in indices_by_model.values()])
    columns = map(
        pa.array, zip(*map(results.get, indices_by_model)), column_types.values()
    )
    return pa.table([series, *columns], ["series", *column_types])


def _drop_internal_node_classes(forest: Forest) -> Forest:
    is_leaf = forest.feature == LEAF
    leaf_class_mask = is_leaf.repeat(forest.n_classes)
    return forest._replace(
        n_classes=forest.n_classes * is_leaf,
        class_index=forest.class_index[leaf_class_mask],
        class_weight=forest.class_weight[leaf_class_mask],
    )


def _serialize_forest(forest: Forest) -> bytes:
    """Serialize to compressed ``.npz``. Most thresholds repeat, so they index into ``cuts``."""
    unique_thresholds, threshold_idx = np.unique(forest.threshold, return_inverse=True)
    arrays = forest._asdict() | {"cuts": unique_thresholds, "threshold": threshold_idx}
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for name, array in arrays.items():
            with archive.open(f"{name}.npy", "w") as member:
                np.save(member, _downcast_integers(array))
    return buffer.getvalue()


def _deserialize_forest(payload: bytes) -> Forest:
    with np.load(io.BytesIO(payload), allow_pickle=False) as archive:
        arrays = dict(archive)
    if "cuts" in arrays:
        arrays["threshold"] = arrays.pop("cuts")[arrays["threshold"]]
    return Forest(**arrays)


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return rows["x"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _downcast_integers(array: np.ndarray) -> np.ndarray:
    """Downcast an integer array to the smallest signed dtype that holds its values."""
    if array.dtype.kind == "f":
        return array
    min_value = int(array.min(initial=0))
    max_value = int(array.max(initial=0))
    return array.astype(np.min_scalar_type(min(min_value, -max_value - 1)))
