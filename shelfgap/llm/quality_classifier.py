"""An interpretable text quality classifier in which every model term is a lookup table.

Each text is reduced to a few structural features that do not depend on any language's vocabulary.
An additive model maps them to the probability that the text would be labelled high quality.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm import additive_model
from shelfgap.llm.additive_model import AdditiveModel, BoostingConfig
from shelfgap.llm.arrays import (
    from_list_array,
    list_sums,
    parent_indices,
    run_start_mask,
    sorted_distinct,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches, apply_text_udf
from shelfgap.llm.documents import select_texts, sample_training_data
from shelfgap.llm.shared import broadcast_with_code
from shelfgap.llm.words import LOWERCASE_TABLE, Words

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "pauses": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_{|}~",
    "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "n_words",
    "word_length",
    "short_words",
    "long_words",
    "doubled_words",
    "distinct_words",
    "distinct_phrases",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on at most ``max_train_rows`` documents selected by ``sample_training_data``.

    Features are extracted on the executors, so the driver collects 8 bytes per row and feature and
    no text. With no labels every score is 0.5; with a single class every score is close to that
    label. Ties in gain go to the lowest split point and the first feature pair, and the result is
    independent of row order.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        feature_matrix = extract_text_features(batch["text"])
        features = to_list_array(
            feature_matrix.ravel(), np.arange(len(feature_matrix) + 1) * len(FEATURES)
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
        }

    sample = sample_training_data(docs, labels, max_train_rows)
    features_df = map_text_batches(
        sample, featurize_batch, "doc_id long, label int, features array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        from_list_array(table["features"])[0].to_numpy().reshape(-1, len(FEATURES))
    )
    return additive_model.fit(features, table["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is high quality.

    Produces one row per input row, including those with null or duplicate ids. Null text is scored
    as empty text, with all features 0. Very long text is not truncated, and its task needs about
    20 times the text size in memory. Other columns are ignored.
    """
    model_bc = broadcast_with_code(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> np.ndarray:
        return model_bc.value.probabilities(extract_text_features(texts))

    return select_texts(docs).select(
        "doc_id", apply_text_udf(score_batch, F.col("text"), "double").alias("score")
    )


def explain_quality(model: AdditiveModel, text: str) -> dict[tuple[str, ...], float]:
    """Return the log-odds contribution of each feature and feature pair for a single text."""
    contributions = model.contributions(
        extract_text_features(pa.array([text], pa.string()))
    )
    return {
        tuple(FEATURES[i] for i in term): float(values[0])
        for term, values in contributions.items()
    }


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text.

    All features except ``n_words`` are normalized by the byte, word or n-gram count.
    """
    words = Words.split(texts, LOWERCASE_TABLE)
    equals_next = np.append(~run_start_mask(words.hashes), False)[1:] & words.fits(2)
    word_features = [
        words.lengths,
        words.lengths <= 3,
        words.lengths >= 20,
        equals_next,
    ]
    word_means = [
        list_sums(x, words.offsets) / np.maximum(words.counts, 1) for x in word_features
    ]
    distinct_ratios = [
        _distinct_ngram_ratio(words, ngram_size) for ngram_size in (1, 3)
    ]
    return np.column_stack(
        [_byte_class_ratios(words), words.counts, *word_means, *distinct_ratios]
    )


def _byte_class_ratios(words: Words) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    n_bytes = np.diff(words.text_starts) - 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(byte_values)] = class_id
    flat_idx = parent_indices(words.text_starts) * n_classes + byte_to_class[words.raw]
    counts = np.bincount(flat_idx, minlength=len(n_bytes) * n_classes).reshape(
        -1, n_classes
    )
    return counts[:, 1:] / np.maximum(n_bytes, 1)[:, None]


def _distinct_ngram_ratio(words: Words, ngram_size: int) -> np.ndarray:
    offsets = words.window_offsets(ngram_size)
    _, distinct_offsets = sorted_distinct(
        words.window_hashes(ngram_size)[words.fits(ngram_size)], offsets
    )
    return np.diff(distinct_offsets) / np.maximum(np.diff(offsets), 1)
