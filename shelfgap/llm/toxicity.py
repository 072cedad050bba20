"""Toxicity scoring with sparse logistic regression over hashed word features.

The features are unigrams, stems, bigrams, and skip-grams that skip one or two words. They are
binary and not length-normalized, so an insult has the same weight in a long text as in a short
one. Hashes keep 63 bits to avoid accidental collisions with weighted features in long texts.

Spark counts the features by label. Features whose counts differ significantly are scaled by their
log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012), and their weights are fitted
with FTRL-Proximal.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted,
    from_list_array,
    list_sums,
    mix64,
    counts_to_offsets,
    sorted_distinct,
    to_list_array,
)
from shelfgap.llm.batches import Columns, map_text_batches, apply_text_udf
from shelfgap.llm.bloom import broadcast_filter
from shelfgap.llm.documents import select_texts, sample_training_data
from shelfgap.llm.logistic import FtrlProximal, FtrlConfig, prior_log_odds, sigmoid
from shelfgap.llm.shared import broadcast_with_code
from shelfgap.llm.words import ALPHANUMERIC_TABLE, Words
from shelfgap.session import compute_partition_count
from shelfgap.sources.scratch import scratch_step, stage

_STEM_BYTES = 4
# Distances between the words of a pair feature: one bigram and two skip-grams.
_PAIR_DISTANCES = (1, 2, 3)
# Pairs are numerous and mostly redundant with unigrams, so scale them down to regularize them more.
_PAIR_SCALE = 0.3
# Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Fallback prior when there are no labeled rows.
_LOW_TOXICITY_LOG_ODDS = prior_log_odds(0, 50)


@dataclass(frozen=True)
class TrainingConfig:
    """Training row limit and hyperparameters. The L1 penalty is what keeps the model small."""

    max_train_rows: int = 20_000
    epochs: int = 8
    ftrl: FtrlConfig = FtrlConfig()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: sorted feature hashes, their nonzero log-odds weights, and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices, offsets = _get_feature_indices(texts, self.features)
        return sigmoid(self.intercept + list_sums(self.weights[indices], offsets))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the deduplicated documents selected by ``sample_training_data``.

    With no labels, every score is near 0. With a single class, every score is near that label.
    Training examples are ordered by hash, so the result does not depend on input row order.
    """
    n_partitions = compute_partition_count(
        docs.sparkSession, training.max_train_rows, 2_000
    )
    sample = sample_training_data(docs, labels, training.max_train_rows).select(
        "text", "label"
    )
    with scratch_step():
        sample = stage(
            sample.distinct().repartition(n_partitions, "text"), "toxicity-sample"
        )
        n_rows, n_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        prior = prior_log_odds(n_toxic, n_rows) if n_rows else _LOW_TOXICITY_LOG_ODDS
        if n_toxic in (0, n_rows):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
        significant_features = _select_significant_features(
            _count_by_label(sample), n_toxic / n_rows
        )
        return _learn(
            sample, significant_features.toArrow().sort_by("feature"), prior, training
        )


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a column with the probability that the full text is toxic, for selects or filters."""
    broadcast_model = broadcast_with_code(spark, model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.probabilities(texts), text, "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic.

    Each input row produces one output row, even if its ID is null or duplicated. Null and empty
    texts have no features and are scored by the intercept alone. Long texts are not truncated, and
    scoring one takes about 40 times its size in task memory. Other columns are ignored.
    """
    score = toxicity_score(docs.sparkSession, model, F.col("text"))
    return select_texts(docs).select("doc_id", score.alias("score"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes: even for single words, odd for word pairs."""
    words = Words.split(texts, ALPHANUMERIC_TABLE)
    columns = [words.hashes << 1, mix64(words.stem_hashes(_STEM_BYTES)) << 1]
    for distance in _PAIR_DISTANCES:
        pair_hashes = (
            mix64(
                words.hashes * GOLDEN_GAMMA
                + np.roll(words.hashes, -distance)
                + distance
            )
            | 1
        )
        columns.append(np.where(words.fits(distance + 1), pair_hashes, columns[0]))
    word_features = np.column_stack(columns).view(np.int64)
    return sorted_distinct(word_features.ravel(), words.offsets * len(columns))


def _get_feature_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's features, as values and offsets."""
    features, offsets = _extract_features(texts)
    found, indices = search_sorted(vocabulary, features)
    return indices, counts_to_offsets(list_sums(found, offsets))


def _count_by_label(sample: DataFrame) -> DataFrame:
    """Count toxic and clean texts per feature, for features found in at least two toxic texts."""

    def count_features(
        label: int, feature_filter=lambda features: features
    ) -> DataFrame:
        def count_batch(batch: pa.RecordBatch) -> Columns:
            value_counts = np.unique(
                feature_filter(_extract_features(batch["text"])[0]), return_counts=True
            )
            return dict(zip(["feature", "n"], value_counts))

        counts = map_text_batches(
            sample.filter(F.col("label") == label), count_batch, "feature long, n long"
        )
        return counts.groupBy("feature").agg(
            F.sum("n").alias("n_toxic" if label else "n_clean")
        )

    toxic_counts = stage(count_features(1).filter("n_toxic >= 2"), "toxic-features")
    bloom_filter = broadcast_filter(toxic_counts.select("feature"))
    clean_counts = count_features(
        0, lambda features: features[bloom_filter.value.select(features)]
    )
    return toxic_counts.join(clean_counts, "feature", "left").fillna(0)


def _select_significant_features(counts: DataFrame, toxic_rate: float) -> DataFrame:
    """Select features by G-test against the overall label distribution, with their ``value``."""
    toxic, clean = F.col("n_toxic"), F.col("n_clean")
    observed_expected = (toxic, (toxic + clean) * toxic_rate), (
        clean,
        (toxic + clean) * (1 - toxic_rate),
    )
    g_statistic = 2 * sum(
        n * F.log(F.greatest(n, F.lit(1)) / expected)
        for n, expected in observed_expected
    )
    # Smooth with two pseudo-counts, split at the base rate, so rare features avoid extreme ratios.
    ratio = (toxic / toxic_rate + 2) / (clean / (1 - toxic_rate) + 2)
    scale = F.when(F.col("feature").bitwiseAND(1) == 1, _PAIR_SCALE).otherwise(1)
    value = F.abs(F.log(ratio)) * scale
    return counts.filter(g_statistic >= _CHI_SQUARED_THRESHOLD).select(
        "feature", value.alias("value")
    )


def _learn(
    sample: DataFrame, feature_table: pa.Table, prior: float, training: TrainingConfig
) -> ToxicityModel:
    """Train one FTRL learner on the sample's feature indices, reordering the rows each epoch."""
    features = feature_table["feature"].to_numpy()
    values = np.append(feature_table["value"].to_numpy(), 1)
    bias_index = len(features)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        feature_indices = to_list_array(*_get_feature_indices(batch["text"], features))
        return {
            "key": batch["key"],
            "label": batch["label"],
            "present": feature_indices,
        }

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = FtrlProximal(len(values), training.ftrl)
        for batch in batches:
            indices, offsets = from_list_array(batch["present"])
            rows = np.split(indices.to_numpy(), offsets[1:-1])
            for row, label in zip(rows, batch["label"].to_pylist()):
                active_indices = np.append(row, bias_index)
                learner.learn(active_indices, values[active_indices], prior, label)
        yield pa.record_batch({"weight": learner.weights() * values})

    keyed = sample.withColumn("key", F.xxhash64("text", "label"))
    examples = (
        map_text_batches(keyed, encode_batch, "key long, label int, present array<int>")
        .repartition(1)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(training.epochs))))
        .sortWithinPartitions("epoch", F.xxhash64("epoch", "key"))
    )
    weights = (
        examples.mapInArrow(train_partition, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    nonzero = np.flatnonzero(weights[:bias_index])
    return ToxicityModel(
        features[nonzero], weights[nonzero], prior + float(weights[bias_index])
    )
