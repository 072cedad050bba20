"""Test that the toxicity and quality models learn synthetic signals and score every row."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from shelfgap.llm import additive_model, toxicity
from shelfgap.llm.documents import sample_training_data
from shelfgap.llm.logistic import FtrlProximal, FtrlConfig, sigmoid
from shelfgap.llm.quality_classifier import (
    FEATURES,
    explain_quality,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from shelfgap.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, generate_text

EDGE_CASE_LABELS = [
    (None, 1),
    (9005, None),
    (9006, 7),
    (9009, 0),
    (9009, 0),
    (123456, 1),
]


def collect_scores(scored_df, input_rows):
    scored_rows = collect_rows(scored_df)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    return {row["doc_id"]: row["score"] for row in scored_rows}


def test_ftrl_updates_match_hand_computed_weights():
    learner = FtrlProximal(3, FtrlConfig(alpha=1, beta=1, l1=0.6, l2=0))
    learner.learn(np.array([0, 1]), np.array([2.0, 1.0]), offset=0, label=1)
    assert learner.weights() == pytest.approx([(1 - 0.6) / 2, 0, 0])
    learner.learn(np.array([0]), np.array([2.0]), offset=-0.4, label=1)
    abs_z = 2 + (2**0.5 - 1) * 0.2
    assert learner.weights() == pytest.approx([(abs_z - 0.6) / (1 + 2**0.5), 0, 0])


def test_toxicity_model_learns_unigram_and_skip_gram(session):
    # The insults are synthetic. "yorp" then "snizzle" is toxic only with one word between them.
    def make_text(n):
        filler = generate_text(1000 + n, 1)
        phrase = {0: "Grobnak!", 1: f"yorp {filler} snizzle"}.get(
            n % 5, f"snizzle {filler} yorp"
        )
        return f"{generate_text(n, 20)} {phrase} {generate_text(2000 + n, 20)}"

    rows = [(n, make_text(n)) for n in range(500)] + [
        (600, f"{generate_text(600, 30_000)} grobnak"),
        *EDGE_CASE_ROWS,
    ]
    labels_df = labels(
        session, [(n, int(n % 5 < 2)) for n in range(400)] + EDGE_CASE_LABELS
    )
    model = train_toxicity_model(documents(session, rows), labels_df)
    scores = collect_scores(score_toxicity(documents(session, rows), model), rows)
    assert [scores[n] >= 0.5 for n in range(400, 500)] == [
        n % 5 < 2 for n in range(400, 500)
    ]
    assert scores[600] > 0.9 and scores[9001] == scores[9002] == sigmoid(
        model.intercept
    )
    assert len(model.weights) < 20


def test_toxicity_scores_match_unhashed_reference():
    def reference_features(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        skip_grams = {
            (gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])
        }
        return (
            skip_grams
            | {("word", word) for word in words}
            | {("stem", word[:4]) for word in words}
        )

    vocabulary = ["a", "B", "abcd", "abcde", "abcdéf", "x" * 70, "x" * 71, "7,", "b!"]
    texts = [
        " ".join(random.Random(n).choices(vocabulary, k=n % 12)) for n in range(60)
    ]
    for model_text in texts:
        feature_hashes = toxicity._extract_features(pa.array([model_text]))[0]
        model = toxicity.ToxicityModel(
            feature_hashes, np.full(len(feature_hashes), 0.1), -1
        )
        overlap_counts = [
            len(reference_features(model_text) & reference_features(text))
            for text in texts
        ]
        expected = [1 / (1 + math.exp(1 - 0.1 * n)) for n in overlap_counts]
        assert model.probabilities(pa.array(texts)) == pytest.approx(expected)


def test_quality_scores_match_reference_implementation():
    char_classes = (
        rb"[a-z] [A-Z] \d [.,;:] [!?] [#$%&*+<=>@\\^_{|}~] \n [\x80-\xff]".split()
    )

    def reference_features(text):
        words = text.lower().split()
        trigrams = list(zip(words, words[1:], words[2:]))
        char_ratios = [
            len(re.findall(pattern, text)) / max(len(text), 1)
            for pattern in char_classes
        ]
        word_lengths = list(map(len, words))
        totals = [
            sum(word_lengths),
            sum(n <= 3 for n in word_lengths),
            sum(n >= 20 for n in word_lengths),
        ]
        totals += [sum(a == b for a, b in pairwise(words)), len(set(words))]
        means = [total / max(len(words), 1) for total in totals]
        return [
            *char_ratios,
            len(words),
            *means,
            len(set(trigrams)) / max(len(trigrams), 1),
        ]

    def reference_score(model, row):
        bins = [sum(bin_edges < value) for bin_edges, value in zip(model.cuts, row)]
        log_odds = model.intercept
        for (first, *second), table in model.tables.items():
            cell = (
                bins[first] // 8 * 32 + bins[second[0]] // 8 if second else bins[first]
            )
            log_odds += table[cell]
        return 1 / (1 + math.exp(-log_odds))

    fragments = ["a ", "a ", "Go! ", "é#", "\n", "12. ", "x" * 20]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(200)]
    features = np.array([reference_features(text.encode()) for text in texts])
    model = additive_model.fit(
        features, np.arange(200) % 2, additive_model.BoostingConfig(3, 2, 3)
    )
    actual = model.probabilities(extract_text_features(pa.array(texts)))
    assert actual == pytest.approx([reference_score(model, row) for row in features])


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((3000, 4))
    target = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def fit_and_evaluate(n_pairs):
        config = additive_model.BoostingConfig(rounds=10, n_pairs=n_pairs)
        model = additive_model.fit(features[:2000], target[:2000], config)
        return model, np.mean(
            (model.probabilities(features[2000:]) > 0.5) == target[2000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.93
    assert list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]


def test_text_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["Go go GO #1!\nwent.", None, "went."]))
    char_ratios = [7 / 18, 3 / 18, 1 / 18, 1 / 18, 1 / 18, 1 / 18, 1 / 18, 0]
    assert features[0] == pytest.approx(
        [*char_ratios, 5, 14 / 5, 4 / 5, 0, 2 / 5, 3 / 5, 1]
    )
    assert features[1].tolist() == [0] * len(FEATURES)


def test_quality_model_detects_corrupted_text_and_explains_scores(session):
    # Deliberately corrupt 30% of the texts.
    corruptions = {
        0: str.upper,
        1: lambda t: t.replace(" ", "$$ "),
        2: lambda t: t[:30] * 9,
    }
    texts = [generate_text(n, random.Random(n).randint(30, 90)) for n in range(400)]
    rows = [
        (n, corruptions.get(n % 10, str)(text)) for n, text in enumerate(texts)
    ] + EDGE_CASE_ROWS
    labels_df = labels(
        session, [(n, int(n % 10 > 2)) for n in range(300)] + EDGE_CASE_LABELS
    )
    model = train_quality_model(documents(session, rows), labels_df)
    scores = collect_scores(score_quality(documents(session, rows), model), rows)
    assert [scores[n] >= 0.5 for n in range(300, 400)] == [
        n % 10 > 2 for n in range(300, 400)
    ]
    assert scores[9001] == scores[9002]
    contributions = explain_quality(model, rows[301][1])
    assert sigmoid(model.intercept + sum(contributions.values())) == pytest.approx(
        scores[301]
    )
    assert contributions["symbols",] < 0


def test_training_sample_is_bounded_and_excludes_invalid_labels(session):
    docs_df = documents(session, [(n, str(n)) for n in range(50)] + EDGE_CASE_ROWS)
    labels_df = labels(
        session, [(n, n % 2) for n in range(40)] + [(0, 1), *EDGE_CASE_LABELS]
    )
    labels_by_id = {
        row["doc_id"]: row["label"]
        for row in collect_rows(sample_training_data(docs_df, labels_df, 100))
    }
    assert labels_by_id == {n: n % 2 for n in range(40)} | {0: 1, 9009: 0}
    assert sample_training_data(docs_df, labels_df, 10).count() == 10


def test_handles_no_labels_single_class_and_empty_input(session):
    rows = [(n, generate_text(n, 20)) for n in range(20)]
    docs_df = documents(session, rows)
    empty_df = documents(session, [])
    empty_labels_df = labels(session, [])
    positive_labels_df = labels(session, [(n, 1) for n in range(20)])
    for train, score, default_score in (
        (train_toxicity_model, score_toxicity, 0.01),
        (train_quality_model, score_quality, 0.5),
    ):
        untrained_model = train(empty_df, empty_labels_df)
        assert collect_scores(score(docs_df, untrained_model), rows)[
            0
        ] == pytest.approx(default_score, abs=0.001)
        assert collect_rows(score(empty_df, untrained_model)) == []
        assert (
            min(
                collect_scores(
                    score(docs_df, train(docs_df, positive_labels_df)), rows
                ).values()
            )
            > 0.9
        )
