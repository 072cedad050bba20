"""Tests for quality metrics, rule failure bitmasks, filtering policies and rule ablation."""

import random
import re
from collections import Counter

import pytest

from shelfgap.llm.quality_rules import (
    BALANCED,
    RULES,
    STRICT,
    apply_policy,
    build_quality_metrics,
    compare_policies,
    rule_ablation,
    rule_mask,
)
from shelfgap.sources.scratch import stage
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

VALID_TEXT = generate_text(1, 60, line_words=20)
# Each text is constructed to fail exactly one rule.
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": " ".join(VALID_TEXT.split()[:30] * 2),
    "many_symbols": VALID_TEXT.replace(" ", "# ", 7),
    "shouting": VALID_TEXT.upper(),
    "few_letters": VALID_TEXT + "".join(f" {number}" for number in range(1000, 1016)),
    "placeholder_text": f"{VALID_TEXT} Lorem ipsum",
    "odd_word_length": VALID_TEXT.replace(" ", "abcdefgh "),
    "duplicate_lines": VALID_TEXT + "\nHome\n\n \n \nHome\nHome",
    "mostly_bullets": "\n".join(f"- {line}" for line in VALID_TEXT.split("\n")),
    "trailing_off": VALID_TEXT.replace("\n", "...\n", 1),
}
ROWS = [
    *enumerate(FAILING_TEXTS.values()),
    (100, VALID_TEXT),
    (101, "a b c é|é a b c a\na b\t$<\n\na b\t$<"),
]


@pytest.fixture(scope="module")
def ledger(session):
    return stage(
        build_quality_metrics(documents(session, ROWS + EDGE_CASE_ROWS)), "ledger"
    )


@pytest.fixture(scope="module")
def verdicts(ledger):
    return {row["doc_id"]: row for row in collect_rows(apply_policy(ledger))}


def test_metrics_match_hand_computed_values(verdicts):
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [verdicts[101][name] for name in metric_cols] == [14, 18, 5, 3, 1, 12]


@pytest.mark.parametrize("doc_id, rule", list(enumerate(FAILING_TEXTS)))
def test_each_rule_sets_its_own_bit(verdicts, doc_id, rule):
    row = verdicts[doc_id]
    assert (row["failed_rules"], row["failed_bits"]) == ([rule], 1 << doc_id)
    assert row["kept"] == bool(BALANCED.minor & rule_mask(rule))


def test_edge_case_rows(ledger, verdicts):
    actual = Counter((row["doc_id"], row["n_words"]) for row in collect_rows(ledger))
    word_pattern = re.compile(r"[^ \t-\r]+")
    assert actual == Counter(
        (n, len(word_pattern.findall(text or ""))) for n, text in ROWS + EDGE_CASE_ROWS
    )
    assert (
        verdicts[9001]["failed_rules"]
        == verdicts[9004]["failed_rules"]
        == ["too_few_words"]
    )
    assert verdicts[9008]["failed_rules"] == ["too_many_words"]
    assert verdicts[100]["kept"] and verdicts[100]["failed_bits"] == 0


def test_ablation_counts_documents_rejected_by_single_rule(ledger):
    failure_masks = [row["failed_bits"] for row in collect_rows(ledger)]
    actual = {row["rule"]: row for row in collect_rows(rule_ablation(ledger, STRICT))}
    assert actual.keys() == RULES.keys()
    for rule, row in actual.items():
        assert row["n_failed"] == sum(
            bool(mask & rule_mask(rule)) for mask in failure_masks
        )
        assert row["n_regained"] == failure_masks.count(rule_mask(rule))
    assert (actual["shouting"]["words_regained"], actual["shouting"]["ever_with"]) == (
        60,
        0,
    )


def test_balanced_policy_allows_single_formatting_violation(ledger):
    transitions = collect_rows(compare_policies(ledger, STRICT, BALANCED))
    counts = {
        (row["kept_before"], row["kept_after"]): row["n_docs"] for row in transitions
    }
    assert counts[False, True] == 5 and (True, False) not in counts


def test_empty_input(session):
    metrics_df = build_quality_metrics(documents(session, []))
    assert (
        collect_rows(apply_policy(metrics_df))
        == collect_rows(rule_ablation(metrics_df))
        == []
    )


def test_metrics_plan_tokenizes_once_without_python_udfs_or_shuffle(
    session, corpus_dir
):
    metrics_df = build_quality_metrics(
        session.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("sort_array") == 1 and plan.count(r"[^\x20\x09-\x0D]+,") == 1


def test_base_counts_match_brute_force(session):
    def compute_expected_metrics(text):
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_starts = [
            i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
        ]
        repeated_positions = {
            start + offset for start in repeated_starts for offset in range(3)
        }
        n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
            set(lines)
        )
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
        )

    parts = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "é#",
        "\r\n",
        "\t",
        "<\U0001f600",
        "\N{NO-BREAK SPACE}",
    ]
    texts = ["".join(random.Random(n).choices(parts, k=n % 80)) for n in range(300)]
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_df = build_quality_metrics(
        documents(session, list(enumerate(texts)))
    ).select("doc_id", *metric_cols)
    assert sorted(metrics_df.collect()) == [
        (n, *compute_expected_metrics(text)) for n, text in enumerate(texts)
    ]
