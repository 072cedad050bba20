"""Heuristic quality filters, with failures recorded as a bitmask in a metrics table.

Text is scanned once to compute statistics and set one bit per failed rule. Policies and ablations
then run on the stored metrics, so evaluating a new policy does not rescan the text. Only built-in
Spark functions are used, and building the metrics requires no shuffle. Most thresholds come from
Rae et al., "Scaling Language Models" (2021).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.documents import select_texts

# Failure condition for each rule. A rule's position is its bit index, so append new rules last.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capital_runs > 50 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "placeholder_text": "n_placeholders > 0",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}

_WHITESPACE_CLASS = r"\x20\x09-\x0D"
_NGRAM_SIZE = 3


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerance`` ``minor`` ones."""

    version: int
    fatal: int
    minor: int = 0
    tolerance: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        n_minor = F.bit_count(failed_bits.bitwiseAND(self.minor))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (n_minor <= self.tolerance)


_LAYOUT_RULES = rule_mask(
    "odd_word_length",
    "duplicate_lines",
    "mostly_bullets",
    "trailing_off",
    "too_many_words",
)
STRICT = Policy(version=1, fatal=rule_mask(*RULES))
# Good prose often fails one layout rule, e.g. a short page with its title at the top and bottom.
BALANCED = Policy(
    version=2, fatal=STRICT.fatal & ~_LAYOUT_RULES, minor=_LAYOUT_RULES, tolerance=1
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_stats`` columns and ``failed_bits``, ready to persist.

    Produces one row per input row, including those with null or duplicate ids. Null or empty text
    has all counts 0 and fails only ``too_few_words``. Very long text is not truncated and fails
    ``too_many_words``. Other columns are ignored.
    """
    bit_exprs = [
        f"IF({condition}, {rule_mask(name)}L, 0L)" for name, condition in RULES.items()
    ]
    return compute_text_stats(docs).withColumn(
        "failed_bits", F.expr(" | ".join(bit_exprs))
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Compute the per-document counts used by the rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts the words covered by trigrams that
    occur more than once in the text, including their first occurrences.
    """
    text = F.col("text")
    tokenized = select_texts(docs).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(f"[^{_WHITESPACE_CLASS}]+"), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CLASS}]")
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.length(text)
        - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text),
            F.lit(
                rf"[{_WHITESPACE_CLASS}][^{_WHITESPACE_CLASS}\p{{L}}]++(?![^{_WHITESPACE_CLASS}])"
            ),
        ),
        "n_placeholders": F.regexp_count(text, F.lit("(?i)lorem ipsum")),
        "n_bullet_lines": F.regexp_count(text, F.lit(r"(?md)^[ \t]*+[-*•‣◦] ")),
        "n_ellipsis_lines": F.regexp_count(
            text, F.lit(r"(?md)[.…](?<=\.{3}|…)[ \t\r]*+$")
        ),
    }
    return tokenized.withColumn("phrases", _sorted_ngrams(F.col("words"))).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def apply_policy(metrics: DataFrame, policy: Policy = BALANCED) -> DataFrame:
    """Add the ``kept`` flag, the ``policy_version`` applied, and the ``failed_rules`` names."""
    failed_rules = F.array_compact(
        F.array(*(F.when(_fails_rule(name), name) for name in RULES))
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failed_bits")),
            "policy_version": F.lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def rule_ablation(metrics: DataFrame, policy: Policy = BALANCED) -> DataFrame:
    """Measure the effect of removing each rule from a policy. Empty input returns no rows.

    For each ``rule``, returns the number of documents that fail it, the documents and words that
    would be recovered without it, and bitmasks of the other rules that always fail with it and
    that fail with it at least once.
    """
    rules = F.array(*(F.struct(F.lit(name), F.lit(rule_mask(name))) for name in RULES))
    failed_bits = F.col("failed_bits")
    is_failed = failed_bits.bitwiseAND(F.col("mask")) != 0
    other_failures = failed_bits.bitwiseAND(F.bitwise_not("mask"))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failed_bits)
    return (
        _aggregate_by_failed_bits(metrics)
        .select("*", F.inline(rules).alias("rule", "mask"))
        .groupBy("rule")
        .agg(
            F.sum(F.when(is_failed, F.col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(is_recovered, F.col("n_docs")).otherwise(0)).alias(
                "n_regained"
            ),
            F.sum(F.when(is_recovered, F.col("n_words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(is_failed, other_failures)).alias("always_with"),
            F.bit_or(F.when(is_failed, other_failures)).alias("ever_with"),
        )
    )


def compare_policies(metrics: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by outcome under each policy (``kept_before``, ``kept_after``)."""
    failed_bits = F.col("failed_bits")
    return (
        _aggregate_by_failed_bits(metrics)
        .groupBy(
            old.keeps(failed_bits).alias("kept_before"),
            new.keeps(failed_bits).alias("kept_after"),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )


def _fails_rule(name: str) -> Column:
    return F.col("failed_bits").bitwiseAND(rule_mask(name)) != 0


def _aggregate_by_failed_bits(metrics: DataFrame) -> DataFrame:
    totals = F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return metrics.groupBy("failed_bits").agg(*totals)


def _sorted_ngrams(words: Column) -> Column:
    """Return all n-grams with their positions, sorted so that duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - _NGRAM_SIZE + 1, F.lit(0))

    def build_ngram(first_word: Column, position: Column) -> Column:
        next_words = (words[position + offset] for offset in range(1, _NGRAM_SIZE))
        return F.struct(
            F.concat_ws(" ", first_word, *next_words).alias("words"),
            position.alias("at"),
        )

    return F.sort_array(F.transform(F.slice(words, 1, n_ngrams), build_ngram))


def _count_repeated_words(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

    def get_positions(ngram: Column) -> Column:
        return F.array(*(ngram.at + offset for offset in range(_NGRAM_SIZE)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(ngrams, is_repeated), get_positions))
        )
    )
