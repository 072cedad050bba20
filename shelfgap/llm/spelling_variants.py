"""Group spelling variants under the most frequent spelling reached by a chain of single edits.

A rare word at edit distance 1 from a much more frequent one is most likely a misspelling of it.
Words are counted over the whole corpus, ``near_words`` pairs them by their pivotal bigrams, and
each word points to its most frequent neighbour.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.documents import select_texts
from shelfgap.llm.near_words import near_pairs
from shelfgap.llm.pivots import MIN_LENGTH
from shelfgap.sources.scratch import release_staged, sized_like, stage, staged

_LETTER = r"[A-Za-z\u00C0-\u00FF]"


def extract_word_occurrences(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_length`` letters.

    Letters are A-Z, a-z and the code points C0 to FF; only A-Z is lowercased. Every row is
    processed in full, even if its id is null or duplicated. A null or empty text has no words, and
    other columns are ignored.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{_LETTER}{{{min_length},}}"), 0)
    token = F.col("run")
    # Most words are already lowercase, and checking that is far cheaper than calling translate.
    lowercased = F.translate(token, ascii_uppercase, ascii_lowercase)
    word = F.when(F.lower(token) == token, token).otherwise(lowercased)
    tokens_df = select_texts(docs).select("doc_id", F.explode(tokens).alias("run"))
    return tokens_df.select("doc_id", word.alias("word"))


@staged
def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: int = 2,
    bucket_words: int = 128,
) -> DataFrame:
    """Return a row per ``word`` of at least ``min_length`` code points and count ``min_count``.

    ``n`` is the word's count, and ``n_near`` the number of words at edit distance 1. ``form`` is
    the most frequent of those (ties broken by code point order), provided it occurs at least
    ``dominance`` times as often, and ``form_n`` is its count; otherwise both are null. ``root`` is
    the end of the chain of forms, and identifies the word's group.

    Null words are dropped, and long words are never truncated. Other columns are ignored, and
    empty input gives empty output. ``bucket_words`` is passed to ``near_pairs``.
    """
    if min_length < MIN_LENGTH or dominance <= 1:
        raise ValueError(
            f"A word needs {MIN_LENGTH} code points, and a form must be commoner."
        )
    # Check the length after aggregation, so it is computed per word rather than per occurrence.
    word_count = F.when(F.length("word") >= min_length, F.count("*")).alias("n")
    counts_df = stage(
        occurrences.groupBy("word").agg(word_count).filter(F.col("n") >= min_count),
        "vocabulary",
    )
    neighbours_df = _aggregate_neighbours(
        near_pairs(counts_df, bucket_words), counts_df
    )
    dominant_neighbour = F.when(
        F.col("best.n") >= dominance * F.col("n"), F.col("best")
    )
    words_df = counts_df.join(neighbours_df, "word", "left").select(
        "word",
        dominant_neighbour["other"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        dominant_neighbour["n"].alias("form_n"),
    )
    with sized_like(counts_df):
        words_df = stage(words_df, "forms")
        roots_df = _resolve_roots(
            words_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
    root = F.coalesce("root", "word").alias("root")
    return words_df.join(roots_df, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _aggregate_neighbours(pairs_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """For each word with neighbours, return their number and the most frequent one as ``best``."""
    symmetric_pairs_df = pairs_df.selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    best_neighbour = F.min_by(F.struct("other", "n"), F.struct(-F.col("n"), "other"))
    joined_df = symmetric_pairs_df.join(
        counts_df.withColumnRenamed("word", "other"), "other"
    )
    return joined_df.groupBy("word").agg(
        F.count("*").alias("n_near"), best_neighbour.alias("best")
    )


def _resolve_roots(pointers_df: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping until no root changes.

    Counts grow geometrically along a chain of forms, so chains are short, and each iteration
    halves their length.
    """
    stale_dfs = []
    while True:
        parents_df = pointers_df.selectExpr("word AS root", "root AS further")
        updated_df = pointers_df.join(parents_df, "root", "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        pointers_df = stage(updated_df, "roots")
        release_staged(*stale_dfs)
        stale_dfs = [pointers_df]
        if pointers_df.filter("moved").isEmpty():
            return pointers_df.drop("moved")
