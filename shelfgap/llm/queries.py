"""Queries that run each operator with production settings on the corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.corpus import Corpus
from shelfgap.llm.decontamination import find_contamination
from shelfgap.llm.exact_dedup import find_exact_duplicates
from shelfgap.llm.jaccard_join import jaccard_join
from shelfgap.llm.licenses import scan_licenses
from shelfgap.llm.line_dedup import remove_repeated_lines
from shelfgap.llm.packing import chunk_documents, pack_pieces
from shelfgap.llm.prefix_trie import PrefixTrie, build_prefix_trie, digest_terminal_ids
from shelfgap.llm.quality_classifier import score_quality, train_quality_model
from shelfgap.llm.quality_rules import apply_policy, build_quality_metrics, rule_mask
from shelfgap.llm.shingle_sets import SimilarityConfig
from shelfgap.llm.spelling_variants import group_spellings, extract_word_occurrences
from shelfgap.llm.substring_dedup import remove_repeated_substrings
from shelfgap.llm.token_counts import count_tokens
from shelfgap.llm.tokenization import Tokenizer, tokenizer_path
from shelfgap.llm.toxicity import score_toxicity, train_toxicity_model
from shelfgap.sources.scratch import stage

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
# Scores at or above this threshold are predicted as label 1.
SCORE_THRESHOLD = 0.3


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document matches or declares, and their strictest category."""
    licenses = scan_licenses(Corpus(spark, data_dir).documents)
    return licenses.withColumn("license_ids", F.array_join("license_ids", ","))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the current policy."""
    results = apply_policy(
        stage(build_quality_metrics(Corpus(spark, data_dir).documents), "rule-ledger")
    )
    base_failures = F.col("failed_bits").bitwiseAND(
        rule_mask("too_few_words", "repeated_phrases")
    )
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (base_failures != 0).alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90% Jaccard similarity over three-word shingles.

    Each document has a ``representative_id`` with an identical shingle set. Representatives also
    have ``linked_ids``, the smaller representatives they were verified against. Together these
    edges connect every group.
    """
    docs = Corpus(spark, data_dir).documents
    config = SimilarityConfig(shingle_words=3, percent=90)
    members, edges = jaccard_join(docs, config)
    linked_ids = F.array_join(
        F.sort_array(F.collect_list("other_id")).cast("array<string>"), ","
    )
    adjacency = edges.groupBy("doc_id").agg(linked_ids.alias("linked_ids"))
    return members.join(adjacency, "doc_id", "left").fillna({"linked_ids": ""})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    corpus = Corpus(spark, data_dir)
    held_out = _is_in_fold(2, n_folds=4)
    model = train_toxicity_model(
        corpus.documents, corpus.labels("toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(corpus.documents, model), held_out)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    result = remove_repeated_lines(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
    return result.select(
        "doc_id", "n_lines", "n_removed", "text", "n_runs", "longest_run"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's training sequence, offset and token id checksum."""
    tokenizer = Tokenizer(tokenizer_path(PACKING_TOKENIZER))
    chunks = chunk_documents(Corpus(spark, data_dir).documents, tokenizer)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    corpus = Corpus(spark, data_dir)
    held_out = _is_in_fold(0, n_folds=5)
    model = train_quality_model(
        corpus.documents, corpus.labels("quality").filter(~held_out)
    )
    return _select_predictions(score_quality(corpus.documents, model), held_out)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the context window."""
    tokenizer = Tokenizer(tokenizer_path(COUNTING_TOKENIZER))
    counts = count_tokens(Corpus(spark, data_dir).documents, tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by substring deduplication, and hash the remainder."""
    docs = Corpus(spark, data_dir).documents
    result = remove_repeated_substrings(docs, window_words=13, keep_spacing=False)
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is likely a variant of."""
    return group_spellings(extract_word_occurrences(Corpus(spark, data_dir).documents))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens saved by prefix sharing."""
    return build_prefix_report(build_prefix_trie(Corpus(spark, data_dir).conversations))


def build_prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return trie nodes keyed by smallest ``conv_id`` and depth, with a digest of terminal ids."""
    return trie.nodes.join(digest_terminal_ids(trie.ends), "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(Corpus(spark, data_dir).documents)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
