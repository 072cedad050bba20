"""Prepare a text corpus for training a language model.

A location containing a slash is a file or directory path; any other is a Spark catalog table. Each
output is written to a new Parquet directory. If it already exists, the command fails without
overwriting it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.arguments import (
    Args,
    CommandLineApp,
    optional,
    required_option,
    table_from_args,
    table_options,
)
from shelfgap.llm import queries
from shelfgap.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from shelfgap.llm.prefix_trie import build_prefix_trie
from shelfgap.llm.quality_rules import (
    BALANCED,
    STRICT,
    apply_policy,
    build_quality_metrics,
    compare_policies,
    rule_ablation,
)
from shelfgap.llm.spelling_variants import group_spellings, extract_word_occurrences
from shelfgap.schemas import SchemaMismatch, require_columns
from shelfgap.sources.tables import read_table

POLICIES = {policy.version: policy for policy in (STRICT, BALANCED)}

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_licenses,
        queries.benchmark_contamination,
        queries.quality_rule_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.exact_duplicates,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.deduplicated_substrings,
        queries.document_token_counts,
        queries.packed_pieces,
        queries.spelling_variants,
        queries.conversation_prefixes,
    )
}

_REQUIRED_SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "turns": "conv_id bigint, turn bigint, role string, text string",
    "ledger": "doc_id bigint, n_words bigint, failed_bits bigint",
}

_APP = CommandLineApp("shelfgap.llm", __doc__, SchemaMismatch)
_command, main = _APP.command, _APP.run

_FORMAT_OPTION = optional(
    "--format", "Spark data source of the input", default="parquet"
)
_DOCUMENTS_OPTIONS = (*table_options("documents", "the documents"), _FORMAT_OPTION)
_OUTPUT_OPTION = required_option("--output", "new folder for the result")
_policy_option = partial(optional, type=int, choices=POLICIES)


def _read(spark: SparkSession, args: Args, input_name: str) -> DataFrame:
    """Read an input table with all its columns, and validate that the required ones are present."""
    source = table_from_args(args, input_name)
    df = read_table(spark, source)
    require_columns(
        df.columns, StructType.fromDDL(_REQUIRED_SCHEMAS[input_name]), str(source)
    )
    return df


@_command(
    "query",
    ("name", {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"}),
    required_option(
        "--data", "folder that holds the corpus's tables as <name>.parquet"
    ),
    _OUTPUT_OPTION,
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run an operator with production settings on the whole corpus in a data directory."""
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


@_command(
    "exact-dedup",
    *_DOCUMENTS_OPTIONS,
    _OUTPUT_OPTION,
    optional(
        "--report", "store what stays for each document instead", action="store_true"
    ),
)
def _exact_dedup(spark: SparkSession, args: Args) -> None:
    """Deduplicate documents by text, ignoring whitespace and preserving all columns."""
    operator = find_exact_duplicates if args.report else drop_exact_duplicates
    operator(_read(spark, args, "documents")).write.parquet(args.output)


@_command("ledger", *_DOCUMENTS_OPTIONS, _OUTPUT_OPTION)
def _ledger(spark: SparkSession, args: Args) -> None:
    """Compute each document's quality metrics once, and record which rules it fails."""
    build_quality_metrics(_read(spark, args, "documents")).write.parquet(args.output)


@_command(
    "policy",
    *table_options("ledger", "a table of `ledger`"),
    _FORMAT_OPTION,
    required_option(
        "--output", "folder for the new tables verdicts, ablation and changes"
    ),
    _policy_option("--version", "the policy to apply", default=BALANCED.version),
    _policy_option(
        "--against", "the policy to compare it with", default=STRICT.version
    ),
)
def _judge(spark: SparkSession, args: Args) -> None:
    """Apply a policy to stored quality metrics and report each rule's impact, without reading text."""
    metrics = _read(spark, args, "ledger")
    old_policy = POLICIES[args.against]
    new_policy = POLICIES[args.version]
    apply_policy(metrics, new_policy).write.parquet(f"{args.output}/verdicts")
    rule_ablation(metrics, new_policy).write.parquet(f"{args.output}/ablation")
    compare_policies(metrics, old_policy, new_policy).write.parquet(
        f"{args.output}/changes"
    )


@_command(
    "spellings",
    *_DOCUMENTS_OPTIONS,
    _OUTPUT_OPTION,
    optional(
        "--min-length", "code points that a word needs, from 4", type=int, default=5
    ),
    optional("--min-count", "occurrences that a word needs", type=int, default=3),
    optional(
        "--dominance", "how many times commoner a form must be", type=int, default=2
    ),
)
def _spellings(spark: SparkSession, args: Args) -> None:
    """Map each word in the documents to the most frequent spelling reachable by single edits."""
    words = extract_word_occurrences(_read(spark, args, "documents"), args.min_length)
    groups = group_spellings(words, args.min_length, args.min_count, args.dominance)
    groups.write.parquet(args.output)


@_command(
    "prefixes",
    *table_options("turns", "the turns of the conversations"),
    _FORMAT_OPTION,
    required_option("--output", "folder for the new tables nodes and ends"),
)
def _prefixes(spark: SparkSession, args: Args) -> None:
    """Write the prefix trie of the conversations, and each conversation's terminal node."""
    for name, df in build_prefix_trie(_read(spark, args, "turns"))._asdict().items():
        df.write.parquet(f"{args.output}/{name}")
