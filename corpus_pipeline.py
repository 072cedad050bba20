"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output, plus the data folder for any other inputs. All but
the last preserve the input columns, even those whose names collide with an operator's output
columns. An empty input produces an empty output.

A null or empty text is harmless, so it is kept through to packing, where it becomes a single end
token. The first stage evaluates each row independently. From the second stage on, ``doc_id`` is a
unique key: rows with a null id are dropped, and rows that share an id are deduplicated to the one
whose text sorts last. For repeated lines and near duplicates, the copy with the smallest id is
kept. No stage truncates long texts.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm.components import connected_components
from shelfgap.llm.corpus import Corpus
from shelfgap.llm.decontamination import find_contamination
from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.jaccard_join import jaccard_join
from shelfgap.llm.line_dedup import remove_repeated_lines
from shelfgap.llm.packing import chunk_documents, pack_pieces
from shelfgap.llm.queries import PACKING_TOKENIZER, SCORE_THRESHOLD
from shelfgap.llm.shingle_sets import SimilarityConfig
from shelfgap.llm.tokenization import Tokenizer, tokenizer_path
from shelfgap.llm.toxicity import toxicity_score, train_toxicity_model
from shelfgap.sources.scratch import (
    hint_shuffle_hash_if_fits,
    release_staged,
    stage,
    staged,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the data folder's labelled documents."""
    corpus = Corpus(spark, sf_dir)
    model = train_toxicity_model(corpus.documents, corpus.labels("toxic"))
    return docs.filter(toxicity_score(spark, model, F.col("text")) < SCORE_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line spans, and drop documents this leaves blank."""
    is_emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
    deduplicated = remove_repeated_lines(docs).filter(~is_emptied)
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("original.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Line deduplication has already removed the lines that a near duplicate shared with its source,
    so documents are compared twice: on their current text, and on their original text from the
    data folder.
    """
    versions = docs, _as_they_came(docs, Corpus(spark, sf_dir).documents)
    edges = reduce(DataFrame.union, map(_links_to_first, versions))
    return _exclude_rejected(docs, connected_components(edges))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the data folder's benchmark."""
    contamination = find_contamination(docs, Corpus(spark, sf_dir).benchmark)
    return _exclude_rejected(docs, contamination.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks = chunk_documents(docs, Tokenizer(tokenizer_path(PACKING_TOKENIZER)))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the data folder's documents, materializing each output as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    previous_outputs = []
    for _, stage_fn in STAGES:
        docs = staged(stage_fn)(spark, docs, sf_dir)
        release_staged(*previous_outputs)
        previous_outputs = [docs]
    return docs


@staged
def _as_they_came(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each document's source text, matched on ``doc_id``.

    A source row only matches if it contains the document's first line.
    """
    first_line_hash = F.xxhash64(F.substring_index("text", "\n", 1)).alias("first_line")
    first_lines = stage(
        deduplicate_by_doc_id(select_texts(docs)).select("doc_id", first_line_hash),
        "survivors",
    )
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    joined = select_texts(sources).join(
        hint_shuffle_hash_if_fits(first_lines), "doc_id"
    )
    return joined.filter(F.array_contains(line_hashes, F.col("first_line"))).drop(
        "first_line"
    )


@staged
def _links_to_first(docs: DataFrame) -> DataFrame:
    members = jaccard_join(docs, SimilarityConfig(shingle_words=5, percent=80)).members
    return members.filter("doc_id != component_id").selectExpr(
        "doc_id", "component_id AS other_id"
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected = hint_shuffle_hash_if_fits(stage(rejected.select("doc_id"), "rejected"))
    docs = deduplicate_by_doc_id(docs)
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")
