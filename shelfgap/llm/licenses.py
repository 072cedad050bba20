"""License detection by digest lookup on canonicalized text.

Canonicalization follows the SPDX matching guidelines and ignores differences in case, whitespace,
punctuation, comment markers, list numbering, copyright lines, the holder's name and equivalent
spellings. Any other difference prevents a match.

A license embedded in a longer text must be a run of whole lines. Only runs whose first word, last
word and word count match a catalog text are hashed, so the cost is linear in the number of lines.
"""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.arrays import GOLDEN_GAMMA, mix64, to_list_array
from shelfgap.llm.batches import Columns, map_text_batches
from shelfgap.llm.bloom import BloomFilter, broadcast_filter
from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.license_catalog import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED_ID,
    build_license_catalog,
)
from shelfgap.llm.words import CASE_SENSITIVE_TABLE, Words
from shelfgap.sources.scratch import stage

# Catalogs with more digests than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_DIGESTS = 200_000

# Maps word prefixes with variant spellings to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infring": "noninfring",
    "offence": "offense",
    "organis": "organiz",
    "per cent": "percent",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Phrases that surround the copyright holder's name. All such licenses contain the word "liable".
HOLDER_NAME_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("is provided by", "as is"),
    ("as is and", "disclaims all warranties"),
    ("in no event shall", "be liable"),
)

# Matches a copyright statement (up to any "all rights reserved") or a list number at the start of a
# line, after any comment markers. A wrapped line starting with "copyright notice" does not match.
_IGNORED_TEXT_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©]*+(?:"
    r"(?:©|c\) *\d{4}|copyright:? *(?:©|\(c\)|\d{4}|[\[<{])).*?(?=all rights reserved|$)"
    r"|(?:\d{1,2}[.)]|[a-z]\))(?=\s))"
)
# These lines are part of the copyright statement, so they do not affect the license that follows.
_RIGHTS_RESERVED_PATTERN = re.compile(r"^all rights reserved\n", re.MULTILINE)


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Detect known licenses in each document.

    Both the full text and runs of its lines are looked up, which finds notices, file headers and
    licenses embedded in longer documents. ``catalog`` has ``license_id``, ``category`` and
    ``text``. "All rights reserved" is reported only if no other license matches.

    Returns ``doc_id``, ``digest`` (SHA-256 of the canonical text), ``is_license`` (the full text
    matches, in which case partial matches are omitted), the sorted ``license_ids``, and their most
    restrictive ``category``, or null. Categories not in ``CATEGORIES`` rank as most restrictive.

    A null or empty text gets the digest of the empty string and no license. Very long texts are not
    truncated. Catalog rows with no id or no words are ignored, and a text listed under two ids
    matches both. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, other columns are
    ignored, and empty input gives empty output.
    """
    catalog_index = _digest_catalog(
        build_license_catalog(docs.sparkSession) if catalog is None else catalog
    )
    texts = canonicalize_text(deduplicate_by_doc_id(select_texts(docs)))
    parts = _digest_parts(texts, catalog_index).select(
        "doc_id",
        F.posexplode(F.array_prepend("of_runs", F.col("entire"))).alias(
            "part", "digest"
        ),
    )
    digests = catalog_index.select("digest", "match")
    if catalog_index.count() <= MAX_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    is_full_text = F.col("part") == 0
    match = F.col("match")
    doc_matches = (
        parts.join(digests, "digest", "left")
        .filter(is_full_text | match.isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.collect_set(F.when(is_full_text, match)).alias("of_entire"),
            F.collect_set(
                F.when(match["license_id"] != ALL_RIGHTS_RESERVED_ID, match)
            ).alias("of_grants"),
            F.collect_set(match).alias("of_parts"),
        )
    )
    preferred_matches = (
        F.when(F.size(name) > 0, F.col(name)) for name in ("of_entire", "of_grants")
    )
    matches = F.coalesce(*preferred_matches, "of_parts")
    return doc_matches.select(
        "doc_id",
        "digest",
        (F.size("of_entire") > 0).alias("is_license"),
        F.sort_array(F.array_distinct(matches["license_id"])).alias("license_ids"),
        F.array_max(matches)["category"].alias("category"),
    )


def canonicalize_text(df: DataFrame) -> DataFrame:
    """Canonicalize the ``text`` column into words separated by a single space or newline."""
    cleaned = F.regexp_replace(F.lower("text"), _IGNORED_TEXT_PATTERN, "")
    padded = F.concat(F.lit(" "), F.replace(cleaned, F.lit("&"), F.lit(" and ")))
    # Skip single spaces between words, which avoids most replacements.
    spaced = F.regexp_replace(padded, r"(?! [a-z])[^\p{L}\p{N}\n]+", " ")
    text = standardized = masked = F.col("text")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        standardized = F.regexp_replace(
            standardized, rf"(\s){_multiline_phrase_pattern(variant)}", f"$1{standard}"
        )
    for before, after in HOLDER_NAME_DELIMITERS:
        pattern = rf"(?s)({_multiline_phrase_pattern(before)})\s.{{1,200}}?\s({_multiline_phrase_pattern(after)})"
        masked = F.regexp_replace(masked, pattern, "$1 the holder $2")
    has_variant = text.rlike(
        rf"\s(?:{_multiline_phrase_pattern('|'.join(EQUIVALENT_SPELLINGS))})"
    )
    return (
        df.withColumn("text", F.regexp_replace(spaced, r" ?\n[ \n]*+", "\n"))
        .withColumn("text", _transform_text_if(has_variant, standardized))
        .withColumn(
            "text",
            F.btrim(_transform_text_if(text.contains("liable"), masked), F.lit(" \n")),
        )
    )


def _multiline_phrase_pattern(phrase: str) -> str:
    """Return a regex that matches the phrase even when it wraps across lines."""
    return phrase.replace(" ", r"\s")


def _transform_text_if(condition: Column, transformed: Column) -> Column:
    return F.when(condition, transformed).otherwise(F.col("text"))


def _digest_catalog(catalog: DataFrame) -> DataFrame:
    """Compute the ``digest``, signature (``outline``), ``n_words`` and ``match`` of each catalog text."""

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        texts = [_normalize_full_text(text) for text in batch["text"].to_pylist()]
        words = Words.split(pa.array(texts), CASE_SENSITIVE_TABLE)
        return {
            "license_id": batch["license_id"],
            "category": batch["category"],
            "digest": [sha256(text.encode()).hexdigest() for text in texts],
            "outline": _compute_signatures(words, words.offsets[:-1], words.counts),
            "n_words": words.counts,
        }

    # Stage first, or predicate pushdown would copy the text filter into each canonicalization step.
    texts = stage(
        canonicalize_text(catalog.select("license_id", "category", "text")),
        "license-texts",
    )
    schema = (
        "license_id string, category string, digest string, outline long, n_words long"
    )
    digests = map_text_batches(
        texts.filter("license_id IS NOT NULL AND text != ''"), digest_batch, schema
    )
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category"))
    strictness = (
        F.when(category_rank > 0, category_rank)
        .otherwise(len(CATEGORIES) + 1)
        .alias("strictness")
    )
    match = F.struct(strictness, "category", "license_id").alias("match")
    return stage(
        digests.select("digest", "outline", "n_words", match).distinct(), "licenses"
    )


def _digest_parts(texts: DataFrame, catalog_index: DataFrame) -> DataFrame:
    """Hash each full canonical text (``entire``) and its candidate runs of lines (``of_runs``)."""
    signature_filter = broadcast_filter(catalog_index.select("outline"))
    # Safe to collect: n distinct lengths need about n * n / 2 words, so even a huge catalog has few.
    lengths = [
        n_words for (n_words,) in catalog_index.select("n_words").distinct().collect()
    ]

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], CASE_SENSITIVE_TABLE)
        starts, stops = _find_candidate_runs(words, lengths, signature_filter.value)
        bounds = zip(words.edges[2 * starts], words.edges[2 * stops - 1])
        run_digests = pa.array(
            [sha256(words.data[a:b]).hexdigest() for a, b in bounds], pa.string()
        )
        full_texts = (
            _normalize_full_text(text).encode() for text in batch["text"].to_pylist()
        )
        return {
            "doc_id": batch["doc_id"],
            "entire": [sha256(text).hexdigest() for text in full_texts],
            "of_runs": to_list_array(
                run_digests, np.searchsorted(starts, words.offsets)
            ),
        }

    return map_text_batches(
        texts, digest_batch, "doc_id long, entire string, of_runs array<string>"
    )


def _find_candidate_runs(
    words: Words, lengths: list[int], signature_filter: BloomFilter
) -> np.ndarray:
    """Return the [start, stop) word indices of line runs that pass the Bloom filter, sorted by start."""
    is_line_start = np.zeros(len(words) + 1, bool)
    is_line_start[:-1] = words.raw[words.starts - 1] == ord("\n")
    is_line_start[words.offsets] = True
    line_starts = np.flatnonzero(is_line_start[:-1])
    n_remaining = words.offsets[words.text_of(line_starts) + 1] - line_starts
    runs = [np.empty((2, 0), np.int64)]
    for length in lengths:
        starts = line_starts[n_remaining >= length]
        starts = starts[is_line_start[starts + length]]
        starts = starts[
            signature_filter.select(
                _compute_signatures(words, starts, np.full_like(starts, length))
            )
        ]
        runs.append([starts, starts + length])
    candidates = np.hstack(runs)
    return candidates[:, candidates[0].argsort()]


def _compute_signatures(
    words: Words, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Hash the first word, last word and word count of each phrase."""
    boundary_hashes = (
        words.hashes[starts] * GOLDEN_GAMMA + words.hashes[starts + counts - 1]
    )
    return mix64(boundary_hashes).view(np.int64) ^ counts


def _normalize_full_text(canonical_text: str) -> str:
    return _RIGHTS_RESERVED_PATTERN.sub("", canonical_text).replace("\n", " ")
