"""Line-level deduplication that removes later occurrences of repeated runs of lines.

Each document is encoded as a sequence of line ids. For each line, a suffix array finds the longest
run that has already occurred, in an earlier document or earlier in the same one. By default every
such run is removed, however short. Minimum sizes apply to whole runs, so with one set, a closing
brace or a "Yes." is kept on its own but removed as part of a duplicated block.

Lines are compared verbatim using a 128-bit hash. Blank lines neither count toward nor interrupt a
run, and are removed only when inside one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.llm.documents import deduplicate_by_doc_id, select_texts
from shelfgap.llm.spans import attach_spans, merge_spans, total_length
from shelfgap.llm.suffix_array import longest_previous_factors
from shelfgap.sources.scratch import release_staged, sized_like, stage, staged

_WHITE_SPACE = " \t\v\f\r"
_DIGEST_COLUMNS = ["digest_low", "digest_high"]


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Remove later occurrences of runs with at least ``min_chars`` characters and ``min_lines`` lines.

    Returns ``doc_id``, the remaining ``text``, the input's ``n_lines``, the ``spans`` of removed
    lines, their count ``n_removed``, the number of maximal runs ``n_runs``, the line count of the
    ``longest_run``, and the input row as the struct ``original``. The first occurrence of a line,
    ordered by id and then position, is always kept, and runs are evaluated on the original input.

    Null and empty texts are unchanged and have zero lines. A full duplicate of an earlier text
    becomes blank. Long texts and lines are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_doc_id``, other columns are only passed through in ``original``, and empty
    input gives empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    runs = _find_repeated_runs(select_texts(docs), min_chars, min_lines)
    run_stats = F.count("*").alias("n_runs"), F.max("n_lines").cast("long").alias(
        "longest_run"
    )
    spans = merge_spans(runs).join(runs.groupBy("doc_id").agg(*run_stats), "doc_id")
    originals = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS original")
    text = F.col("original.text").cast("string")
    # Bind the split as a lambda argument so it runs once. As a column, a later filter reruns it per line.
    remaining_text = F.transform(F.array(F.split(text, "\n")), _remove_spans)[0]
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    return attach_spans(originals, spans).select(
        "doc_id",
        F.when(F.size("spans") > 0, remaining_text).otherwise(text).alias("text"),
        F.when(text != "", n_newlines + 1).otherwise(0).cast("long").alias("n_lines"),
        total_length("spans").alias("n_removed"),
        *(F.zeroifnull(name).alias(name) for name in ("n_runs", "longest_run")),
        "spans",
        "original",
    )


def find_repeated_runs(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1
) -> DataFrame:
    """Find the maximal, possibly overlapping runs that ``remove_repeated_lines`` removes.

    Returns ``doc_id``, the line numbers ``start`` and ``stop``, ``n_lines`` and ``n_chars``
    (excluding blank lines and newlines), and the ``source_doc_id`` of an earlier occurrence.
    """
    return _find_repeated_runs(
        deduplicate_by_doc_id(select_texts(docs)), min_chars, min_lines
    )


def _remove_spans(lines: Column) -> Column:
    removed_indices = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.stop - 1))
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")


def _find_repeated_runs(texts: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    lines = stage(_digest_lines(texts), "lines")
    with sized_like(lines):
        runs = _large_runs(lines, min_chars, min_lines)
    release_staged(lines)
    return runs


def _digest_lines(texts: DataFrame) -> DataFrame:
    """Hash each non-blank line, keeping its line ``number`` and ``position`` among non-blank lines."""
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(line.alias("text"), i.alias("number")),
    )
    non_blank = F.filter(
        numbered, lambda line: F.btrim(line.text, F.lit(_WHITE_SPACE)) != ""
    )
    return texts.select(
        "doc_id", F.posexplode(non_blank).alias("position", "line")
    ).select(
        "doc_id",
        "position",
        "line.number",
        F.length("line.text").alias("size"),
        *(
            F.xxhash64(F.lit(seed), "line.text").alias(name)
            for seed, name in enumerate(_DIGEST_COLUMNS)
        ),
    )


@staged
def _large_runs(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    def meets_min_size(sizes: Column) -> Column:
        return (_array_sum(sizes) >= min_chars) & (F.size(sizes) >= min_lines)

    segments = _stretches_of_repeated_lines(lines).filter(
        meets_min_size(F.col("sizes"))
    )
    location = F.struct("doc_id", "stop")
    first_seen = stage(
        segments.groupBy("line_ids").agg(F.min(location).alias("first")), "stretches"
    )

    # A duplicate of an earlier segment is already a complete run, so it can skip the suffix array.
    duplicates = segments.join(first_seen, "line_ids").filter(
        location != F.col("first")
    )
    duplicates = duplicates.selectExpr(
        "doc_id", "line_numbers", "sizes", "first.doc_id AS source_doc_id"
    )
    runs = _find_maximal_runs(first_seen.select("first.*", "line_ids")).join(
        segments, ["doc_id", "stop"]
    )
    offset_from_end = F.col("position") - F.col("stop")
    runs = runs.withColumns(
        {c: F.slice(c, offset_from_end, "length") for c in ("line_numbers", "sizes")}
    )
    return duplicates.unionByName(
        runs.select(duplicates.columns).filter(meets_min_size(F.col("sizes")))
    ).select(
        "doc_id",
        F.array_min("line_numbers").alias("start"),
        (F.array_max("line_numbers") + 1).alias("stop"),
        F.size("sizes").alias("n_lines"),
        _array_sum(F.col("sizes")).alias("n_chars"),
        "source_doc_id",
    )


@staged
def _stretches_of_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return one row per contiguous segment of lines that each occur more than once in the corpus.

    Repeated runs can only contain such lines. ``stop`` is the segment's exclusive end position among
    non-blank lines; ``line_ids``, ``line_numbers`` and ``sizes`` describe its lines in order.
    """
    repeated = (
        lines.groupBy(_DIGEST_COLUMNS)
        .count()
        .filter("count > 1")
        .sortWithinPartitions(_DIGEST_COLUMNS)
    )
    line_ids = stage(
        repeated.select(*_DIGEST_COLUMNS, F.monotonically_increasing_id().alias("id")),
        "line-ids",
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("position"))
    return (
        lines.join(line_ids, _DIGEST_COLUMNS)
        .withColumn("stretch", F.col("position") - row_number)
        .groupBy("doc_id", "stretch")
        .agg(
            (F.max("position") + 1).alias("stop"),
            F.sort_array(F.collect_list(F.struct("number", "id", "size"))).alias(
                "line"
            ),
        )
        .select("doc_id", "stop", "line.id", "line.number", "line.size")
        .withColumnsRenamed(
            {"id": "line_ids", "number": "line_numbers", "size": "sizes"}
        )
    )


def _find_maximal_runs(segments: DataFrame) -> DataFrame:
    """Find maximal repeated runs in distinct segments, keeping the longest run per end position."""
    symbols = segments.select(
        "*", F.posexplode("line_ids").alias("index", "symbol")
    ).selectExpr(
        "doc_id", "stop - size(line_ids) + index AS position", "stop", "symbol"
    )
    return (
        longest_previous_factors(symbols)
        .groupBy("doc_id", "stop", F.col("position") + F.col("length"))
        .agg(F.max(F.struct("length", "position", "source_doc_id")).alias("run"))
        .select("doc_id", "stop", "run.*")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
