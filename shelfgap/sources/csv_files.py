"""Read and write CSV files, mapping columns to a declared schema by each file's header."""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfgap.functions.csv_fields import parse_bigint
from shelfgap.schemas import UNIT_COLUMNS, require_columns
from shelfgap.sources.folders import literal_path

Options = Mapping[str, str | int | float | bool]

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless nullValue is set to something else. With this
# Unicode non-character, an empty field is null and "" stays the empty string.
_READ_OPTIONS = DIALECT | {
    "nullValue": chr(0xFFFF),
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Maps each temporal type to its format option and parsing function.
_TEMPORAL_PARSERS = {
    "date": ("dateformat", F.to_date),
    "timestamp": ("timestampformat", F.to_timestamp),
    "timestamp_ntz": (
        "timestampntzformat",
        lambda col, fmt: F.to_timestamp_ntz(col, F.lit(fmt)),
    ),
}


def read_csv_input(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Options | None = None,
    same_headers: bool = False,
    file_column: str | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file or directory.

    Headers are matched case-insensitively and in any order, and extra columns are ignored. A
    missing column raises ``SchemaMismatch`` with the file name, and a value of the wrong type
    fails the job. Unit columns declared as integers are truncated, as they are when read from a
    table. Columns may also come from partition directories, such as ``store_num=7``.

    ``options`` are Spark CSV reader options, such as ``sep`` or ``dateFormat``. With ``header``
    disabled, files must contain exactly the schema's columns. ``multiLine`` allows line breaks in
    quoted fields, at the cost of reading each file in a single task. Header detection takes an
    extra scan, which ``same_headers`` skips; a file with a different header then fails the job.
    ``file_column`` names an additional column holding each row's source file path.
    """
    options = {
        name.lower(): value
        for name, value in (_READ_OPTIONS | dict(options or {})).items()
    }
    reader = spark.read.options(**options)
    file_groups = [[path]]
    is_partitioned = False
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    if str(options["header"]).lower() == "false":
        reader.schema(string_schema)
    elif not same_headers:
        lines = spark.read.options(**options).schema("line_text string").text(path)
        file_groups = _group_files_by_header(lines, schema, options)
        is_partitioned = len(lines.columns) > 1

    columns = [_cast_field(field, options).alias(field.name) for field in schema]
    if file_column:
        columns.append(F.col("_metadata.file_path").alias(file_column))
    dfs = (
        [] if file_groups else [reader.schema(string_schema).csv(path).select(columns)]
    )
    for files in file_groups:
        paths = list(map(literal_path, files)) if len(file_groups) > 1 else path
        raw_df = reader.csv(paths)
        if is_partitioned and len(file_groups) > 1:
            # Without basePath, reading individual files would drop the partition columns.
            raw_df = spark.read.options(**{"basepath": path} | options).csv(
                paths, raw_df.schema
            )
        require_columns(raw_df.columns, schema, files[0])
        dfs.append(raw_df.select(columns))
    return reduce(DataFrame.union, dfs)


def write_csv(
    df: DataFrame, path: str, rows_per_file: int = 2_000_000, **options
) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through ``read_csv_input``.

    File size is capped because reading with ``multiLine`` processes each file in a single task.
    """
    df.write.options(**DIALECT | options, maxRecordsPerFile=rows_per_file).csv(path)


def _group_files_by_header(
    lines: DataFrame, schema: StructType, options: Options
) -> list[list[str]]:
    """Group non-blank files by header line, collecting only one row per file to the driver."""
    # Lines are decoded as UTF-8, so strip the NUL byte next to each character in UTF-16 files.
    line = F.replace("line_text", F.lit("\0"))
    file = F.col("_metadata.file_path").alias("file")
    is_content = F.trim(line) != ""
    if "comment" in options:
        is_content &= ~line.startswith(options["comment"])
    partition_columns = {name.lower() for name in lines.columns[1:]}
    header_column = min(
        map(str.lower, schema.names), key=lambda name: name in partition_columns
    )
    # Lines without that column name share a null key, so each task shuffles about two rows per file.
    header = F.when(F.lower(line).contains(header_column), line).alias("header")
    headers = (
        lines.filter((F.col("_metadata.file_block_start") == 0) & is_content)
        .select(file, header, F.monotonically_increasing_id().alias("place"))
        .groupBy("file", "header")
        .agg(F.min("place").alias("place"))
        .groupBy("file")
        .agg(F.min_by("header", "place").alias("header"))
    )
    files_by_header: dict[str | None, list[str]] = {}
    for row in sorted(headers.collect()):
        files_by_header.setdefault(row.header, []).append(unquote(row.file))
    return list(files_by_header.values())


def _cast_field(field: StructField, options: Options) -> Column:
    raw_value = F.col(field.name)
    format_option, parser = _TEMPORAL_PARSERS.get(
        field.dataType.simpleString(), (None, None)
    )
    if format_option in options:
        return parser(raw_value, options[format_option])
    if field.dataType != LongType():
        return raw_value.cast(field.dataType)
    if field.name in UNIT_COLUMNS:
        expected = "a number"
        fallback = raw_value.try_cast("double").try_cast("bigint")
    else:
        # Tools that store nullable integer columns as floats write values such as "3.0".
        expected = "a whole number"
        fallback = parse_bigint(raw_value)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{field.name} is not {expected}: "), raw_value)
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(raw_value.try_cast("bigint"), fallback, cast_error),
    )
