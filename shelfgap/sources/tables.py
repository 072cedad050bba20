"""Read from and append results to external tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfgap.schemas import (
    SchemaMismatch,
    column_types,
    require_columns,
    require_same_columns,
)
from shelfgap.sources.csv_files import DIALECT, Options, read_csv_input
from shelfgap.sources.folders import Folder, is_path, literal_path
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import is_staged, stage

log = logging.getLogger(__name__)

RUN_ID = "run_id"

# Above this many output partitions, rebalance first so that every task does not write to each one.
MAX_FILES_PER_TASK = 16

# Formats with no embedded schema, and the default options that preserve all values and columns.
_TEXT_FORMAT_OPTIONS = {
    "csv": DIALECT,
    "json": {"mode": "FAILFAST", "ignoreNullFields": False},
}


@dataclass(frozen=True)
class Table:
    """The location and Spark read/write configuration of a source or target table.

    ``location`` is a path if it contains a slash, and a catalog table name otherwise. If it is
    omitted, ``format`` names a connector, such as ``jdbc``, and ``options`` holds the connection
    settings. ``schema``, which may be a DDL string, declares the columns of an untyped table.
    ``partition_by`` lists a target's partition columns. The format defaults to Parquet.
    """

    location: str | None = None
    format: str = "parquet"
    # Options may contain credentials, so exclude them from the repr.
    options: Options = field(default_factory=dict, repr=False)
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        # Short format names are case-insensitive in Spark, but class names are not.
        if "." not in self.format:
            object.__setattr__(self, "format", self.format.lower())

    def __str__(self) -> str:
        return self.location or f"the {self.format} table"

    @classmethod
    def of(cls, table: "Table | str") -> "Table":
        """Convert a location string to a ``Table``, or return a ``Table`` unchanged."""
        return table if isinstance(table, cls) else cls(table)

    @property
    def is_folder(self) -> bool:
        """Whether the table is accessed by path."""
        return bool(self.location) and is_path(self.location)

    @property
    def is_named(self) -> bool:
        """Whether the table is accessed through the catalog."""
        return bool(self.location) and not is_path(self.location)

    @property
    def declared(self) -> StructType | None:
        """The declared schema, if any."""
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def beside(self, suffix: str) -> "Table":
        """Return a sibling table at ``<location>_<suffix>`` with the same format and options."""
        return replace(
            self,
            location=get_sibling_location(self.location, suffix),
            schema=None,
            partition_by=(),
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader with the table's format and options."""
        defaults = _TEXT_FORMAT_OPTIONS.get(self.format, {})
        return (
            spark.read.format(self.format).options(**defaults).options(**self.options)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return an append-mode writer with the table's format and options."""
        writer = df.write.format(self.format).mode("append")
        return writer.options(**_TEXT_FORMAT_OPTIONS.get(self.format, {})).options(
            **self.options
        )


def get_sibling_location(location: str, suffix: str) -> str:
    """Return the location of a sibling table, such as a quarantine table."""
    return f"{location.rstrip('/')}_{suffix}"


def read_table(
    spark: SparkSession, source: Table | str, schema: StructType | None = None
) -> DataFrame:
    """Read a source's current rows. If ``schema`` is given, require its columns and cast to it.

    CSV and JSON files use the source's declared schema, falling back to ``schema``. A missing
    column raises an error instead of being filled with nulls as Spark does by default.
    """
    source = Table.of(source)
    df = _load_source(spark, source, schema)
    if schema is None:
        return df
    require_columns(df.columns, schema, str(source))
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in column_types(schema).items()
        )
    )


def append_results(
    df: DataFrame, target: Table | str, repeatable: bool = False
) -> DataFrame:
    """Append ``df`` to a result table, creating it if needed, and return the written rows.

    Columns are matched by name, case-insensitively, and a schema mismatch is rejected before
    anything is written. Existing rows are never modified. An existing table keeps its schema and
    partitioning, and a new one uses those declared by ``target``. If neither is declared, each
    call writes its own ``run_id`` partition so that runs can be distinguished.

    If the new rows cannot be read back from the target in isolation, a staged copy is returned.
    Staging is skipped if ``df`` is ``repeatable``, meaning deterministic and cheap to recompute.
    """
    spark = df.sparkSession
    target = Table.of(target)
    run_id = f"run-{uuid4().hex}"
    existing_df = _read_target_if_exists(spark, target)
    partition_by = _resolve_partition_columns(target, existing_df)
    has_run_id = RUN_ID in (
        partition_by if existing_df is None else existing_df.columns
    )
    extra_cols = {RUN_ID: F.lit(run_id)} if has_run_id else {}
    aligned_df = _align_to_target_schema(
        df.withColumns(extra_cols), target, existing_df
    )

    if partition_by != [RUN_ID] or target.format in _TEXT_FORMAT_OPTIONS:
        # Reuse staged input, so appending the result to another target does not stage it again.
        source_df = df if repeatable or is_staged(df) else stage(df, "appended")
        aligned_df = source_df.withColumns(extra_cols).select(aligned_df.columns)
        _append(
            _repartition_for_write(aligned_df, partition_by),
            target,
            partition_by,
            is_new=existing_df is None,
        )
        return (
            aligned_df.select(df.columns)
            if has_run_id and not repeatable
            else source_df
        )
    if target.is_folder:
        partition_path = f"{target.location}/{RUN_ID}={run_id}"
        target.writer(df).save(partition_path)
        return target.reader(spark).schema(df.schema).load(partition_path)
    _append(aligned_df, target, partition_by, is_new=existing_df is None)
    return (
        spark.table(target.location).filter(F.col(RUN_ID) == run_id).select(df.columns)
    )


def _load_source(
    spark: SparkSession, source: Table, needed: StructType | None
) -> DataFrame:
    reader = source.reader(spark)
    read_schema = source.declared
    if source.is_named:
        return reader.table(source.location)
    if source.is_folder:
        if source.format == "csv" and (read_schema or needed):
            return read_csv_input(
                spark, source.location, read_schema or needed, source.options
            )
        if source.format == "json" and needed:
            read_schema = _json_schema(spark, source, needed)
        elif (published := PublishedTable(spark, source.location)).exists():
            return published.read()
        elif read_schema and needed:
            require_columns(reader.load(source.location).columns, needed, str(source))
    return (reader.schema(read_schema) if read_schema else reader).load(source.location)


def _json_schema(spark: SparkSession, source: Table, needed: StructType) -> StructType:
    """Return the read schema with field names in the same case as the JSON keys.

    A column counts as missing if no record contains it. A small sample of one non-empty file
    usually contains every key. If not, scan that whole file, and only then the whole source.
    """
    base_schema = source.declared or needed
    df = source.reader(spark).schema(base_schema).load(source.location)
    if not (first_row := df.select(F.input_file_name()).first()):
        return base_schema
    file_filter = {
        "pathGlobFilter": literal_path(unquote(first_row[0].rpartition("/")[2]))
    }
    for options in (file_filter | {"samplingRatio": 0.001}, file_filter, {}):
        keys = source.reader(spark).options(**options).load(source.location).columns
        key_lookup = {key.lower(): key for key in keys}
        if key_lookup.keys() >= set(needed.names):
            break
    if keys:
        require_columns(keys, needed, str(source))
    return StructType(
        [
            StructField(key_lookup.get(f.name.lower(), f.name), f.dataType)
            for f in base_schema
        ]
    )


def _read_target_if_exists(spark: SparkSession, target: Table) -> DataFrame | None:
    """Read the target with a standard Spark reader, or return ``None`` if it does not exist."""
    reader = target.reader(spark)
    if target.is_named:
        return (
            reader.table(target.location)
            if spark.catalog.tableExists(target.location)
            else None
        )
    if target.is_folder:
        if target.format in _TEXT_FORMAT_OPTIONS and target.schema:
            reader.schema(target.declared)
        # A failed run leaves at most a directory with no visible files.
        entries = (
            f"{target.location}/{name}"
            for name in Folder(spark, target.location).names()
        )
        has_files = any(Folder(spark, entry).names() for entry in entries)
        return reader.load(target.location) if has_files else None
    try:
        return reader.load()
    except (PySparkException, Py4JJavaError):
        # Connectors have no standard "table not found" error. Other failures surface on write.
        log.warning("Cannot read %s, so the rows are written as to a new table", target)
        return None


def _resolve_partition_columns(
    target: Table, existing_df: DataFrame | None
) -> list[str]:
    """Return the partition columns of an existing target, or those to use for a new one."""
    requested = list(target.partition_by)
    if existing_df is None:
        return requested or ([RUN_ID] if target.location and not target.schema else [])
    actual = _get_stored_partition_columns(target, existing_df)
    if requested and list(map(str.lower, requested)) != list(map(str.lower, actual)):
        raise SchemaMismatch(f"{target} is partitioned by {actual}, not by {requested}")
    return actual


def _get_stored_partition_columns(target: Table, existing_df: DataFrame) -> list[str]:
    """Get partition columns from the catalog or file paths, or as declared for a connector."""
    spark = existing_df.sparkSession
    if target.is_named:
        return [
            c.name for c in spark.catalog.listColumns(target.location) if c.isPartition
        ]
    if not target.is_folder or not (files := existing_df.inputFiles()):
        return list(target.partition_by)
    depth = len(PurePosixPath(Folder(spark, target.location).full_path()).parts)
    partition_cols = {
        part.partition("=")[0] for part in PurePosixPath(files[0]).parts[depth:-1]
    }
    return [name for name in existing_df.columns if name in partition_cols]


def _align_to_target_schema(
    df: DataFrame, target: Table, existing_df: DataFrame | None
) -> DataFrame:
    """Validate that column names and types match the target, and apply its column order."""
    if target.schema:
        require_same_columns(df.drop(RUN_ID).schema, target.declared, str(target))
        df = df.select(*target.declared.names, *({RUN_ID} & set(df.columns)))
    if existing_df is None:
        return df
    if target.is_folder:
        # Partition paths and text files store no types, so Spark's inferred types are unreliable.
        is_text = target.format in _TEXT_FORMAT_OPTIONS
        untyped_cols = (
            existing_df.columns
            if is_text
            else _resolve_partition_columns(target, existing_df)
        )
        input_types = column_types(df.schema)
        overrides = {
            name: input_types[name.lower()]
            for name in untyped_cols
            if name.lower() in input_types
        }
        existing_df = existing_df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in overrides.items()}
        )
    require_same_columns(df.schema, existing_df.schema, str(target))
    return df.select(existing_df.columns)


def _repartition_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rebalance if needed, so small partitions get one file and skewed ones span many tasks."""
    if partition_by and df.select(partition_by).distinct().count() > MAX_FILES_PER_TASK:
        return df.hint("rebalance", *partition_by)
    return df


def _append(
    df: DataFrame, target: Table, partition_by: list[str], is_new: bool
) -> None:
    writer = target.writer(df)
    if target.is_named and not is_new:
        # Unlike ``writeTo``, this also supports file-based tables in the session catalog.
        writer.insertInto(target.location)
    elif target.is_named:
        writer.saveAsTable(target.location, partitionBy=partition_by or None)
    else:
        writer.save(target.location, partitionBy=partition_by or None)
