"""Sorted Parquet tables with a key-to-file index, so lookups can skip irrelevant files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgap.sources.folders import Folder

_SCHEMAS_FILE_NAME = "_schemas.json"


def write_lookup_table(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    partition_by: str | None = None,
    **options,
) -> None:
    """Write ``df`` to ``<path>/rows`` and a key-to-file index to ``<path>/files``.

    ``df`` should be sorted by ``key`` so that each key spans few files. ``partition_by`` is a
    leading key column of integer type, and ``options`` are passed to Spark's Parquet writer.
    """
    df.write.options(**options).parquet(f"{path}/rows", partitionBy=partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")
    relative_path = F.substring_index(
        "_metadata.file_path", "/", -2 if partition_by else -1
    ).alias("file")
    index_df = stored_df.select(*key, relative_path).distinct()
    index_df.write.parquet(f"{path}/files")
    schemas = [table.schema.jsonValue() for table in (df, index_df)]
    Folder(df.sparkSession, path).publish_text(_SCHEMAS_FILE_NAME, json.dumps(schemas))


def read_lookup_table(path: str, keys_df: DataFrame) -> DataFrame:
    """Read all rows of the files containing a key in ``keys_df``. Only file names are collected."""
    spark = keys_df.sparkSession
    schema, index_schema = map(
        StructType.fromJson,
        json.loads(Folder(spark, path).read_text(_SCHEMAS_FILE_NAME)),
    )
    index_df = spark.read.schema(index_schema).parquet(f"{path}/files")
    key = index_schema.names[:-1]
    matched_files = (
        index_df.join(keys_df.select(key).distinct(), key, "left_semi")
        .select("file")
        .distinct()
    )
    paths = (f"{path}/rows/{file}" for (file,) in matched_files.collect())
    reader = spark.read.schema(schema).option("basePath", f"{path}/rows")
    return reader.parquet(*paths).select(schema.names)
