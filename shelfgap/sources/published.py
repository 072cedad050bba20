"""Versioned tables that support full and partition-level overwrites without deleting files.

Spark's overwrite mode deletes the old files first, so readers can see partial data, and it cannot
truncate a partition. Here each write creates a new plain Parquet directory ``v<number>``. Each
partition is read from the latest version that contains it, and a catalog view selects only those
partitions, so any reader can query the current rows by table name. Concurrent writers are not
supported.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.schemas import column_types, require_same_columns
from shelfgap.sources.folders import DRAFT_PREFIX, Folder, is_path
from shelfgap.sources.partitions import partition_values, write_partitioned

_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS
_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class _TableMetadata:
    """Table state that the data files do not record. ``base`` is the last full-overwrite version."""

    partition_by: str | None
    schema: dict | None = None
    batch: int = -1
    base: str = ""


class PublishedTable:
    """A versioned table at ``location``: a path, or a table name stored in its database directory.

    ``partition_by`` applies only to new tables; existing tables keep their stored partitioning.
    Every write accepts an optional, monotonically increasing ``batch`` ID. An already committed
    batch is skipped without being evaluated, which makes replays after a restart idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self._own_names = set() if is_path(location) else {location}
        self.path = (
            location if is_path(location) else _get_versions_dir(spark, location)
        )
        self._spark = spark
        self._partition_by = partition_by
        self._folder, self._names = Folder(spark, self.path), Folder(
            spark, f"{self.path}/_names"
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._note().schema is not None

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._note().batch

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct values of the table's partition column in ``df``."""
        return partition_values(df, self._note().partition_by)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot in a single scan, optionally limited to ``partitions``."""
        metadata = self._note()
        if metadata.schema is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        folders, schema = self._current(metadata), StructType.fromJson(metadata.schema)
        if partitions is not None:
            folders = {
                value: folders[value] for value in partitions if value in folders
            }
        # ignoreInvalidPartitionPaths allows partition discovery under the version directories,
        # which are not partitions themselves.
        reader = self._spark.read.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        paths = (f"{self.path}/{folder}" for folder in folders.values())
        return reader.schema(schema).parquet(*paths).select(schema.names)

    def replace(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, replace(self._note(), schema=None, base=""), batch)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[str] = (), batch: int | None = None
    ) -> None:
        """Overwrite the partitions in ``df``, and truncate any others listed in ``emptied``."""
        metadata = self._note()
        if not metadata.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        self._write(df, metadata, batch, emptied)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> DataFrame:
        """Overwrite the partitions in ``df`` with ``combine`` applied to the stored and new rows.

        Returns the updated partitions. An unpartitioned table is treated as a single partition.
        """
        metadata = self._note()
        partitions = self.partitions_of(df) if metadata.partition_by else None
        if metadata.schema:
            df = df.union(self.read(partitions).select(df.columns))
        self._write(combine(df), metadata, batch)
        return self.read(partitions)

    def publish_as(self, view_name: str) -> None:
        """Register a catalog view of the current snapshot that is refreshed on every write."""
        if not self._names.has(view_name):
            self._names.publish_text(view_name, "")
        self._point_views(self._note())

    def unused_folders(self) -> list[str]:
        """List directories a retention job may delete while the table has no readers or writers."""
        metadata = self._note()
        current_dirs = set(self._current(metadata).values())
        active_versions = {folder.partition("/")[0] for folder in current_dirs}
        top_level_dirs = self._folder.matching(_VERSION_GLOB) + self._folder.matching(
            f"{DRAFT_PREFIX}*"
        )
        partition_dirs = (
            f
            for version in active_versions
            for f in self._folder.matching(f"{version}/*=*")
        )
        unused_dirs = (set(top_level_dirs) - active_versions) | (
            set(partition_dirs) - current_dirs
        )
        return [f"{self.path}/{folder}" for folder in sorted(unused_dirs)]

    def _note(self) -> _TableMetadata:
        for latest_file in self._folder.matching(f"{_VERSION_GLOB}/{_METADATA_FILE}")[
            -1:
        ]:
            return _TableMetadata(**json.loads(self._folder.read_text(latest_file)))
        return _TableMetadata(self._partition_by)

    def _current(self, metadata: _TableMetadata) -> dict[str, str]:
        """Map each partition value to its current directory, using '' for an unpartitioned table."""
        partition_glob = f"/{metadata.partition_by}=*" if metadata.partition_by else ""
        folders = self._folder.matching(_VERSION_GLOB + partition_glob)
        return {
            folder.partition("=")[2]: folder
            for folder in folders
            if folder >= metadata.base
        }

    def _write(
        self,
        df: DataFrame,
        metadata: _TableMetadata,
        batch: int | None,
        emptied: Iterable[str] = (),
    ) -> None:
        if batch is None or batch > metadata.batch:
            latest_version = max(self._folder.matching(_VERSION_GLOB), default="v0")
            version = f"v{int(latest_version[1:]) + 1:0{_VERSION_DIGITS}d}"
            schema = metadata.schema or df.schema.jsonValue()
            require_same_columns(df.schema, StructType.fromJson(schema), self.path)
            batch = metadata.batch if batch is None else batch
            metadata = _TableMetadata(
                metadata.partition_by, schema, batch, metadata.base or version
            )
            with self._folder.draft_of(version) as staging_path:
                write_partitioned(df, staging_path, metadata.partition_by)
                staging_folder = Folder(self._spark, staging_path)
                for partition in (
                    f"{metadata.partition_by}={value}" for value in emptied
                ):
                    if not staging_folder.has(partition):
                        Folder(self._spark, f"{staging_path}/{partition}").publish_text(
                            "_EMPTY", ""
                        )
                staging_folder.publish_text(
                    _METADATA_FILE, json.dumps(asdict(metadata))
                )
        # Refresh the views on replays too, in case the first attempt failed before this step.
        self._point_views(metadata)

    def _point_views(self, metadata: _TableMetadata) -> None:
        if metadata.schema:
            for view_name in self._own_names.union(self._names.names()):
                self._spark.sql(
                    f"CREATE OR REPLACE VIEW {view_name} AS {self._as_sql(metadata)}"
                )

    def _as_sql(self, metadata: _TableMetadata) -> str:
        types = column_types(StructType.fromJson(metadata.schema))
        selects = []
        columns = ", ".join(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in types.items()
        )
        current_dirs = sorted(self._current(metadata).values())
        for version, version_folders in groupby(
            current_dirs, lambda folder: folder.partition("/")[0]
        ):
            folders = list(version_folders)
            if any(self._folder.matching(f"{folder}/*.parquet") for folder in folders):
                values = ", ".join(repr(folder.partition("=")[2]) for folder in folders)
                select = f"SELECT {columns} FROM parquet.`{self._folder.full_path()}/{version}`"
                partition_filter = (
                    f" WHERE string(`{metadata.partition_by}`) IN ({values})"
                )
                selects.append(
                    select + partition_filter if metadata.partition_by else select
                )
        null_columns = ", ".join(
            f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in types.items()
        )
        return " UNION ALL ".join(selects) or f"SELECT {null_columns} WHERE false"


def _get_versions_dir(spark: SparkSession, table_name: str) -> str:
    database, _, table = table_name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{database_uri}/{table}_versions"
