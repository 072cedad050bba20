"""Append-only tables written in numbered batches."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.schemas import require_same_columns
from shelfgap.sources.folders import Folder
from shelfgap.sources.partitions import partition_values, write_partitioned

_BATCH_PARTITION_PREFIX = "batch_id="
_SCHEMA_FILE_NAME = "_schema.json"


class BatchFolder:
    """A plain Parquet directory with one ``batch_id=<n>`` partition per batch.

    Appends are atomic and idempotent: a batch is visible only once complete and is never rewritten.
    Readers therefore see each row exactly once, even if a job is interrupted and retried.
    ``partition_by`` is an optional column that subpartitions each batch.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.path = path
        self._spark = spark
        self._folder = Folder(spark, path)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.has(_SCHEMA_FILE_NAME)

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max(
            (
                int(name.removeprefix(_BATCH_PARTITION_PREFIX))
                for name in self._folder.names()
            ),
            default=-1,
        )

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist, and validate ``schema`` against the stored one."""
        if not self.exists():
            self._folder.publish_text(_SCHEMA_FILE_NAME, schema.json())
        require_same_columns(schema, self._schema(), self.path)

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch. If its ID is already committed, skip it without evaluating ``df``."""
        self.create(df.schema)
        if not self._folder.has(f"{_BATCH_PARTITION_PREFIX}{batch}"):
            with self._folder.draft_of(
                f"{_BATCH_PARTITION_PREFIX}{batch}"
            ) as staging_path:
                write_partitioned(df, staging_path, self._partition_by)

    def read(self, batch: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch."""
        return self._read(
            [""]
            if batch is None
            else self._folder.matching(f"{_BATCH_PARTITION_PREFIX}{batch}")
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions whose ``partition_by`` values appear in ``df``."""
        values = ",".join(partition_values(df, self._partition_by))
        return self._read(
            self._folder.matching(
                f"{_BATCH_PARTITION_PREFIX}*/{self._partition_by}={{{values}}}"
            )
        )

    def _read(self, subdirs: list[str]) -> DataFrame:
        schema = self._schema()
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{subdir}" for subdir in subdirs)).select(
            schema.names
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(self._folder.read_text(_SCHEMA_FILE_NAME))
        )
