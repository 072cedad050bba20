"""Output tables and checkpoints for streaming jobs."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfgap.session import temporary_settings
from shelfgap.sources.batch_folder import BatchFolder
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.scratch import scratch_step

# Keep state on executor disk instead of the heap, and checkpoint changelogs instead of snapshots.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOutput:
    """Exactly-once sinks under one output directory.

    With a trigger ``interval`` such as ``"5 minutes"``, the queries keep running. Without one, they
    process the available data and stop. ``state_partitions`` defaults to the session's shuffle
    partition count and cannot be changed after an aggregation first starts.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> PublishedTable:
        """Return a table that each micro-batch updates."""
        return PublishedTable(self.spark, self.path(name), partition_by)

    def batches(self, name: str, partition_by: str | None = None) -> BatchFolder:
        """Return a table that each micro-batch appends to."""
        return BatchFolder(self.spark, self.path(name), partition_by)

    def append(self, rows: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to a plain Parquet directory."""
        return self._start(
            rows.writeStream.format("parquet").option("path", self.path(name)), name
        )

    def each_batch(
        self, rows: DataFrame, name: str, store: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``store`` with each micro-batch's new rows and batch ID."""
        return self._start(
            rows.writeStream.foreachBatch(partial(_run_batch, store)), name
        )

    def each_update(
        self, aggregated_df: DataFrame, name: str, store: BatchHandler
    ) -> StreamingQuery:
        """Start a stateful query that calls ``store`` with the groups each micro-batch updated."""

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            with held(updates_df):
                # Force evaluation so that state advances even if ``store`` skips a replayed batch.
                updates_df.count()
                _run_batch(store, updates_df, batch_id)

        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        with temporary_settings(self.spark, settings):
            return self._start(writer, name)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path(f"progress/{name}")
        )


@contextmanager
def held(batch_rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the ``with`` block, and unpersist it on exit."""
    batch_rows.persist()
    try:
        yield batch_rows
    finally:
        batch_rows.unpersist()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _run_batch(store: BatchHandler, rows: DataFrame, batch: int) -> None:
    with scratch_step():
        store(rows, batch)
