"""Replay stored tables through a streaming job, for backfills or validation against history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfgap.session import compute_partition_count
from shelfgap.sources.inbox import watch_parquet_files
from shelfgap.sources.scratch import create_scratch_dir
from shelfgap.streaming.output import StreamOutput, await_all

N_MICRO_BATCHES = 3

# Input rows per state partition. Each partition opens and checkpoints its own RocksDB instance.
ROWS_PER_STATE = 50_000_000


def replay_as_stream(
    start_job: Callable[..., list[StreamingQuery]], *tables: DataFrame, **job_kwargs
) -> StreamOutput:
    """Stream all rows of ``tables``, unchanged, to ``start_job(*streams, output=..., **job_kwargs)``.

    Rows are split into micro-batches by a hash of their load time or posting date, so most arrive
    out of order. The job stops after each micro-batch and restarts from its checkpoint.
    """
    spark = tables[0].sparkSession
    n_partitions = compute_partition_count(
        spark, sum(table.count() for table in tables), ROWS_PER_STATE
    )
    output = StreamOutput(
        spark, create_scratch_dir(spark, "stream"), state_partitions=n_partitions
    )
    input_dirs = [create_scratch_dir(spark, "inbox") for _ in tables]
    for batch_index in range(N_MICRO_BATCHES):
        streams = []
        for table, input_dir in zip(tables, input_dirs):
            arrival_col = "loaded_at" if "loaded_at" in table.columns else "post_date"
            is_in_batch = (
                F.pmod(F.xxhash64(arrival_col), F.lit(N_MICRO_BATCHES)) == batch_index
            )
            table.filter(is_in_batch).write.mode("append").parquet(input_dir)
            streams.append(watch_parquet_files(spark, input_dir, table.schema))
        await_all(start_job(*streams, output=output, **job_kwargs))
    return output
