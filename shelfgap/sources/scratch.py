"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfgap.session import (
    get_broadcast_threshold,
    compute_partition_count,
    temporary_settings,
)
from shelfgap.sources.folders import TemporaryFolder

# Nothing reads the shuffles behind a written table again, so they need not wait for the collector.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_TARGET_FILE_BYTES = 32 << 20
# The most that one task may hold as a hash table, and what a row adds there to its stored size.
MAX_HASHED_BYTES = 128 << 20
_HASHED_ROW_BYTES = 64

_n_files: ContextVar[int | None] = ContextVar("n_files", default=None)
_step_temp_dirs: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_step")
_staged_dirs: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new empty folder that all executors can reach and that lasts as long as the application."""
    return _create_temp_dir(spark, purpose).path


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch now and return them as read from there.

    This is for results that several later steps read. Unlike a cache, the files outlive any
    executor, and the planner learns their true size and can skip columns.
    """
    spark = rows.sparkSession
    folder = _create_temp_dir(spark, purpose)
    if n_files := _n_files.get():
        rows = rows.repartition(n_files)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(f"{folder.path}/rows")
    stored = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _staged_dirs[stored] = folder
    return stored


def is_staged(rows: DataFrame) -> bool:
    """Whether ``rows`` is a table that ``stage`` returned."""
    return rows in _staged_dirs


def release_staged(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stage`` returned, once their last reader has run."""
    for table in tables:
        _staged_dirs.pop(table).remove()


def hint_shuffle_hash_if_fits(table: DataFrame) -> DataFrame:
    """Mark a staged table as the side of a join to hash, which spares sorting the other.

    A hash table cannot spill, so a table too large for the session's partitions stays unmarked.
    """
    n_bytes = _staged_dirs[table].n_bytes() + _HASHED_ROW_BYTES * table.count()
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        table.hint("shuffle_hash")
        if n_bytes <= n_partitions * MAX_HASHED_BYTES
        else table
    )


def hint_broadcast_or_shuffle_hash(table: DataFrame) -> DataFrame:
    """``hashed_if_it_fits`` for a staged table that is too large for Spark to broadcast.

    The size of a table that is not staged is unknown, so it stays unmarked.
    """
    if is_staged(table) and _staged_dirs[table].n_bytes() > get_broadcast_threshold(
        table.sparkSession
    ):
        return hint_shuffle_hash_if_fits(table)
    return table


@contextmanager
def sized_like(table: DataFrame) -> Iterator[None]:
    """Expect the tables staged in a ``with`` block to be no larger than this staged one.

    If it is far smaller than the session's shuffle partitions suggest, each would otherwise be
    written as a mass of tiny files. They are gathered into a few, after all work by key is done.
    """
    spark = table.sparkSession
    n_files = compute_partition_count(
        spark, _staged_dirs[table].n_bytes(), _TARGET_FILE_BYTES
    )
    is_small = 10 * n_files <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    token = _n_files.set(n_files if is_small else None)
    try:
        yield
    finally:
        _n_files.reset(token)


@contextmanager
def scratch_step() -> Iterator[None]:
    """Remove the scratch made in a ``with`` block at its end, so that a long loop piles none up."""
    made: list[TemporaryFolder] = []
    token = _step_temp_dirs.set(made)
    try:
        yield
    finally:
        _step_temp_dirs.reset(token)
        for folder in made:
            folder.remove()


def staged[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function ``stage`` its result and remove all other scratch that it needed."""

    @wraps(build)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_step():
            result = stage(build(*args, **kwargs), build.__name__.strip("_"))
            _step_temp_dirs.get().remove(_staged_dirs[result])
        _step_temp_dirs.get([]).append(_staged_dirs[result])
        return result

    return run


def _create_temp_dir(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"shelfgap-{purpose}")
    _step_temp_dirs.get([]).append(folder)
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    # One process runs all tasks, so its own disk is shared.
    return f"file:{tempfile.gettempdir()}"
