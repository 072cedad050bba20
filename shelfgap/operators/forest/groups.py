"""Bound the size of every group passed to Python, regardless of series size.

Each series has one forest, trained on at most ``max_train_rows`` rows. The rows to score are split
into chunks, and each chunk receives the full forest. Every row is therefore scored by all trees,
and chunk assignment does not affect its score. A group is a batch of such chunks, because a single
small series is too little work to justify the overhead of a Python call.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfgap.functions.keys import fingerprint
from shelfgap.functions.numbers import sum_if
from shelfgap.operators.forest.spec import ModelSpec
from shelfgap.operators.joins import join_back
from shelfgap.session import compute_partition_count
from shelfgap.sources.scratch import stage

CHUNK_ROWS = 20_000

# Fitting is CPU-heavy relative to its input size, so tasks are sized here instead of by adaptive
# query execution. Each chunk of a long series is enough work for a task of its own.
MODELS_PER_TASK = 1000
# Upper bounds on the average batch size. Saved forests are much larger than their training rows.
MODELS_PER_BATCH = 200
SAVED_PER_BATCH = 16
ROWS_PER_BATCH = 40_000


class ModelGroups:
    """Group training rows, scoring rows, or both, for the models identified by ``keys``.

    Models are hash-partitioned across tasks, or range-partitioned by key if ``in_order`` is set.
    """

    def __init__(
        self,
        keys: Sequence[str],
        spec: ModelSpec,
        train: DataFrame | None = None,
        unseen: DataFrame | None = None,
        in_order: bool = False,
    ):
        tagged_dfs = [
            df.select(*keys, F.lit(is_train).alias("learns"))
            for df, is_train in ((train, True), (unseen, False))
            if df is not None
        ]
        n_chunks = F.greatest(
            F.ceil(F.count_if(~F.col("learns")) / CHUNK_ROWS), F.lit(1)
        )
        sizes_df = (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if("learns").alias("n_examples"),
                n_chunks.cast("int").alias("n_chunks"),
            )
        )
        is_long = (F.col("n_examples") > spec.max_train_rows) | (F.col("n_chunks") > 1)
        long_chunks = F.zeroifnull(sum_if(is_long, "n_chunks"))
        any_chunked = F.bool_or(F.col("n_chunks") > 1)
        totals_df = sizes_df.agg(
            F.count("*"), F.zeroifnull(F.sum("n_rows")), long_chunks, any_chunked
        )
        n_models, n_rows, n_long_chunks, self._chunked = totals_df.first()

        self.keys = keys
        self._max_rows = spec.max_train_rows
        self._in_order = in_order
        self._long = (
            stage(sizes_df.filter(is_long).drop("n_rows"), "long-series")
            if n_long_chunks
            else None
        )
        self._n_tasks = (
            compute_partition_count(sizes_df.sparkSession, n_models, MODELS_PER_TASK)
            + n_long_chunks
        )
        models_per_batch = SAVED_PER_BATCH if train is None else MODELS_PER_BATCH
        n_batches = max(n_models / models_per_batch, n_rows / ROWS_PER_BATCH, 1)
        self._n_batches = self._n_tasks * ceil(n_batches / self._n_tasks)

    def draw(self, train: DataFrame) -> DataFrame:
        """Sample the training rows with the smallest hashes per model and flag them as ``drawn``.

        A long series also gets one unflagged row per distinct label, so its forest includes labels
        missing from the sample. Its rows are pre-filtered by hash before they are ranked.
        """
        flagged_df = train.withColumn("drawn", F.lit(True))
        if self._long is None:
            return flagged_df
        with_sizes_df = join_back(flagged_df, self._long, self.keys)
        uniform_hash = F.shiftrightunsigned(F.xxhash64("row_id"), 11) / 2**53
        is_candidate = (
            uniform_hash * F.zeroifnull("n_examples") < 2 * self._max_rows + 100
        )
        sample_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(uniform_hash, "post_date")
        )
        ranked_df = with_sizes_df.filter(is_candidate).withColumn("place", sample_rank)
        labels_df = (
            with_sizes_df.filter("n_examples IS NOT NULL")
            .select(*self.keys, "label")
            .distinct()
        )
        sampled_df = ranked_df.filter(F.col("place") <= self._max_rows).select(
            flagged_df.columns
        )
        return sampled_df.unionByName(labels_df, allowMissingColumns=True)

    def set_long_apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into series that fit in one task and long series (None if there are none)."""
        if self._long is None:
            return df, None
        short_df = join_back(df, self._long, self.keys, "left_anti")
        return short_df, join_back(df, self._long, self.keys, "left_semi")

    def set_chunked_apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into single-chunk models and multi-chunk models (None if there are none)."""
        if not self._chunked:
            return df, None
        with_chunks_df = self._with_n_chunks(df)
        is_chunked = F.col("n_chunks") > 1
        return with_chunks_df.filter(~is_chunked).drop(
            "n_chunks"
        ), with_chunks_df.filter(is_chunked)

    def for_every_chunk(self, df: DataFrame) -> GroupedData:
        """Replicate each model's training rows or saved forest per chunk, then group by batch."""
        chunk_ids = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
        return self._in_batches(self._with_n_chunks(df).withColumn("chunk", chunk_ids))

    def in_chunks(self, unseen: DataFrame) -> GroupedData:
        """Assign each scoring row to one chunk of its model, then group by batch."""
        chunk_id = F.pmod(F.xxhash64("row_id"), F.col("n_chunks")).cast("int")
        return self._in_batches(
            self._with_n_chunks(unseen).withColumn("chunk", chunk_id)
        )

    def by_model(self, df: DataFrame) -> DataFrame:
        """Repartition evenly by model key, sort within partitions, and add a ``model`` ID."""
        repartition = df.repartitionByRange if self._in_order else df.repartition
        partitioned_df = repartition(self._n_tasks, *self.keys).sortWithinPartitions(
            *self.keys
        )
        return partitioned_df.withColumn("model", fingerprint(self.keys))

    def _in_batches(self, df: DataFrame) -> GroupedData:
        """Group into equally many batches per task. A 64-bit hash identifies chunks in a batch."""
        batch_id = F.pmod(
            F.hash(*self.keys) + F.col("chunk").cast("bigint"), F.lit(self._n_batches)
        )
        chunk_keys = (*self.keys, "chunk")
        payload_cols = df.drop(*chunk_keys, "n_chunks").columns
        id_cols = batch_id.cast("int").alias("batch"), fingerprint(chunk_keys).alias(
            "model"
        )
        return (
            df.select(*id_cols, *payload_cols)
            .repartitionById(self._n_tasks, "batch")
            .groupBy("batch")
        )

    def _with_n_chunks(self, df: DataFrame) -> DataFrame:
        if self._long is None:
            return df.withColumn("n_chunks", F.lit(1))
        return join_back(df, self._long.drop("n_examples"), self.keys).fillna(
            {"n_chunks": 1}
        )
