"""Tests for read consistency of overwritten and appended tables, including after a crash."""

import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelfgap.schemas import SchemaMismatch
from shelfgap.sources.batch_folder import BatchFolder
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.tables import read_table
from tests.helpers import content, crash_before_publishing, read_data_files


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_reading_by_table_name_returns_only_latest_version(spark, pairs, partition_by):
    table_name = f"replaced_by_{partition_by}"
    for rows in ([("a", 1), (None, 2)], [("b", 3), ("b", 3)], []):
        PublishedTable(spark, table_name, partition_by).replace(pairs(*rows))
        actual_df = spark.newSession().sql(f"SELECT * FROM {table_name}")
        assert (content(actual_df), actual_df.dtypes) == (rows, pairs().dtypes)
    PublishedTable(spark, table_name).replace(
        pairs(("c", 4)).withColumn("added", F.lit(True))
    )
    assert content(spark.table(table_name)) == [("c", 4, True)]


def test_rerun_does_not_duplicate_rows_or_delete_files(spark, pairs, tmp_path):
    published_table = PublishedTable(spark, str(tmp_path))
    assert not published_table.exists()
    published_table.replace(pairs(("a", 1)))
    original_files = read_data_files(tmp_path)
    published_table.replace(pairs(("a", 1)))
    assert content(read_table(spark, str(tmp_path))) == [("a", 1)]
    assert original_files.items() <= read_data_files(tmp_path).items()
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_partitions_are_replaced_and_emptied_in_order(spark, pairs, tmp_path):
    published_table = PublishedTable(spark, str(tmp_path), "value")
    published_table.replace(pairs(("a", 1), ("b", 1), ("c", 2), ("d", 3), (None, -4)))
    published_table.publish_as("by_value")
    reopened_table = PublishedTable(spark, str(tmp_path))
    reopened_table.replace_partitions(pairs(("e", 1), ("f", 5)))
    reopened_table.replace_partitions(pairs(("g", 3)), emptied=["2", "3"])
    reopened_table.replace_partitions(pairs(), emptied=["5"])
    with pytest.raises(SchemaMismatch):
        reopened_table.replace_partitions(
            pairs(("h", 1)).withColumn("added", F.lit(True))
        )

    expected = [("e", 1), ("g", 3), (None, -4)]
    assert (
        content(reopened_table.read()) == content(spark.table("by_value")) == expected
    )
    assert content(reopened_table.read(["2", "3", "9"])) == [("g", 3)]
    assert len(list(tmp_path.glob("*/value=-4"))) == 1

    assert len(reopened_table.unused_folders()) == 4
    for folder in reopened_table.unused_folders():
        shutil.rmtree(folder)
    assert (
        content(reopened_table.read()) == content(spark.table("by_value")) == expected
    )


def test_replayed_batch_is_merged_exactly_once(spark, pairs, tmp_path, monkeypatch):
    published_table = PublishedTable(spark, str(tmp_path))

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    for batch_id in (0, 1, 1, 0):
        published_table.merge(
            pairs(("a", 1), (f"b{batch_id}", 5)), sum_by_key, batch_id
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_publishing(patch, published_table.path)
        published_table.merge(pairs(("a", 1)), sum_by_key, 2)
    assert (published_table.last_batch(), content(published_table.read())) == (
        1,
        [("a", 2), ("b0", 5), ("b1", 5)],
    )
    assert content(published_table.merge(pairs(("a", 1)), sum_by_key, 2))[0] == ("a", 3)


@pytest.mark.parametrize("partition_by", [None, "value"])
def test_batch_folder_is_readable_as_plain_parquet(
    spark, pairs, tmp_path, monkeypatch, partition_by
):
    batch_folder = BatchFolder(spark, str(tmp_path), partition_by)
    batch_folder.append(pairs(), 0)
    assert content(batch_folder.read()) == []
    for batch_id in (1, 10, 10):
        batch_folder.append(pairs(("a", batch_id)), batch_id)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_publishing(patch, batch_folder.path)
        batch_folder.append(pairs(("b", 1)), 11)
    with pytest.raises(SchemaMismatch):
        batch_folder.append(pairs().drop("key"), 11)

    parquet_df = spark.read.parquet(str(tmp_path)).select("key", "value")
    assert content(parquet_df) == content(batch_folder.read()) == [("a", 1), ("a", 10)]
    assert (batch_folder.last_batch(), content(batch_folder.read(1))) == (
        10,
        [("a", 1)],
    )
    if partition_by:
        assert content(batch_folder.read_beside(pairs(("z", 10), ("z", 7)))) == [
            ("a", 10)
        ]
        assert content(batch_folder.read_beside(pairs())) == []
