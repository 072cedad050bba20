"""Tests for result tables, delivery ingestion, text files and scratch storage."""

import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgap.operators.cascade.panel import filter_valid_dates
from shelfgap.plans.ingest.csv_lines import ingest_lines, read_lines
from shelfgap.plans.ingest.merge import merge_delivery, write_daily_table
from shelfgap.schemas import SchemaMismatch, with_fractional_units
from shelfgap.session import RUNTIME_DEFAULTS, apply_defaults, temporary_settings
from shelfgap.sources.csv_files import read_csv_input, write_csv
from shelfgap.sources.folders import Folder
from shelfgap.sources.scratch import (
    release_staged,
    create_scratch_dir,
    scratch_step,
    sized_like,
    stage,
    staged,
)
from shelfgap.sources.tables import Table, append_results, read_table
from tests.helpers import content, read_data_files, table


@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_matches_columns_by_name_and_rejects_schema_mismatch(
    spark, pairs, tmp_path, in_catalog
):
    target = "appended_pairs" if in_catalog else str(tmp_path / "results")
    assert content(append_results(pairs(("a", 1)), target)) == [("a", 1)]
    second_run_df = append_results(pairs(("b", 2)).select("value", "key"), target)
    assert content(second_run_df.select("key", "value")) == [("b", 2)]
    df = pairs(("c", 3))
    for mismatched_df in (
        df.drop("value"),
        df.withColumn("x", F.lit(1)),
        df.toDF("value", "key"),
    ):
        with pytest.raises(SchemaMismatch):
            append_results(mismatched_df, target)
    assert content(read_table(spark, target).select("key", "value")) == [
        ("a", 1),
        ("b", 2),
    ]


@pytest.mark.parametrize("partition_by", [[], ["value"]])
@pytest.mark.parametrize("in_catalog", [False, True])
def test_append_preserves_schema_of_externally_created_table(
    spark, tmp_path, in_catalog, partition_by
):
    target = f"foreign_{len(partition_by)}" if in_catalog else str(tmp_path / "results")
    writer = spark.sql("SELECT 1L AS value, 'a' AS key").write.partitionBy(partition_by)
    (writer.saveAsTable if in_catalog else writer.parquet)(target)
    original_dtypes = read_table(spark, target).dtypes
    df = spark.sql("SELECT 'a' AS key, 1L AS value")

    assert content(append_results(df, target)) == [("a", 1)]
    for mismatched_df in (
        df.drop("value"),
        df.withColumn("x", F.lit(1)),
        df.toDF("value", "key"),
    ):
        with pytest.raises(SchemaMismatch):
            append_results(mismatched_df, target)
    assert read_table(spark, target).dtypes == original_dtypes
    assert content(read_table(spark, target).select("key", "value")) == [("a", 1)] * 2


@pytest.mark.parametrize(
    "fractional, expected", [(False, [-1, 0, 2]), (True, [-1.5, 0.75, 2])]
)
def test_csv_and_table_readers_handle_fractional_units_consistently(
    spark, tmp_path, fractional, expected
):
    units_df = spark.sql("SELECT explode(array(-1.5D, 0.75D, 2D)) AS sls_ut_qn")
    units_df.write.parquet(f"{tmp_path}/table")
    write_csv(units_df, f"{tmp_path}/files", rows_per_file=2)
    assert len(list(tmp_path.glob("files/*.csv"))) == 2
    schema = StructType.fromDDL("sls_ut_qn bigint")
    schema = with_fractional_units(schema) if fractional else schema
    for read, path in ((read_table, "table"), (read_csv_input, "files")):
        assert content(read(spark, f"{tmp_path}/{path}", schema)) == [
            (n,) for n in expected
        ]


def test_append_supports_orc_format(spark, pairs, tmp_path):
    for value in (1, 2):
        append_results(pairs(("a", value)), Table(str(tmp_path), "orc"))
    stored_df = read_table(spark, Table(str(tmp_path), "orc"), pairs().schema)
    assert content(stored_df) == [("a", 1), ("a", 2)]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    for name in ("a b+c.csv", "d.csv"):
        (tmp_path / name).write_text("".join(f"{name}:{n}\n" for n in range(1, 501)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1000
    assert all(line.line_text == f"{line.file_name}:{line.line_no}" for line in lines)


def test_ingest_stores_valid_rows_and_quarantines_bad_lines(spark, tmp_path):
    # Synthetic delivery: a header, a valid line, a blank line and a truncated line.
    (tmp_path / "day.csv").write_text(
        "POST_DATE,,,,,,,\n2024/3/1,1,2,,,,,3\n\n2024/3/1,1\n"
    )
    valid_path = str(tmp_path / "valid")
    quarantine_path = str(tmp_path / "bad")
    ingest_lines(
        read_lines(spark, str(tmp_path / "day.csv")), valid_path, quarantine_path
    )
    assert content(read_table(spark, valid_path).select("line_no", "sls_ut_qn")) == [
        (2, 3)
    ]
    assert filter_valid_dates(read_table(spark, valid_path)).count() == 1
    quarantined_df = read_table(spark, quarantine_path).drop("run_id")
    assert content(quarantined_df) == [("day.csv", 4, "2024/3/1,1", "bad_shape")]


def test_merge_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    daily_rows = [
        {"post_date": f"2024/3/{n}", "sku": 1, "store_num": 2, "sls_ut_qn": 1}
        for n in (1, 20)
    ]
    lines = [
        {"file_name": "a", "line_no": n, "line_text": f"2024/3/{n},1,2,,,,,5"}
        for n in (20, 21)
    ]
    write_daily_table(table(spark, "daily_stock", daily_rows), str(tmp_path))
    original_files = read_data_files(tmp_path)
    for expected_actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        merged_df = merge_delivery(
            table(spark, "daily_csv_lines", lines), str(tmp_path)
        ).read()
        actual = merged_df.orderBy("post_date").select("sls_ut_qn", "action").collect()
        assert actual == list(zip([1, 5, 5], ["kept", *expected_actions]))
    assert original_files.items() <= read_data_files(tmp_path).items()
    assert len(list(tmp_path.glob("*/post_date=2024-03-01"))) == 1


def test_scratch_files_are_written_to_checkpoint_dir(spark, pairs):
    staged_df = stage(pairs(("a", 1)), "test")
    assert content(staged_df) == [("a", 1)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_files_are_deleted_after_last_use(spark):
    intermediate_files = []

    @staged
    def double_ids(df):
        intermediate_df = stage(df, "test")
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("2 * id")

    def any_file_exists(paths):
        return any(Path(urlparse(path).path).exists() for path in paths)

    result_df = double_ids(spark.range(2))
    assert (
        content(result_df) == [(0,), (2,)]
        and intermediate_files
        and not any_file_exists(intermediate_files)
    )
    release_staged(result_df)
    assert not any_file_exists(result_df.inputFiles())


def test_small_scratch_tables_are_coalesced_into_few_files(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    small_df = stage(session.range(100), "test")
    with sized_like(small_df):
        coalesced_df = stage(small_df.repartition(100), "test")
    assert coalesced_df.count() == 100
    assert len(coalesced_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_scratch_step_cleans_up_only_its_own_folders(spark):
    def create_populated_folder():
        folder = Folder(spark, create_scratch_dir(spark, "test"))
        folder.publish_text("note", "kept until removed")
        return folder

    existing_folder = create_populated_folder()
    with scratch_step():
        step_folder = create_populated_folder()
    assert (existing_folder.names(), step_folder.names()) == (["note"], [])
    with pytest.raises(FileExistsError):
        existing_folder.publish_text("note", "a second writer")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(spark):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert create_scratch_dir(stub_session, "test").startswith(
        f"file:{tempfile.gettempdir()}/shelfgap-test"
    )


def test_defaults_do_not_override_session_settings(spark):
    session = spark.newSession()
    config_key = "spark.sql.files.openCostInBytes"
    session.conf.set(config_key, "1m")
    apply_defaults(session)
    actual = {key: session.conf.get(key) for key in RUNTIME_DEFAULTS}
    assert actual == RUNTIME_DEFAULTS | {config_key: "1m"}


def test_rows_appended_to_two_targets_are_copied_once(spark, pairs, tmp_path):
    targets = [str(tmp_path / name) for name in ("first", "second")]
    for target in targets:
        pairs(("old", 0)).select("value", "key").write.parquet(target)
    first_df = append_results(pairs(("new", 1)), targets[0])
    second_df = append_results(first_df, targets[1])
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())
    assert second_df.collect() == [("new", 1)]
    for target in targets:
        assert sorted(spark.read.parquet(target).collect()) == [(0, "old"), (1, "new")]
