"""Tests for external sources and targets that need a format, options or an explicit schema."""

import pickle
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from shelfgap.plans.forest.job import run_forest
from shelfgap.plans.forest.steps import extract_cohort
from shelfgap.schemas import DAILY_FEATURES, SchemaMismatch
from shelfgap.sources import tables
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.tables import Table, append_results, read_table
from tests.helpers import (
    assert_same_rows,
    content,
    make_feature_row,
    collect_rows,
    read_data_files,
    write_table,
)

FORMAT_OPTIONS = {
    "csv": {"sep": ";", "multiLine": True, "dateFormat": "dd.MM.yyyy"},
    "json": {"compression": "gzip", "dateFormat": "MM/dd/yyyy"},
    "orc": {},
}


@pytest.fixture(scope="module")
def connector(spark):
    """Register a data source configured only through options, like a warehouse connector."""

    class Shelf(DataSource, DataSourceReader, DataSourceWriter):
        def _files(self):
            return list(Path(self.options["vault"]).glob("*.rows"))

        def schema(self):
            return pickle.loads(self._files()[0].read_bytes())[0]

        def reader(self, schema):
            return self

        def read(self, partition):
            for file in self._files():
                yield from pickle.loads(file.read_bytes())[1]

        def writer(self, schema, overwrite):
            self.columns = schema
            return self

        def write(self, rows):
            payload = pickle.dumps((self.columns, list(map(tuple, rows))))
            Path(self.options["vault"], f"{uuid4().hex}.rows").write_bytes(payload)
            return WriterCommitMessage()

    spark.dataSource.register(Shelf)
    return Shelf.name()


def make_schema_mismatches(df):
    return df.drop("key"), df.withColumn("x", F.lit(1)), df.toDF("value", "key")


@pytest.mark.parametrize("format", FORMAT_OPTIONS)
def test_cohort_is_identical_across_file_formats(spark, awkward, tmp_path, format):
    dataset = Dataset(spark, awkward.path)
    features = Table(
        f"{tmp_path}/features", format, FORMAT_OPTIONS[format], DAILY_FEATURES
    )
    flags = Table(f"{tmp_path}/flags", format, FORMAT_OPTIONS[format])
    features.writer(dataset.daily_features).save(features.location)
    uppercase_df = dataset.stock_flags.toDF(
        *map(str.upper, dataset.stock_flags.columns)
    )
    flags.writer(uppercase_df).save(flags.location)
    actual = collect_rows(extract_cohort(spark, features, flags))
    assert actual
    assert_same_rows(actual, awkward.rows("cohort_extract"))


@pytest.mark.parametrize("format", FORMAT_OPTIONS)
def test_missing_column_raises_despite_explicit_schema(spark, pairs, tmp_path, format):
    source = Table(str(tmp_path), format, schema="key string, value int")
    source.writer(pairs(("a", 1)).drop("value")).save(source.location)
    with pytest.raises(SchemaMismatch, match="lacks the required column.*value"):
        read_table(spark, source, pairs().schema)


def test_headerless_files_use_explicit_schema(spark, pairs, tmp_path):
    (tmp_path / "rows.txt").write_text("1|x|a\n2|y|-\n")
    options = {"header": False, "sep": "|", "nullValue": "-"}
    source = Table(str(tmp_path), "csv", options, "value int, other string, key string")
    assert content(read_table(spark, source, pairs().schema)) == [("a", 1), (None, 2)]


@pytest.mark.parametrize("format", FORMAT_OPTIONS)
def test_target_with_options_accepts_appends_and_rejects_mismatches(
    spark, pairs, tmp_path, format
):
    target = Table(
        str(tmp_path),
        format,
        FORMAT_OPTIONS[format],
        "key string, value int",
        ["value"],
    )
    assert content(append_results(pairs(), target)) == []
    assert content(append_results(pairs((" a;\n'\"é ", 1)), target)) == [
        (" a;\n'\"é ", 1)
    ]
    initial_files = read_data_files(tmp_path, "part-*")
    append_results(pairs(("b", 1), ("c", 2)), target)
    all_files = read_data_files(tmp_path, "part-*")

    for mismatched_df in make_schema_mismatches(pairs(("d", 3))):
        with pytest.raises(SchemaMismatch):
            append_results(mismatched_df, target)
    with pytest.raises(SchemaMismatch, match="absent"):
        append_results(
            pairs(("d", 3)).toDF("other", "value"), replace(target, schema=None)
        )
    with pytest.raises(SchemaMismatch, match="partitioned by"):
        append_results(pairs(("d", 3)), replace(target, partition_by=["key"]))
    assert (
        initial_files.items()
        <= all_files.items()
        == read_data_files(tmp_path, "part-*").items()
    )
    assert {path.parent.name for path in all_files} == {"value=1", "value=2"}
    actual = content(read_table(spark, target, pairs().schema))
    assert actual == [(" a;\n'\"é ", 1), ("b", 1), ("c", 2)]


@pytest.mark.parametrize("partition_by", [[], ["value"]])
def test_partition_discovery_ignores_parent_directories(
    spark, pairs, tmp_path, partition_by
):
    target = f"{tmp_path}/key=north/our results"
    pairs(("a", 1)).write.parquet(target, partitionBy=partition_by)
    append_results(pairs(("b", 2)), target)
    assert content(spark.read.parquet(target)) == [("a", 1), ("b", 2)]


def test_append_validates_partitioning_of_empty_catalog_table(spark, pairs):
    spark.sql(
        "CREATE TABLE still_empty (key string, value int) USING orc PARTITIONED BY (value)"
    )
    with pytest.raises(SchemaMismatch, match="partitioned by"):
        append_results(pairs(("a", 1)), Table("still_empty", partition_by=["key"]))
    append_results(pairs(("b", 2)), Table("still_empty", partition_by=["value"]))
    assert content(spark.table("still_empty")) == [("b", 2)]


def test_json_target_accepts_repeated_appends_with_map_column(spark, tmp_path):
    target = Table(str(tmp_path), "json")
    for units in (1, 2):
        append_results(
            spark.sql(f"SELECT {units}L AS pred, map(0L, 0.5D) AS probs"), target
        )
    assert content(spark.read.json(str(tmp_path)).select("pred", "probs.*")) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_new_catalog_table_uses_options_and_partitioning(spark, pairs):
    target = Table("laid_out", "orc", {"compression": "zlib"}, partition_by=["key"])
    for value in (1, 2):
        append_results(pairs(("a", value)), target)
    stored_df = spark.table("laid_out")
    assert content(stored_df) == [(1, "a"), (2, "a")]
    assert all(
        "/key=a/" in path and path.endswith(".zlib.orc")
        for path in stored_df.inputFiles()
    )


def test_connector_reads_and_appends_using_options(spark, pairs, connector, tmp_path):
    target = Table(format=connector, options={"vault": str(tmp_path)})
    append_results(pairs(("a", 1)), target)
    append_results(pairs(("b", 2)).select("value", "key"), target)
    with pytest.raises(SchemaMismatch) as exc_info:
        append_results(pairs(("c", 3)).toDF("value", "key"), target)
    assert content(read_table(spark, target)) == [("a", 1), ("b", 2)]
    assert str(tmp_path) not in f"{target} {target!r} {exc_info.value}"


def test_forest_job_writes_to_connector(spark, connector, tmp_path):
    rows = [
        make_feature_row(1, n, flag, 2)
        for n, flag in enumerate(["Inv", "Inv", "StockOut"])
    ]
    rows += [
        make_feature_row(2, n, flag) for n, flag in enumerate(["Inv", "Inv", "NotSet"])
    ]
    source = write_table(tmp_path / "features.parquet", "daily_features", rows)
    target = Table(format=connector, options={"vault": str(tmp_path)})
    run = run_forest(spark, source, source, target)
    assert content(read_table(spark, target).select("sku", "pred")) == [(1, 2)] * 3
    assert content(run.skipped.select("product_key", "status")) == [
        ("1-2", "no_stockout")
    ]


@pytest.mark.parametrize("partition_by", [(), ["value"]])
@pytest.mark.parametrize("form", ["Parquet", "CSV", "JSON"])
def test_append_preserves_uppercase_target_columns(
    spark, pairs, tmp_path, form, partition_by
):
    df = pairs(("a", 1)).selectExpr("key", "bigint(value) AS value")
    target = Table(
        str(tmp_path / "out"), form, {"header": True}, partition_by=partition_by
    )
    df.toDF("KEY", "VALUE").write.save(
        target.location, form, partitionBy="VALUE", header=True
    )
    assert append_results(df, target).columns == ["key", "value"]
    stored_df = spark.read.load(target.location, form, header=True)
    assert (
        stored_df.columns == ["KEY", "VALUE"] and content(stored_df) == [("a", 1)] * 2
    )
    assert content(read_table(spark, target, df.schema)) == [("a", 1)] * 2


def test_append_writes_one_file_per_partition(spark, tmp_path):
    df = spark.range(0, 4000, numPartitions=8).selectExpr("id", "id % 40 AS store_num")
    append_results(df, Table(str(tmp_path), partition_by=["store_num"]))
    assert len(list(tmp_path.rglob("*.parquet"))) == 40
    assert content(spark.read.parquet(str(tmp_path))) == content(df)


def test_forest_job_writes_partitioned_target_without_staging(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_feature_row(1, n, "Inv" if n % 4 else "StockOut", n % 4) for n in range(20)
    ]
    source = write_table(tmp_path / "features", "daily_features", rows)
    target = Table(f"{tmp_path}/results", "orc", partition_by=["department_id"])
    session = spark.newSession()
    original_stage = tables.stage
    staging_sessions = []

    def spy_on_stage(df, purpose):
        staging_sessions.append(df.sparkSession)
        return original_stage(df, purpose)

    monkeypatch.setattr(tables, "stage", spy_on_stage)
    result_df = run_forest(session, source, source, target).results
    assert session not in staging_sessions
    stored_df = (
        session.read.schema(result_df.schema)
        .orc(target.location)
        .select(result_df.columns)
    )
    assert stored_df.count() == 20
    assert_same_rows(collect_rows(result_df), collect_rows(stored_df))


def test_json_schema_is_inferred_from_one_non_empty_file(spark, tmp_path, monkeypatch):
    for i in range(20):
        (tmp_path / f"part {i}.json").write_text('{"KEY": 7}' if i in (4, 13) else "")
    original_load = DataFrameReader.load
    input_file_counts = []

    def spy_on_load(reader, *args, **kwargs):
        df = original_load(reader, *args, **kwargs)
        if args == (str(tmp_path),) and df.dtypes == [("KEY", "bigint")]:
            input_file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(DataFrameReader, "load", spy_on_load)
    df = read_table(spark, Table(str(tmp_path), "json"), StructType.fromDDL("key int"))
    assert df.collect() == [(7,), (7,)]
    assert input_file_counts == [1]
