"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfgap.operators.forest.cohort import filter_by_series_keys
from shelfgap.operators.forest.estimate import (
    DESCRIPTIVE_COLUMNS,
    estimate_by_forest,
    predict_stockouts,
)
from shelfgap.operators.joins import join_back
from shelfgap.plans.cascade.refresh import build_output_estimate
from shelfgap.plans.cascade.steps import demand_profiles, load_displays, load_estimate
from shelfgap.plans.cascade.thresholds import floorset_threshold_sweep
from shelfgap.plans.forest.diagnostics import forest_feature_importance
from shelfgap.plans.forest.steps import load_model_input, load_split
from shelfgap.plans.missed_units.stores import top_missed_skus
from shelfgap.session import apply_defaults
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import hint_shuffle_hash_if_fits, stage
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def extract_shuffle_keys(plan):
    return [
        keys.split(", ")
        for keys in re.findall(r"hashpartitioning\((.*), \d+\), [A-Z]", plan)
    ]


def test_cascade_stays_in_jvm_and_never_partitions_by_store_alone(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(load_estimate(Dataset(no_broadcasts, awkward.path)))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
    )
    assert min(map(len, extract_shuffle_keys(plan))) >= 2


def test_output_estimate_joins_once_and_is_reusable_without_shuffle(
    no_broadcasts, awkward, plan_of
):
    dataset = Dataset(no_broadcasts, awkward.path)
    sources = dataset.daily_stock, load_displays(dataset)
    single_use_df = build_output_estimate(*sources, refreshed=True)
    reusable_df = build_output_estimate(*sources, refreshed=True, reusable=True)
    assert len(re.findall(r"\w+Join", plan_of(single_use_df))) == 1
    assert "Exchange" not in plan_of(reusable_df)
    assert_same_rows(collect_rows(reusable_df), collect_rows(single_use_df))


def test_sweep_shuffles_only_final_aggregation_after_explode(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(floorset_threshold_sweep(no_broadcasts, awkward.path))
    post_explode_plan, _ = plan.split("Generate inline")
    assert extract_shuffle_keys(post_explode_plan) == [
        ["newness_days", "eol_days", "method"]
    ]


def test_top_missed_skus_applies_group_limit_before_shuffle(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(top_missed_skus(no_broadcasts, awkward.path))
    assert re.search(
        r"hashpartitioning\(store_num, \d+\).*\n.*WindowGroupLimit.*Partial", plan
    )


def test_model_input_pushes_down_filters_and_shuffles_no_long_text(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(load_model_input(Dataset(no_broadcasts, awkward.path)), "formatted")
    assert re.search(r"PushedFilters: .*In\(department_id, \[1,2,3,4,5\]\)", plan)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "style_desc" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [
        ("-1", "ShuffledHashJoin"),
        ("10b", "ShuffledHashJoin"),
        ("10MB", "BroadcastHashJoin"),
    ],
)
def test_cohort_selection_uses_hash_join(no_broadcasts, awkward, plan_of, limit, join):
    no_broadcasts.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = plan_of(load_model_input(Dataset(no_broadcasts, awkward.path)))
    assert re.findall(r"\w+Join", plan) == [join]


def test_filter_by_series_keys_uses_shuffled_hash_join(no_broadcasts, plan_of):
    df = no_broadcasts.range(12).selectExpr(
        "id", "string(nullif(id % 4, 0)) AS product_key"
    )
    filtered_df = filter_by_series_keys(df, stage(df.where("id IN (0, 1, 5)"), "test"))
    assert re.findall(r"\w+Join", plan_of(filtered_df)) == ["ShuffledHashJoin"]
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 4, 5, 8, 9]


def test_forest_fit_and_predict_run_in_one_python_stage(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(predict_stockouts(load_split(Dataset(no_broadcasts, awkward.path))))
    assert re.findall(r"\w*(?:InArrow|InPandas|EvalPython)", plan) == [
        "FlatMapCoGroupsInArrow"
    ]


def test_forest_estimate_does_not_rescan_feature_table(no_broadcasts, awkward, plan_of):
    split_df = load_split(Dataset(no_broadcasts, awkward.path), *DESCRIPTIVE_COLUMNS)
    assert "daily_features" not in plan_of(estimate_by_forest(split_df))


def test_forest_estimate_does_not_sort_wide_rows(no_broadcasts, awkward, plan_of):
    split_df = load_split(Dataset(no_broadcasts, awkward.path), *DESCRIPTIVE_COLUMNS)
    assert "Sort" not in plan_of(estimate_by_forest(split_df))


def test_feature_importance_join_and_rank_share_one_shuffle(
    no_broadcasts, awkward, plan_of
):
    plan = plan_of(forest_feature_importance(no_broadcasts, awkward.path))
    post_fit_plan, _ = plan.split("MapInArrow")
    assert extract_shuffle_keys(post_fit_plan) == [["product_key"]]


def test_demand_profiles_use_no_window_functions(no_broadcasts, awkward, plan_of):
    plan = plan_of(demand_profiles(no_broadcasts, awkward.path))
    assert "Window" not in plan
    assert extract_shuffle_keys(plan)[0] == ["store_num", "style_id", "dayofweek_nm"]


def test_shuffle_hash_hint_applies_only_within_size_limit(
    no_broadcasts, plan_of, monkeypatch
):
    df = stage(no_broadcasts.range(1000), "test")
    assert "ShuffledHashJoin" in plan_of(df.join(hint_shuffle_hash_if_fits(df), "id"))
    monkeypatch.setattr("shelfgap.sources.scratch.MAX_HASHED_BYTES", 1000)
    assert "SortMergeJoin" in plan_of(df.join(hint_shuffle_hash_if_fits(df), "id"))


def test_join_back_splits_skewed_key_across_tasks(no_broadcasts):
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        no_broadcasts.conf.set(f"spark.sql.adaptive.{name}", "64k")
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", "64")
    df = no_broadcasts.range(300_000, numPartitions=12).selectExpr(
        "id", "id % 3 * id AS key"
    )
    joined_df = join_back(df, df.groupBy("key").count(), ["key"])
    stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"), F.max("id"))
        .collect()
    )
    assert sum(row[1] for row in stats) == 300_000
    assert max(row[1] for row in stats) < 30_000
