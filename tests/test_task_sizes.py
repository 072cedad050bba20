"""Test that memory-bound steps scale partition count with input size without changing results."""

import re

import pytest

from shelfgap.operators.ranking import ROWS_PER_TASK, apply_with_skew_handling
from shelfgap.plans.cascade.steps import demand_profiles
from shelfgap.plans.cascade.thresholds import floorset_threshold_sweep
from shelfgap.plans.demand.combined import estimator_comparison
from shelfgap.plans.forest.steps import cohort_extract
from shelfgap.sources.dataset import Dataset
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def one_wave(spark):
    return max(spark.sparkContext.defaultParallelism, 8)


@pytest.fixture
def most_tasks(capsys):
    """Return a function that finds the largest shuffle partition count in a DataFrame's plan."""

    def get_max_shuffle_partitions(df):
        df.explain()
        plan = capsys.readouterr().out
        return max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", plan)))

    return get_max_shuffle_partitions


def test_sweep_tasks_scale_with_cell_count(
    session, awkward, monkeypatch, most_tasks, one_wave
):
    expected = collect_rows(floorset_threshold_sweep(session, awkward.path))
    monkeypatch.setattr("shelfgap.operators.cascade.profiles.CELLS_PER_TASK", 200)
    sweep_df = floorset_threshold_sweep(session, awkward.path)
    monkeypatch.undo()
    assert most_tasks(sweep_df) > one_wave
    assert_same_rows(collect_rows(sweep_df), expected)


def test_profile_tasks_scale_with_cell_count(
    session, awkward, monkeypatch, most_tasks, one_wave
):
    expected = collect_rows(demand_profiles(session, awkward.path))
    monkeypatch.setattr("shelfgap.operators.cascade.profiles.CELLS_PER_TASK", 20)
    profiles_df = demand_profiles(session, awkward.path)
    monkeypatch.undo()
    assert most_tasks(profiles_df) > one_wave
    assert_same_rows(collect_rows(profiles_df), expected)


def test_display_and_series_joins_use_shuffled_hash_join(session, awkward, capsys):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    estimator_comparison(session, awkward.path).explain()
    series_joins = re.findall(
        r"(\w+Join) \[store_num#\w+, sku#\w+\]", capsys.readouterr().out
    )
    assert series_joins == ["ShuffledHashJoin"] * 2


def test_comparison_parses_only_distinct_date_strings(session, awkward, capsys):
    estimator_comparison(session, awkward.path).explain()
    assert set(re.findall(r"RLIKE\((\w+)#", capsys.readouterr().out)) == {"date_text"}


def test_dataset_uses_small_input_splits_unless_overridden(session, tmp_path):
    conf_key = "spark.sql.files.maxPartitionBytes"
    assert Dataset(session, str(tmp_path)).spark.conf.get(conf_key) == "8m"
    session.conf.set(conf_key, "32m")
    assert Dataset(session, str(tmp_path)).spark.conf.get(conf_key) == "32m"


def test_extract_tasks_scale_with_cohort_size(
    session, awkward, monkeypatch, most_tasks, one_wave
):
    expected = collect_rows(cohort_extract(session, awkward.path))
    monkeypatch.setattr("shelfgap.operators.ranking.ROWS_PER_TASK", 50)
    cohort_df = cohort_extract(session, awkward.path)
    monkeypatch.undo()
    assert most_tasks(cohort_df) > one_wave
    assert_same_rows(collect_rows(cohort_df), expected)


@pytest.mark.parametrize("n_waves", [2, 4])
def test_series_partitions_scale_with_row_count(session, most_tasks, one_wave, n_waves):
    df = session.range(n_waves * one_wave * ROWS_PER_TASK).selectExpr(
        "id DIV 100 AS series"
    )
    assert (
        most_tasks(
            apply_with_skew_handling(df, ["series"], lambda subset_df, _: subset_df)
        )
        >= n_waves * one_wave
    )
