"""Tests for the forest estimator on synthetic series and the jobs that save results and models."""

from dataclasses import replace
from threading import get_ident

import pytest
from pyspark.errors import PySparkException

from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators import ranking
from shelfgap.operators.forest import tasks
from shelfgap.operators.forest.cohort import (
    count_flags_per_series,
    deduplicate_feature_rows,
    select_cohort,
)
from shelfgap.operators.forest.groups import ModelGroups
from shelfgap.operators.forest.learning import PER_SERIES, predict_per_series
from shelfgap.operators.forest.model_input import (
    select_model_input,
    split_cohort,
    split_train_val,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, STYLE_MODEL
from shelfgap.plans.forest import refit
from shelfgap.plans.forest.batches import BatchedRun
from shelfgap.plans.forest.diagnostics import compute_feature_importance
from shelfgap.plans.forest.job import compare_models, run_forest
from shelfgap.plans.forest.refit import refit_changed, write_results
from shelfgap.plans.forest.saved_models import save_models, score_stockouts
from shelfgap.plans.forest.steps import extract_cohort
from shelfgap.plans.forest.validation import measure_leakage, validate_on_latest_days
from shelfgap.schemas import SchemaMismatch
from shelfgap.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    crash_before_publishing,
    day,
    make_feature_row,
    group_rows,
    select_columns,
    collect_rows,
    table,
    write_table,
)

# Units sold per SKU as (Saturday, other days).
SALES_PATTERNS = {1: (10, 2), 2: (2, 10), 3: (2, 2)}


def make_synthetic_series(sku):
    """Return feature rows for 20 in-stock weeks followed by a two-week stockout."""
    saturday_units, other_units = SALES_PATTERNS[sku]
    in_stock_rows = [
        make_feature_row(sku, n, "Inv", saturday_units if n % 7 == 5 else other_units)
        for n in range(140)
    ]
    return in_stock_rows + [
        make_feature_row(sku, n, "StockOut") for n in range(140, 154)
    ]


def series(sku, *flags, **overrides):
    return [make_feature_row(sku, n, flag, **overrides) for n, flag in enumerate(flags)]


def get_expected_units(row):
    return SALES_PATTERNS[row["sku"]][row["dayofweek_nm"] != "Saturday"]


ROWS = [
    *make_synthetic_series(1),
    *make_synthetic_series(2),
    *make_synthetic_series(3),
    *series(4, "Inv", "Inv", "NotSet"),
    *series(5, "Inv", "Inv", "StockOut", style_sales=float("nan")),
    *series(6, "Inv", "StockOut"),
    make_feature_row(6, 0, "Inv"),
]


def run_forest_job(spark, base_dir, rows, target=None):
    source = write_table(base_dir / "features.parquet", "daily_features", rows)
    return run_forest(spark, source, source, target or str(base_dir / "results"))


def build_cohort(spark, rows):
    features_df = table(spark, "daily_features", rows)
    return select_cohort(features_df, features_df)


def patch_in_current_thread(monkeypatch, module, name, replacement):
    """Patch a function in this thread only, as shared test queries may run in other threads."""
    original = getattr(module, name)
    thread_id = get_ident()
    monkeypatch.setattr(
        module,
        name,
        lambda *args: (replacement if get_ident() == thread_id else original)(*args),
    )


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory):
    return run_forest_job(spark, tmp_path_factory.mktemp("forest"), ROWS)


@pytest.fixture(scope="module")
def planted_input(spark):
    return select_model_input(
        table(
            spark,
            "daily_features",
            make_synthetic_series(1)
            + make_synthetic_series(2)
            + make_synthetic_series(3),
        )
    )


def test_forests_learn_sales_pattern_per_series(full_run):
    stockouts = group_rows(collect_rows(full_run.results), "train_test_val")["Test"]
    assert len(stockouts) == 42
    assert all(row["pred"] == get_expected_units(row) for row in stockouts)
    assert all(row["probs"] == {2: 1.0} for row in stockouts if row["sku"] == 3)
    assert all(list(row["probs"]) == [2, 10] for row in stockouts if row["sku"] == 1)


def test_skipped_series_are_reported_with_their_reason(full_run):
    reasons = {
        row["product_key"]: row["status"] for row in collect_rows(full_run.skipped)
    }
    assert reasons == {
        "1-4": "no_stockout",
        "1-5": "null_feature",
        "1-6": "too_few_in_stock",
    }


def test_results_are_independent_of_row_order_duplicates_and_other_series(
    spark, full_run, tmp_path
):
    run = run_forest_job(
        spark, tmp_path, make_synthetic_series(1)[::-1] * 2, target="forest_results"
    )
    assert_same_rows(
        collect_rows(run.results), collect_rows(full_run.results.filter("sku = 1"))
    )
    assert spark.table("forest_results").count() == len(make_synthetic_series(1))


def test_style_model_trains_on_style_features(spark, tmp_path):
    def make_row(n, flag, index, units=0):
        measures = {
            "style_inventory": 1.0,
            "store_style_si": index,
            "dpt_grade_style_si": 1.0,
        }
        return make_feature_row(
            1, 7 * n, flag, units, department_inventory=None, **measures
        )

    rows = [make_row(n, "Inv", float(n % 2), 5 * (n % 2)) for n in range(40)]
    rows += [
        make_row(40, "StockOut", 1.0),
        make_row(41, "StockOut", 1.0),
        make_row(42, "StockOut", 0.0),
    ]
    source = write_table(tmp_path / "features.parquet", "daily_features", rows)
    run = run_forest(spark, source, source, str(tmp_path / "results"), STYLE_MODEL)
    assert compare_models(run.results).collect() == [
        (STYLE_MODEL.name, 1, 1, 43, 3, 10, 1.0)
    ]


def test_job_fails_on_null_units_sold(spark, tmp_path):
    with pytest.raises(
        PySparkException, match="units sold. is null for store 1, SKU 1"
    ):
        run_forest_job(
            spark,
            tmp_path,
            [*make_synthetic_series(1), make_feature_row(1, 200, "Inv", None)],
        )


def test_extract_cohort_reads_named_tables_and_filters_departments(spark):
    rows = make_synthetic_series(3) + series(
        7, "Inv", "Inv", "StockOut", department_id=8
    )
    table(spark, "daily_features", rows).createOrReplaceTempView("wide")
    spark.table("wide").drop("ooo_flag").createOrReplaceTempView("unflagged")
    assert [
        row["sku"] for row in collect_rows(extract_cohort(spark, "wide", "wide", [8]))
    ] == [7] * 3
    with pytest.raises(SchemaMismatch, match="unflagged lacks .* ooo_flag"):
        extract_cohort(spark, "wide", "unflagged")


def test_eligibility_requires_two_in_stock_days_and_one_other_day(spark):
    cases = [
        (("Inv", "Inv", "StockOut"), True),
        (("Inv", "Inv", "Inv"), False),
        (("Inv", "StockOut", "StockOut"), False),
        (("StockOut", "StockOut"), False),
        (("Inv", "Inv", None), True),
    ]
    rows = [row for sku, (flags, _) in enumerate(cases) for row in series(sku, *flags)]
    counts_df = count_flags_per_series(table(spark, "stock_flags", rows)).orderBy("sku")
    assert [row.eligible for row in counts_df.collect()] == [
        eligible for _, eligible in cases
    ]


def test_deduplication_keeps_rows_that_differ_only_in_null_position(spark):
    rows = [
        make_feature_row(1, 0, "Inv", **{name: 5.0})
        for name in ("class_inventory", "class_sales")
    ]
    assert (
        deduplicate_feature_rows(table(spark, "daily_features", rows * 2), []).count()
        == 2
    )


def test_split_holds_out_ten_percent_of_in_stock_rows(spark):
    rows = [row for n in (2, 10, 11, 30) for row in series(n, *["Inv"] * n)]
    split_df = split_train_val(select_model_input(table(spark, "daily_features", rows)))
    val_counts_df = split_df.filter("train_test_val = 'Val'").groupBy("sku").count()
    assert dict(val_counts_df.collect()) == {2: 1, 10: 1, 11: 2, 30: 3}


@pytest.mark.parametrize("max_train_rows", [20_000, 10])
def test_holdout_labels_do_not_affect_predictions(spark, monkeypatch, max_train_rows):
    monkeypatch.setattr(
        "shelfgap.operators.forest.groups.CHUNK_ROWS", max_train_rows // 5
    )
    spec = replace(DEPARTMENT_MODEL, max_train_rows=max_train_rows)

    def get_predictions(holdout_units):
        sales = [n * n % 4 for n in range(45)] + [holdout_units] * 5
        features = [
            make_feature_row(1, n, "Inv", units, style_sales=n % 9)
            for n, units in enumerate(sales)
        ]
        features = table(
            spark, "daily_features", [*features, make_feature_row(1, 50, "StockOut")]
        )
        result = collect_rows(
            validate_on_latest_days(select_model_input(features), spec)
        )
        return select_columns(result, "post_date", "pred", "max_prob")

    baseline = get_predictions(0)
    assert len(baseline) == 5
    assert_same_rows(baseline, get_predictions(77))


def test_leakage_check_detects_target_leakage(spark):
    # This is the only SKU in its style, so style_sales leaks the label.
    in_stock_rows = [
        make_feature_row(1, 7 * n, "Inv", n % 3, style_sales=n % 3) for n in range(90)
    ]
    features_df = table(
        spark, "daily_features", [*in_stock_rows, make_feature_row(1, 1, "StockOut")]
    )
    split_df = split_train_val(select_model_input(features_df, carry=["department_id"]))
    (result,) = measure_leakage(split_df).collect()
    assert (result.n_val, result.accuracy, result.blind_units) == (9, 1, 0)
    assert result.predicted_units == result.units_sold > 0


def test_training_sample_is_capped_at_max_train_rows(planted_input):
    train_df = planted_input.filter(is_flagged_in_stock()).filter(
        f"sku < 3 OR post_date < '{day(20)}'"
    )
    groups = ModelGroups(
        PER_SERIES, replace(DEPARTMENT_MODEL, max_train_rows=30), train_df
    )
    sample_counts_df = groups.draw(train_df).filter("drawn").groupBy("sku").count()
    assert dict(sample_counts_df.collect()) == {1: 30, 2: 30, 3: 20}


def test_all_chunks_of_long_series_are_scored_by_same_forest(spark, monkeypatch):
    features = [
        make_feature_row(1, n, "Inv", n % 3 if n < 170 else n) for n in range(200)
    ]
    features = select_model_input(table(spark, "daily_features", features))
    spec = replace(DEPARTMENT_MODEL, max_train_rows=25)
    unchunked_rows = collect_rows(predict_per_series(features, features, spec))
    monkeypatch.setattr("shelfgap.operators.forest.groups.CHUNK_ROWS", 20)
    chunked_rows = collect_rows(predict_per_series(features, features, spec))

    assert_same_rows(chunked_rows, unchunked_rows)
    assert [row["labels"] for row in chunked_rows] == [
        [0, 1, 2, *range(170, 200)]
    ] * 200
    for first, *rest in group_rows(chunked_rows, "dayofweek_nm").values():
        assert sum(first["chances"]) == pytest.approx(1)
        assert all(row["chances"] == first["chances"] for row in rest)


def test_multi_chunk_series_is_fitted_once(spark, monkeypatch, tmp_path):
    # A sentinel inventory value distinguishes these fits from those of queries in other threads.
    features = [make_feature_row(1, n, "Inv", n % 3) for n in range(100)] + series(
        2, *["Inv"] * 7
    )
    features = [row | {"department_inventory": -0.375} for row in features]
    features = select_model_input(table(spark, "daily_features", features))
    unchunked_rows = collect_rows(
        predict_per_series(features, features, DEPARTMENT_MODEL, depths=(0, 2))
    )
    original_grow = tasks.grow
    fit_log_path = str(tmp_path / "fits")

    def spy_on_grow(x, *args):
        if x[0, 0] == -0.375:
            with open(fit_log_path, "a") as log_file:
                print(len(x), file=log_file)
        return original_grow(x, *args)

    monkeypatch.setattr(tasks, "grow", spy_on_grow)
    monkeypatch.setattr("shelfgap.operators.forest.groups.CHUNK_ROWS", 20)
    chunked_rows = collect_rows(
        predict_per_series(features, features, DEPARTMENT_MODEL, depths=(0, 2))
    )
    assert_same_rows(chunked_rows, unchunked_rows)
    assert sorted(map(int, (tmp_path / "fits").read_text().split())) == [7, 100]


def test_skew_handling_stages_only_skewed_series(spark, monkeypatch):
    n_skewed_rows = ranking.MAX_WINDOW_ROWS + 1
    rows = ROWS + [
        make_feature_row(9, n, "Inv" if n % 9 else "StockOut")
        for n in range(n_skewed_rows)
    ]
    cohort_df = table(spark, "daily_features", rows)
    staged_counts = {}
    original_stage = ranking.stage

    def spy_on_stage(df, purpose):
        staged_df = original_stage(df, purpose)
        staged_counts[purpose] = dict(
            staged_df.groupBy("product_key").count().collect()
        )
        return staged_df

    patch_in_current_thread(monkeypatch, ranking, "stage", spy_on_stage)
    skew_handled_rows = collect_rows(split_cohort(cohort_df))
    assert staged_counts == {"hot-groups": {"1-9": 1}, "slices": {"1-9": n_skewed_rows}}
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", n_skewed_rows)
    assert_same_rows(skew_handled_rows, collect_rows(split_cohort(cohort_df)))


def test_skew_handling_does_not_change_results(spark, full_run, monkeypatch, tmp_path):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 200)
    monkeypatch.setattr("shelfgap.operators.forest.groups.CHUNK_ROWS", 10)
    skewed_run = run_forest_job(spark, tmp_path, ROWS + make_synthetic_series(2))
    assert_same_rows(collect_rows(skewed_run.results), collect_rows(full_run.results))


def test_importance_ranks_predictive_feature_first_for_long_series(planted_input):
    spec = replace(DEPARTMENT_MODEL, max_train_rows=50)
    importance_df = compute_feature_importance(
        split_train_val(planted_input, spec), spec
    )
    top_features = {
        row.product_key: row for row in importance_df.filter("position = 1").collect()
    }
    assert top_features["1-1"].feature == top_features["1-2"].feature == "saturday"
    assert top_features["1-3"].importance == 0


@pytest.mark.parametrize("settings", [{}, {"max_train_rows": 10, "n_trees": 6}])
def test_model_save_and_load_preserves_predictions(planted_input, tmp_path, settings):
    spec = replace(DEPARTMENT_MODEL, **settings)
    path = str(tmp_path / "models")
    train_df = planted_input.filter(is_flagged_in_stock())
    test_df = planted_input.filter(is_flagged_stockout())
    save_models(train_df, path, spec)
    actual = collect_rows(score_stockouts(test_df, path, spec))
    assert len(actual) == 42 and {row["n_train"] for row in actual} == {140}
    columns = ("product_key", "post_date", "pred", "max_prob")
    expected = collect_rows(predict_per_series(train_df, test_df, spec))
    assert_same_rows(
        select_columns(actual, *columns), select_columns(expected, *columns)
    )
    with pytest.raises(PySparkException, match="do not use the features"):
        score_stockouts(
            test_df, path, replace(spec, measures=spec.measures[::-1])
        ).collect()


def test_batched_run_resumes_after_crash_without_refitting(
    spark, full_run, tmp_path, monkeypatch
):
    initial_run = BatchedRun(spark, str(tmp_path))
    initial_run.plan(build_cohort(spark, ROWS), batch_size=2)
    assert initial_run.resume(max_batches=1) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_publishing(patch, initial_run.results.path)
        initial_run.resume()

    restarted_run = BatchedRun(spark, str(tmp_path))
    assert restarted_run.results.read().select("product_key").distinct().count() == 2
    assert (restarted_run.resume(), restarted_run.resume()) == (1, 0)
    assert_same_rows(
        collect_rows(restarted_run.results.read()), collect_rows(full_run.results)
    )
    with pytest.raises(ValueError, match="already planned"):
        restarted_run.plan(build_cohort(spark, ROWS))
    with pytest.raises(ValueError, match="planned for"):
        BatchedRun(spark, str(tmp_path), STYLE_MODEL).resume()


def test_batch_plan_deduplicates_before_pruning_unused_columns(spark, tmp_path):
    rows = series(1, "Inv", "Inv", "StockOut") * 2 + [
        make_feature_row(1, 0, "Inv", class_sales=8.0)
    ]
    run = BatchedRun(spark, str(tmp_path))
    run.plan(table(spark, "daily_features", rows))
    run.resume()
    assert "class_sales" not in run.inputs.read().columns
    assert run.summary().first().n_rows == 4


def test_refit_adds_replaces_removes_and_keeps_series(spark, tmp_path, monkeypatch):
    path, since = str(tmp_path / "results"), day(10)
    initial_rows = [
        row for sku in (1, 2, 3) for row in series(sku, "Inv", "Inv", "StockOut")
    ]
    initial_rows += series(4, "Inv", "Inv") + series(5, "Inv", "Inv", "NotSet")
    for sku in (6, 7):
        initial_rows += series(
            sku, "Inv", "Inv", "StockOut", store_num=sku, product_key=f"{sku}-{sku}"
        )
    new_rows = [
        make_feature_row(2, 10, "Inv", 3),
        make_feature_row(3, 10, "Inv", style_sales=None),
        make_feature_row(4, 10, "StockOut"),
        make_feature_row(
            7, 10, "Inv", style_sales=None, store_num=7, product_key="7-7"
        ),
    ]
    write_results(build_cohort(spark, initial_rows), path)
    cohort_df = build_cohort(spark, initial_rows + new_rows)
    processed_skus = set()

    def spy_on_split_cohort(df, *args):
        processed_skus.update(row.sku for row in df.collect())
        return split_cohort(df, *args)

    patch_in_current_thread(monkeypatch, refit, "split_cohort", spy_on_split_cohort)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_publishing(patch, f"{path}_series")
        refit_changed(cohort_df, path, since)
    actions = dict(refit_changed(cohort_df, path, since).collect())
    expected = {"1-1": "kept", "1-2": "refitted", "1-3": "removed", "1-4": "added"}
    assert actions == expected | {"6-6": "kept", "7-7": "removed"}
    assert processed_skus == {2, 3, 4, 7}

    stored_rows = collect_rows(read_table(spark, path))
    row_counts = {
        sku: len(rows) for sku, rows in group_rows(stored_rows, "sku").items()
    }
    assert row_counts == {1: 3, 2: 4, 4: 3, 6: 3}
    assert len(list(tmp_path.glob("results/*/store_num=6"))) == 1
    refit_changed(cohort_df, path, since)
    assert_same_rows(collect_rows(read_table(spark, path)), stored_rows)
