"""Tests that check each model query against a brute-force result from the cohort or estimate."""

from collections import Counter
from datetime import date
from math import ceil, isfinite
from statistics import fmean

import numpy as np
import pytest

from shelfgap.catalog import QUERIES
from shelfgap.functions.dates import WEEKDAYS
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, STYLE_MODEL
from shelfgap.schemas import DAILY_FEATURES, SERIES_KEYS, SERIES_DAY_KEYS
from tests.helpers import assert_same_rows, group_rows, select_columns

QUERIES_USED = [
    "model_input_split",
    *(name for name in QUERIES if "forest" in name),
    "estimator_comparison",
    "unconstrained_demand_panel",
]
CUTOFF = date(2024, 2, 11)
MODELLED_COHORT_SQL = """
    SELECT * FROM ${cohort_extract}
    SEMI JOIN (FROM ${series_screening} WHERE status = 'modelled') USING (product_key)"""


@pytest.fixture(scope="module")
def cohort(data):
    return data.sql(MODELLED_COHORT_SQL)


@pytest.fixture(scope="module")
def estimate(data):
    return data.rows("forest_estimate")


def query_cohort_before(data, cutoff):
    ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE post_date < '{cutoff}')"
        for name in ("daily_features", "stock_flags")
    )
    return data.sql(f"WITH {ctes} {MODELLED_COHORT_SQL}")


def filter_by_split(rows, *splits):
    return [row for row in rows if row["train_test_val"] in splits]


def filter_by_flag(rows, flag):
    return [row for row in rows if row["ooo_flag"] == flag]


def get_units_sold(rows):
    return [row["sls_ut_qn"] for row in rows]


def n_hits(rows):
    return sum(row["pred"] == row["sls_ut_qn"] for row in rows)


def most_common_label(labels):
    return min(Counter(labels).items(), key=lambda pair: (-pair[1], pair[0]))[0]


def compute_result_counts(rows):
    missed_units = [row["pred"] for row in filter_by_split(rows, "Test")]
    return {
        "n_rows": len(rows),
        "n_test": len(missed_units),
        "missed_units": sum(missed_units),
    }


def max_prediction_per_day(rows):
    return {
        day: max(r["pred"] for r in day_rows)
        for day, day_rows in group_rows(rows, "post_date").items()
    }


def val_rows_by_department(estimate):
    departments = {}
    for rows in group_rows(estimate, "product_key").values():
        department = min(row["department_id"] for row in rows)
        departments.setdefault(department, []).extend(filter_by_split(rows, "Val"))
    return departments


def test_estimate_preserves_modelled_cohort(data, estimate, cohort):
    columns = set(data.result("forest_estimate").schema.names) & set(
        DAILY_FEATURES.names
    )
    assert len(columns) == 29
    assert_same_rows(
        select_columns(estimate, *columns), select_columns(cohort, *columns)
    )


def test_estimate_splits_and_scores_each_series(estimate):
    for rows in group_rows(estimate, "product_key").values():
        n_val = ceil(len(filter_by_flag(rows, "Inv")) / 10)
        assert (
            {row["n_val"] for row in rows}
            == {n_val}
            == {len(filter_by_split(rows, "Val"))}
        )
        assert filter_by_split(rows, "Train", "Val") == filter_by_flag(rows, "Inv")
        assert filter_by_split(rows, "Test") == filter_by_flag(rows, "StockOut")
        labels = sorted(set(get_units_sold(filter_by_split(rows, "Train"))))
        for row in filter_by_split(rows, "Test"):
            probs = row["probs"]
            assert list(probs) == labels and sum(probs.values()) == pytest.approx(1)
            assert row["pred"] == max(labels, key=probs.get)
            assert row["max_prob"] == max(probs.values())
        for row in filter_by_split(rows, "Train", "Val", None):
            assert row["probs"] is None and row["max_prob"] is None
            assert row["pred"] in (
                labels if row["train_test_val"] == "Val" else get_units_sold([row])
            )


def test_estimate_metrics_are_computed_on_validation_rows(estimate):
    for rows in group_rows(estimate, "product_key").values():
        val_rows = filter_by_split(rows, "Val")
        actual, predicted = Counter(get_units_sold(val_rows)), Counter(
            row["pred"] for row in val_rows
        )
        true_positives = Counter(
            row["pred"] for row in val_rows if row["pred"] == row["sls_ut_qn"]
        )
        accuracy = n_hits(val_rows) / len(val_rows)
        chance_agreement = (
            sum(actual[label] * predicted[label] for label in actual)
            / len(val_rows) ** 2
        )
        kappa = (
            1
            if chance_agreement == 1
            else (accuracy - chance_agreement) / (1 - chance_agreement)
        )
        f1 = fmean(
            2 * true_positives[label] / n for label, n in (actual + predicted).items()
        )
        (metrics,) = {(row["accuracy"], row["kappa"], row["f1_macro"]) for row in rows}
        assert metrics == pytest.approx((accuracy, kappa, f1))


def test_model_input_matches_estimate_features_and_split(data, cohort, estimate):
    model_input = data.rows("model_input_split")
    passthrough_columns = (
        "product_key",
        "post_date",
        "ooo_flag",
        *DEPARTMENT_MODEL.measures,
    )
    expected = [
        {
            **{name: row[name] for name in passthrough_columns},
            **{name.lower(): int(row["dayofweek_nm"] == name) for name in WEEKDAYS},
            "decoded_weekday": (
                row["dayofweek_nm"] if row["dayofweek_nm"] in WEEKDAYS else "Friday"
            ),
        }
        for row in cohort
    ]
    assert_same_rows(
        select_columns(
            model_input,
            *passthrough_columns,
            *DEPARTMENT_MODEL.features,
            "decoded_weekday",
        ),
        expected,
    )
    split_columns = ("product_key", "post_date", "label", "train_test_val", "n_val")
    labelled = [{**row, "label": row["sls_ut_qn"]} for row in estimate]
    assert_same_rows(
        select_columns(model_input, *split_columns),
        select_columns(labelled, *split_columns),
    )


def test_class_probabilities_match_estimate_in_long_format(data, estimate):
    expected = [
        {
            "product_key": row["product_key"],
            "post_date": row["post_date"],
            "class_index": index,
            "units": label,
            "probability": probability,
            "at_least": sum(
                p for other_label, p in row["probs"].items() if other_label >= label
            ),
            "is_pred": label == row["pred"],
        }
        for row in filter_by_split(estimate, "Test")
        for index, (label, probability) in enumerate(sorted(row["probs"].items()))
    ]
    assert_same_rows(data.rows("forest_class_probabilities"), expected)


def test_appended_runs_are_summarized_by_model(data, estimate):
    by_model = group_rows(data.rows("forest_results_append"), "model")
    assert set(by_model) == (
        {DEPARTMENT_MODEL.name, STYLE_MODEL.name} if estimate else set()
    )
    expected = [
        {
            "model": DEPARTMENT_MODEL.name,
            "department_id": department,
            "n_series": len(group_rows(rows, "product_key")),
            **compute_result_counts(rows),
            "val_accuracy": (
                n_hits(val_rows) / len(val_rows)
                if (val_rows := filter_by_split(rows, "Val"))
                else None
            ),
        }
        for department, rows in group_rows(estimate, "department_id").items()
    ]
    assert_same_rows(by_model[DEPARTMENT_MODEL.name], expected)


def test_style_model_screens_series_by_its_own_measures(data):
    completeness_predicate = " AND ".join(
        f"coalesce(isfinite({name}), false)" for name in STYLE_MODEL.measures
    )
    expected = data.sql(f"""
        SELECT department_id, count(DISTINCT product_key) AS n_series, count(*) AS n_rows,
               count(*) FILTER (ooo_flag = 'StockOut') AS n_test
        FROM (
            FROM ${{cohort_extract}}
            WINDOW series AS (PARTITION BY product_key)
            QUALIFY count(*) FILTER (ooo_flag = 'Inv') OVER series >= 2
                AND bool_or(ooo_flag = 'StockOut') OVER series
                AND bool_and({completeness_predicate}) FILTER (ooo_flag IN ('Inv', 'StockOut')) OVER series
        )
        GROUP BY department_id""")
    actual = group_rows(data.rows("forest_results_append"), "model")[STYLE_MODEL.name]
    assert_same_rows(
        select_columns(actual, "department_id", "n_series", "n_rows", "n_test"),
        expected,
    )


def test_resumed_run_matches_uninterrupted_run(data, estimate):
    rows_by_series = group_rows(estimate, "product_key")
    expected = [
        {
            **screening_row,
            **compute_result_counts(
                rows := rows_by_series[screening_row["product_key"]]
            ),
            "n_train": len(filter_by_split(rows, "Train")),
            "n_val": len(filter_by_split(rows, "Val")),
        }
        for screening_row in data.sql(
            "SELECT product_key, status FROM ${series_screening}"
        )
    ]
    assert_same_rows(data.rows("forest_resume"), expected)


def test_incremental_refit_matches_full_run(data, estimate):
    cutoff = date(2024, 3, 3)
    previous_keys = set(group_rows(query_cohort_before(data, cutoff), "product_key"))
    current_series = dict(group_rows(estimate, "product_key"))

    def get_expected_action(key):
        if key not in previous_keys or key not in current_series:
            return "added" if key in current_series else "removed"
        return (
            "refitted"
            if any(row["post_date"] >= cutoff for row in current_series[key])
            else "kept"
        )

    expected = [
        {
            "product_key": key,
            "action": get_expected_action(key),
            **compute_result_counts(current_series.get(key, [])),
        }
        for key in previous_keys | set(current_series)
    ]
    assert_same_rows(data.rows("forest_incremental_refit"), expected)


def test_regional_report_aggregates_estimate(data, estimate):
    keys = ("str_country", "str_state", "brand", "fiscal_week")
    expected = [
        {
            **dict(zip(keys, key_values)),
            "n_series": len(group_rows(rows, "product_key")),
            "units_sold": sum(get_units_sold(rows)),
            "stockout_rows": len(test_rows := filter_by_split(rows, "Test")),
            "missed_units": sum(row["pred"] for row in test_rows),
            "expected_units": sum(
                (n * p for row in test_rows for n, p in row["probs"].items()), 0.0
            ),
            "mean_max_prob": (
                fmean(row["max_prob"] for row in test_rows) if test_rows else None
            ),
        }
        for key_values, rows in group_rows(estimate, *keys).items()
    ]
    assert_same_rows(data.rows("forest_missed_units_by_region"), expected)


def test_estimators_are_compared_per_day(data, estimate):
    cascade = data.sql(
        "SELECT *, sls_ut_qn_pred AS pred FROM ${store_estimate} WHERE is_out"
    )
    grouped_estimates = [
        group_rows(rows, *SERIES_KEYS)
        for rows in (cascade, filter_by_split(estimate, "Test"))
    ]
    expected = []
    for series_key in {*grouped_estimates[0], *grouped_estimates[1]}:
        cascade_preds, forest_preds = (
            max_prediction_per_day(groups[series_key]) for groups in grouped_estimates
        )
        common_days = cascade_preds.keys() & forest_preds.keys()
        expected.append(
            {
                **dict(zip(SERIES_KEYS, series_key)),
                "both_days": len(common_days),
                "cascade_only_days": len(cascade_preds) - len(common_days),
                "forest_only_days": len(forest_preds) - len(common_days),
                "cascade_units": sum(cascade_preds[day] for day in common_days),
                "forest_units": sum(forest_preds[day] for day in common_days),
                "agree_days": sum(
                    cascade_preds[day] == forest_preds[day] for day in common_days
                ),
                "abs_gap": sum(
                    abs(cascade_preds[day] - forest_preds[day]) for day in common_days
                ),
            }
        )
    assert_same_rows(data.rows("estimator_comparison"), expected)


def test_demand_panel_uses_highest_priority_source(data, estimate):
    cascade = group_rows(data.sql("FROM ${store_estimate}"), "is_out")
    sources = [
        (
            "observed",
            cascade[False] + filter_by_split(estimate, "Train", "Val"),
            "sls_ut_qn",
            None,
        ),
        ("forest", filter_by_split(estimate, "Test"), "pred", "max_prob"),
        ("cascade", cascade[True], "sls_ut_qn_pred", "probability"),
    ]
    columns = (*SERIES_DAY_KEYS, "source", "demand_units", "confidence")
    expected = {}
    for source, source_rows, units_column, confidence_column in sources:
        for key, rows in group_rows(source_rows, *SERIES_DAY_KEYS).items():
            best = max(
                {(row[units_column], row.get(confidence_column)) for row in rows}
            )
            expected.setdefault(key, dict(zip(columns, (*key, source, *best))))
    assert_same_rows(data.rows("unconstrained_demand_panel"), list(expected.values()))


def test_cross_validation_stratifies_folds_and_predicts_out_of_fold(data, cohort):
    result = [
        {**row, "sls_ut_qn": row["label"]}
        for row in data.rows("forest_cross_validation")
    ]
    columns = ("product_key", "post_date", "sls_ut_qn")
    assert_same_rows(
        select_columns(result, *columns),
        select_columns(filter_by_flag(cohort, "Inv"), *columns),
    )
    for rows in group_rows(result, "product_key").values():
        folds = group_rows(rows, "fold")
        assert sorted(folds) == list(range(1, min(5, len(rows)) + 1))
        for subset in (rows, *group_rows(rows, "label").values()):
            fold_sizes = [sum(row["fold"] == fold for row in subset) for fold in folds]
            assert max(fold_sizes) - min(fold_sizes) <= 1
        for fold, held_out in folds.items():
            assert {r["pred"] for r in held_out} <= {
                r["label"] for r in rows if r["fold"] != fold
            }
        metrics = {(row["n_folds"], row["cv_accuracy"]) for row in rows}
        assert metrics == {(len(folds), n_hits(rows) / len(rows))}


def test_time_holdout_trains_on_earlier_dates_and_predicts_latest(data, cohort):
    result = group_rows(data.rows("forest_time_holdout"), "product_key")
    for key, rows in group_rows(filter_by_flag(cohort, "Inv"), "product_key").items():
        dates = sorted({row["post_date"] for row in rows})
        if len(dates) < 2:
            continue
        holdout_start = dates[-ceil(len(dates) / 10)]
        train_labels = get_units_sold(
            row for row in rows if row["post_date"] < holdout_start
        )
        baseline = {
            "n_train": len(train_labels),
            "baseline_pred": most_common_label(train_labels),
        }
        expected = [
            {"post_date": row["post_date"], "label": row["sls_ut_qn"], **baseline}
            for row in rows
            if row["post_date"] >= holdout_start
        ]
        actual = result.pop(key)
        assert_same_rows(select_columns(actual, *expected[0]), expected)
        assert all(
            r["pred"] in train_labels
            and 1 / len(set(train_labels)) <= r["max_prob"] <= 1
            for r in actual
        )
    assert not result


def test_grid_search_includes_default_params_and_picks_simplest_best_model(
    data, estimate
):
    result = group_rows(data.rows("forest_grid_search"), "department_id")
    departments = val_rows_by_department(estimate)
    assert set(result) == set(departments)
    for department, val_rows in departments.items():
        grid_results = {
            (row["max_depth"], row["split_features"]): row for row in result[department]
        }
        assert len(result[department]) == len(grid_results) == 6
        assert grid_results[0, 3]["n_hits"] == n_hits(val_rows)
        best_params = min(
            grid_results, key=lambda p: (-grid_results[p]["n_hits"], p[0] or 99, p[1])
        )
        for params, row in grid_results.items():
            assert (row["n_series"], row["n_val"]) == (
                len(group_rows(val_rows, "product_key")),
                len(val_rows),
            )
            assert (row["accuracy"], row["is_best"]) == (
                row["n_hits"] / len(val_rows),
                params == best_params,
            )


def test_leakage_check_uses_estimate_validation_rows(data, estimate):
    expected = [
        {
            "department_id": department,
            "n_val": len(val_rows),
            "units_sold": sum(get_units_sold(val_rows)),
            "predicted_units": sum(row["pred"] for row in val_rows),
            "accuracy": n_hits(val_rows) / len(val_rows),
        }
        for department, val_rows in val_rows_by_department(estimate).items()
    ]
    actual = data.result("forest_leakage_check").drop_columns(
        ["blind_units", "blind_accuracy"]
    )
    assert_same_rows(actual.to_pylist(), expected)


def test_feature_importance_is_normalized_and_ranked(data):
    result = group_rows(data.rows("forest_feature_importance"), "product_key")
    inputs = group_rows(data.rows("model_input_split"), "product_key")
    assert set(result) == set(inputs)
    for key, rows in result.items():
        ranked = sorted(rows, key=lambda row: (-row["importance"], row["feature"]))
        assert [row["position"] for row in ranked] == list(range(1, 11))
        n_labels = len({row["label"] for row in filter_by_split(inputs[key], "Train")})
        assert sum(row["importance"] for row in rows) == pytest.approx(
            int(n_labels > 1)
        )
        for row in rows:
            values = {
                input_row[row["feature"]]
                for input_row in filter_by_flag(inputs[key], "Inv")
            }
            assert row["varies"] == (len(values) > 1)
            assert row["importance"] >= 0 if row["varies"] else row["importance"] == 0


def test_calibration_bins_cover_validation_rows(data, estimate):
    bins = data.rows("forest_calibration")
    val_rows = filter_by_split(estimate, "Val")
    assert sorted(row["bin"] for row in bins) == list(range(10))
    assert (
        {row["total_val"] for row in bins}
        == {sum(row["n_rows"] for row in bins)}
        == {len(val_rows)}
    )
    assert sum(row["n_hits"] for row in bins) == n_hits(val_rows)
    for row in bins:
        if row["n_rows"]:
            assert min(int(row["mean_confidence"] * 10), 9) == row["bin"]
            assert row["hit_rate"] == row["n_hits"] / row["n_rows"]
        else:
            assert row["hit_rate"] is None and row["mean_confidence"] is None


def test_quality_report_aggregates_validation_rows(data, estimate):
    groups = {
        **val_rows_by_department(estimate),
        None: filter_by_split(estimate, "Val"),
    }
    expected = [
        {
            "department_id": department,
            "n_series": len(group_rows(val_rows, "product_key")),
            "n_val": len(val_rows),
            "thin_series": sum(row["n_val"] == 1 for row in val_rows),
            "accuracy": n_hits(val_rows) / len(val_rows),
            "mae": fmean(abs(row["pred"] - row["sls_ut_qn"]) for row in val_rows),
        }
        for department, val_rows in groups.items()
        if val_rows
    ]
    report = data.result("forest_quality_report").drop_columns("sale_auc")
    assert_same_rows(report.to_pylist(), expected)


def test_saved_models_score_stockouts_on_or_after_cutoff(data, cohort):
    train_rows = (
        row for row in filter_by_flag(cohort, "Inv") if row["post_date"] < CUTOFF
    )
    train_by_series = group_rows(train_rows, "product_key")
    result = data.rows("forest_store_and_score")
    stockouts = [
        row for row in filter_by_flag(cohort, "StockOut") if row["post_date"] >= CUTOFF
    ]
    columns = ("product_key", "post_date")
    assert_same_rows(
        select_columns(result, *columns), select_columns(stockouts, *columns)
    )
    for row in result:
        train_labels = get_units_sold(train_by_series[row["product_key"]])
        assert (row["status"], row["n_train"]) == (
            "scored" if train_labels else "no_model",
            len(train_labels),
        )
        assert row["pred"] in (train_labels or [None])
        assert (
            1 / len(set(train_labels)) <= row["max_prob"] <= 1
            if train_labels
            else row["max_prob"] is None
        )


def test_stream_scores_each_distinct_stockout_once(data):
    train_by_series = group_rows(
        filter_by_flag(query_cohort_before(data, CUTOFF), "Inv"), "product_key"
    )

    def get_expected_status(row):
        measures = [row[name] for name in DEPARTMENT_MODEL.measures]
        if not train_by_series[row["product_key"]]:
            return "no_model"
        return (
            "scored"
            if None not in measures and all(map(isfinite, measures))
            else "null_feature"
        )

    streamed_rows = data.sql(
        f"SELECT DISTINCT * FROM daily_features WHERE post_date >= '{CUTOFF}'"
    )
    expected = [
        {**row, "status": get_expected_status(row)}
        for row in filter_by_flag(streamed_rows, "StockOut")
    ]
    result = data.rows("stream_forest_scoring")
    columns = (*SERIES_DAY_KEYS, "product_key", "status")
    assert_same_rows(
        select_columns(result, *columns), select_columns(expected, *columns)
    )
    for row in result:
        if row["status"] == "scored":
            assert (
                row["pred"] in get_units_sold(train_by_series[row["product_key"]])
                and 0 < row["max_prob"] <= 1
            )
        else:
            assert row["pred"] is None and row["max_prob"] is None


def test_validation_accuracy_meets_majority_class_baseline_within_tolerance(sample):
    n_correct = n_baseline_correct = total = 0
    for rows in group_rows(sample.rows("forest_estimate"), "product_key").values():
        val_rows = filter_by_split(rows, "Val")
        n_correct = n_correct + n_hits(val_rows)
        total = total + len(val_rows)
        n_baseline_correct += get_units_sold(val_rows).count(
            most_common_label(get_units_sold(filter_by_split(rows, "Train")))
        )
    assert total >= 1000 and n_correct / total >= n_baseline_correct / total - 0.03


def test_cv_accuracy_meets_majority_class_baseline_within_tolerance(sample):
    result = sample.rows("forest_cross_validation")
    n_baseline_correct = 0
    for rows in group_rows(result, "product_key").values():
        for fold, held_out in group_rows(rows, "fold").items():
            baseline_pred = most_common_label(
                row["label"] for row in rows if row["fold"] != fold
            )
            n_baseline_correct += sum(row["label"] == baseline_pred for row in held_out)
    assert (
        fmean(row["pred"] == row["label"] for row in result)
        >= n_baseline_correct / len(result) - 0.03
    )


def test_every_export_stockout_is_scored_or_has_skip_reason(data):
    expected = data.sql("""
        SELECT post_date, store_num, sku, days.department_id, division_id, color_id, size_id,
               count(*) FILTER (ooo_flag = 'Inv') OVER series AS n_inv,
               list(DISTINCT sls_ut_qn) FILTER (ooo_flag = 'Inv') OVER series AS labels,
               CASE WHEN NOT coalesce(days.department_id BETWEEN 1 AND 5, false)
                        THEN 'other_department'
                    WHEN n_inv < 2 THEN 'too_few_in_stock'
                    WHEN bool_or(department_inventory + style_sales + dpt_grade_class_si IS NULL)
                        OVER series THEN 'null_feature'
                    ELSE 'scored' END AS status,
               if(status = 'scored', n_inv - (n_inv + 9) // 10, NULL) AS n_train
        FROM ${feature_table_build} days LEFT JOIN sku_info USING (sku)
        WHERE ooo_flag IS NOT NULL
        WINDOW series AS (PARTITION BY product_key)
        QUALIFY ooo_flag = 'StockOut'""")
    actual = data.rows("forest_from_daily_export")
    id_columns = ("department_id", "division_id", "color_id", "size_id")
    columns = (*SERIES_DAY_KEYS, *id_columns, "status", "n_train")
    assert_same_rows(
        select_columns(actual, *columns), select_columns(expected, *columns)
    )
    expected_by_series = group_rows(expected, *SERIES_KEYS)
    for row in actual:
        labels = expected_by_series[row["store_num"], row["sku"]][0]["labels"]
        if row["status"] == "scored":
            assert row["pred"] in labels and 0 <= row["accuracy"] <= 1
            assert 1 / len(labels) - 1e-9 <= row["max_prob"] <= 1 + 1e-9
        else:
            assert row["pred"] is row["max_prob"] is row["accuracy"] is None


def test_high_confidence_predictions_are_more_accurate(sample):
    def compute_accuracy(bins):
        rows = [row for row in sample.rows("forest_calibration") if row["bin"] in bins]
        return sum(row["n_hits"] for row in rows) / sum(row["n_rows"] for row in rows)

    assert compute_accuracy(range(7, 10)) > compute_accuracy(range(5))


def test_sale_auc_exceeds_per_series_constant_baseline(sample):
    scores = {True: [], False: []}
    for rows in group_rows(sample.rows("forest_estimate"), "product_key").values():
        positive_rate = fmean(
            n > 0 for n in get_units_sold(filter_by_split(rows, "Train"))
        )
        for n in get_units_sold(filter_by_split(rows, "Val")):
            scores[n > 0].append(positive_rate)
    baseline_auc = (
        np.sign(np.subtract.outer(scores[True], scores[False])).mean() + 1
    ) / 2
    (overall,) = group_rows(sample.rows("forest_quality_report"), "department_id")[None]
    assert overall["sale_auc"] > baseline_auc


def test_validation_split_is_not_biased_by_date_or_label(sample):
    rows = filter_by_split(sample.rows("model_input_split"), "Train", "Val")
    for predicate in (
        lambda row: row["label"] > 0,
        lambda row: row["post_date"].year == 2024,
    ):
        assert fmean(map(predicate, filter_by_split(rows, "Val"))) == pytest.approx(
            fmean(map(predicate, rows)), abs=0.04
        )
