"""Check model, bootstrap and sketch queries against brute-force results or holdout data."""

from collections import Counter
from datetime import date
from itertools import product
from math import exp, fsum, isfinite, lgamma, log, sqrt
from statistics import fmean

import numpy as np
import pytest

from shelfgap.plans.demand.censored import estimate_rates
from shelfgap.plans.demand.pooled import estimate_pooled
from shelfgap.plans.demand.store_peers import cluster_stores
from shelfgap.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from tests.helpers import (
    assert_same_rows,
    day,
    make_feature_row,
    group_rows,
    select_columns,
    collect_rows,
    table,
)

QUERIES_USED = [
    "demand_factors",
    "censored_demand_rates",
    "pooled_demand_model",
    "store_weekday_clusters",
    "approx_stockout_reach",
    "missed_units_interval",
]
CUTOFF = date(2024, 2, 11)


def truncated_poisson_mean(lower_bound, rate):
    """Compute E[X | X >= lower_bound] for X ~ Poisson(rate) by direct summation."""
    if rate > 10 * lower_bound + 1000:
        return rate
    counts = range(lower_bound, int(max(lower_bound, rate) + 20 * sqrt(rate)) + 100)
    log_weights = [n * log(rate) - lgamma(n + 1) for n in counts]
    max_log_weight = max(log_weights)
    weights = [exp(value - max_log_weight) for value in log_weights]
    return fsum(n * weight for n, weight in zip(counts, weights)) / fsum(weights)


def assert_is_max_likelihood(rate, uncensored_sales, censored_sales):
    """Assert the MLE fixed-point condition: the rate equals the mean demand imputed from it."""
    imputed = uncensored_sales + [
        truncated_poisson_mean(units, rate) for units in censored_sales
    ]
    assert rate == pytest.approx(fmean(imputed), rel=1e-9)


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)


def test_censored_rates_maximise_the_likelihood(data):
    valid_rows = data.sql(
        "FROM daily_stock WHERE sls_ut_qn >= 0 AND inv_oh_ut_qn IS NOT NULL"
    )
    result = group_rows(data.rows("censored_demand_rates"), *SERIES_KEYS)
    for series, rows in group_rows(valid_rows, *SERIES_KEYS).items():
        uncensored = [r["sls_ut_qn"] for r in rows if r["inv_oh_ut_qn"] > 0]
        censored = [
            r["sls_ut_qn"] for r in rows if r["inv_oh_ut_qn"] <= 0 < r["sls_ut_qn"]
        ]
        if uncensored:
            (row,) = result.pop(series)
            assert (row["n_open"], row["n_sold_out"]) == (
                len(uncensored),
                len(censored),
            )
            assert row["naive_rate"] == pytest.approx(fmean(uncensored + censored))
            assert row["demand_rate"] >= row["naive_rate"]
            assert_is_max_likelihood(row["demand_rate"], uncensored, censored)
    assert not result


def test_censored_rates_with_extreme_quantities(spark):
    cases = [
        ([0], [1]),
        ([0], [1] * 3000),
        ([0], [900] * 300),
        ([0] * 50, [10**6]),
        ([10**6], [10**6, 10**6 + 500, 3]),
        ([10**8], [10**8] * 4),
        ([10**15], [10**15] * 4),
    ]
    rows = [
        {"store_num": 1, "sku": sku, "inv_oh_ut_qn": stock, "sls_ut_qn": units}
        for sku, case in enumerate(cases)
        for stock, daily_sales in zip((5, 0), case)
        for units in daily_sales
    ]
    result = estimate_rates(table(spark, "daily_stock", rows)).orderBy("sku")
    *rates, largest_rate = [row.demand_rate for row in result.collect()]
    for rate, case in zip(rates, cases):
        assert_is_max_likelihood(rate, *case)
    # The Poisson is approximately normal at this scale, so both rates exceed their sales by the
    # same number of standard deviations.
    assert (largest_rate - 1e15) / sqrt(1e15) == pytest.approx(
        (rates[-1] - 1e8) / sqrt(1e8), rel=1e-3
    )


def test_factors_match_reference_after_twenty_iterations(data):
    series_days = data.sql("""
        SELECT post_date, store_num, sku,
               max(greatest(sls_ut_qn, 0)) FILTER (ooo_flag = 'Inv') AS units
        FROM daily_features WHERE ooo_flag IN ('Inv', 'StockOut') GROUP BY ALL""")
    observed = [row for row in series_days if row["units"] is not None]
    factor_cols = {
        "sku": "sku_factor",
        "store_num": "store_factor",
        "post_date": "date_factor",
    }
    factors = {key: {row[key]: 1.0 for row in observed} for key in factor_cols}
    for _, key in product(range(20), factor_cols):
        key_a, key_b = (other for other in factor_cols if other != key)
        for value, rows in group_rows(observed, key).items():
            exposure = sum(
                factors[key_a][r[key_a]] * factors[key_b][r[key_b]] for r in rows
            )
            factors[key][value] = (
                sum(r["units"] for r in rows) / exposure if exposure else 0.0
            )

    expected = []
    for row in select_columns(
        (row for row in series_days if row["units"] is None), *SERIES_DAY_KEYS
    ):
        row_factors = {
            name: factors[key].get(row[key]) for key, name in factor_cols.items()
        }
        units = (
            None
            if None in row_factors.values()
            else float(np.prod(list(row_factors.values())))
        )
        expected.append({**row, **row_factors, "expected_units": units})
    assert_same_rows(data.rows("demand_factors"), expected)


def test_pooled_model_estimates_every_stockout_and_holdout_row(data):
    expected = data.sql(f"""
        SELECT post_date, store_num, sku, sls_ut_qn,
               if(ooo_flag = 'Inv', 'holdout', 'stockout') AS role
        FROM (SELECT DISTINCT * FROM daily_features)
        WHERE ooo_flag = 'StockOut' OR ooo_flag = 'Inv' AND post_date >= '{CUTOFF}'""")
    result = data.rows("pooled_demand_model")
    assert_same_rows(
        select_columns(result, *SERIES_DAY_KEYS, "sls_ut_qn", "role"), expected
    )
    assert all(
        isfinite(row["expected_units"]) and row["expected_units"] >= 0 for row in result
    )


def test_pooled_model_beats_mean_baseline_on_holdout(sample):
    (baseline,) = sample.sql(f"""
        SELECT avg(sls_ut_qn) AS mean FROM (SELECT DISTINCT * FROM daily_features)
        WHERE ooo_flag = 'Inv' AND post_date < '{CUTOFF}'""")
    holdout = group_rows(sample.rows("pooled_demand_model"), "role")["holdout"]
    mae = fmean(abs(row["expected_units"] - row["sls_ut_qn"]) for row in holdout)
    assert len(holdout) >= 1000
    assert mae <= 0.9 * fmean(
        abs(baseline["mean"] - row["sls_ut_qn"]) for row in holdout
    )


@pytest.mark.parametrize(
    "sales", [[], [0, 0], [4], [3, 3, 3], [0, 9, 0, 1, 0, 2, 0, 0, 7]]
)
def test_pooled_model_has_no_target_leakage_with_small_training_sets(spark, sales):
    rows = [make_feature_row(1, n, "Inv", units) for n, units in enumerate(sales)]
    rows += [
        make_feature_row(1, 21, "Inv", 50, inv_oh_ut_qn=9),
        make_feature_row(1, 21, "StockOut"),
    ]
    result = collect_rows(
        estimate_pooled(table(spark, "daily_features", rows), day(20))
    )
    (expected_units,) = {row["expected_units"] for row in result}
    assert len(result) == 2
    assert 0.99 * min(sales, default=0) <= expected_units <= max(sales, default=0)


def test_store_clusters_converge_with_low_inertia(data):
    sales = data.sql(
        "FROM ${dated_daily_stock} WHERE sls_ut_qn > 0 AND post_date IS NOT NULL"
    )
    sales_by_store = group_rows(sales, "store_num")
    result = data.rows("store_weekday_clusters")
    assert sorted(row["store_num"] for row in result) == sorted(sales_by_store)
    clusters = group_rows(result, "cluster")
    assert len(clusters) == min(4, len(sales_by_store))
    centroids = {
        name: np.mean([r["shares"] for r in rows], 0) for name, rows in clusters.items()
    }
    for row in result:
        units = Counter()
        for sale in sales_by_store[row["store_num"]]:
            units[sale["post_date"].weekday()] += sale["sls_ut_qn"]
        assert row["shares"] == pytest.approx(
            [units[n] / units.total() for n in range(7)]
        )
        assert row["cluster"] == min(
            peer["store_num"] for peer in clusters[row["cluster"]]
        )
        distances = {
            name: np.linalg.norm(row["shares"] - c) for name, c in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster"]])
        assert row["distance"] == pytest.approx(min(distances.values()))

    points = np.array([row["shares"] for row in result])
    rng = np.random.default_rng(0)
    for _ in range(200 if result else 0):
        labels = rng.permutation(len(points)) % 4
        for _ in range(10):
            means = np.array([points[labels == n].mean(0) for n in set(labels)])
            labels = np.linalg.norm(points[:, None] - means, axis=2).argmin(1)
        assert sum(row["distance"] ** 2 for row in result) <= 1.5 * compute_inertia(
            points, labels
        )


def test_stores_with_identical_weekday_profiles_share_a_cluster(spark):
    profiles = [
        (store, [1 / 3, 2 / 3] if store % 2 else [0.1, 0.9]) for store in range(1, 8)
    ]
    result = cluster_stores(
        spark.createDataFrame(profiles, "store_num long, shares array<double>")
    )
    for row in result.collect():
        assert (row.cluster, row.distance) == (2 - row.store_num % 2, pytest.approx(0))


def test_approx_distinct_counts_are_within_five_percent(data):
    exact = data.sql("""
        SELECT ['week', 'department', NULL, 'total'][grouping(department_id, week_start) + 1]
                   AS level,
               department_id, week_start, count(*) AS n_rows,
               count(DISTINCT (store_num, sku)) AS series,
               count(DISTINCT sku) AS skus, count(DISTINCT store_num) AS stores
        FROM (SELECT *, post_date - dayofweek(post_date)::INT AS week_start FROM stock_flags)
        LEFT JOIN sku_info USING (sku)
        WHERE ooo_flag = 'StockOut'
        GROUP BY ROLLUP (department_id, week_start) HAVING n_rows > 0""")
    keys = ("level", "department_id", "week_start")
    result = data.rows("approx_stockout_reach")
    assert_same_rows(
        select_columns(result, *keys, "n_rows"), select_columns(exact, *keys, "n_rows")
    )
    for actual, expected in group_rows(result + exact, *keys).values():
        for name in ("series", "skus", "stores"):
            assert actual[f"approx_{name}"] == pytest.approx(
                expected[name], rel=0.05, abs=2
            )


def test_intervals_match_reference_bootstrap(data):
    series_totals = data.sql("""
        SELECT department_id, sum(missed)::BIGINT AS total
        FROM ${store_estimate} LEFT JOIN sku_info USING (sku)
        GROUP BY department_id, store_num, sku ORDER BY total""")
    result = group_rows(data.rows("missed_units_interval"), "department_id")
    for department, rows in group_rows(series_totals, "department_id").items():
        (row,), totals = result.pop(department), np.array(
            [row["total"] for row in rows]
        )
        assert (row["n_series"], row["missed_units"]) == (len(totals), totals.sum())
        assert row["std_error"] == pytest.approx(
            totals.std() * sqrt(len(totals)), rel=0.15
        )
        bootstrap_sums = (
            np.random.default_rng(0).choice(totals, (20_000, len(totals))).sum(axis=1)
        )
        bounds = np.quantile(bootstrap_sums, [0.005, 0.05, 0.95, 0.995])
        assert bounds[0] <= row["low_units"] <= bounds[1]
        assert bounds[2] <= row["high_units"] <= bounds[3]
    assert not result
