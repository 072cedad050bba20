"""Tests column functions and generic operators against known results."""

import random
from datetime import date, timedelta
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfgap.functions import day_sets
from shelfgap.functions.dates import display_date, posting_date
from shelfgap.operators.clustering import k_means
from shelfgap.operators.delivery import parse_lines
from shelfgap.operators.metrics import area_under_roc, classification_metrics
from shelfgap.operators.ranking import running_totals
from shelfgap.plans.demand import censored
from shelfgap.session import temporary_settings
from tests.awkward_tables import INVALID_DATES
from tests.helpers import make_daily_row, group_rows, collect_rows, table


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_posting_dates_are_parsed_strictly(spark):
    valid_dates = {"2024/01/05": date(2024, 1, 5), "2024/2/29": date(2024, 2, 29)}
    assert apply(spark, posting_date, valid_dates) == list(valid_dates.values())
    assert set(
        apply(spark, posting_date, [*INVALID_DATES, "2023/2/29", "0000/1/1", None])
    ) == {None}


def test_display_date_parses_three_default_formats(spark):
    texts = ["2024-1-05", "2024/01/5", "1/5/2024"]
    assert set(apply(spark, display_date, texts)) == {date(2024, 1, 5)}
    assert set(
        apply(spark, display_date, ["2024-01/05", "13/5/2024", "1/5/24", "2024"])
    ) == {None}


def test_display_date_accepts_additional_formats(spark):
    formats = ("yyyy-MM-dd HH:mm:ss", "yyyyMMdd", "d-MMM-yyyy")
    texts = [
        "2024-01-05 00:00:00",
        "20240105",
        "5-Jan-2024",
        "1/5/2024",
        "20240230",
        "TBD",
    ]
    actual = apply(spark, lambda text: display_date(text, formats), texts)
    assert actual == [date(2024, 1, 5)] * 4 + [None] * 2


def test_k_means_cost_matches_brute_force_optimum(spark):
    points = np.random.default_rng(0).random((8, 3))

    def compute_inertia(labels):
        clusters = (points[np.equal(labels, n)] for n in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        compute_inertia((0, *rest)) for rest in product(range(4), repeat=7)
    )
    clustered_df = k_means(
        spark.createDataFrame(pa.table({"point": points.tolist()})), 4
    )
    assert sum(row.distance**2 for row in clustered_df.collect()) == pytest.approx(
        min_inertia
    )


def test_rate_estimation_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(censored, "_MAX_STEPS", 1)
    daily_df = table(
        spark, "daily_stock", [make_daily_row(0, 5, 1), make_daily_row(1, 0, 4)]
    )
    with pytest.raises(PythonException, match="did not settle"):
        censored.estimate_rates(daily_df).collect()


def test_day_sets_round_trip_dates(spark):
    rng, start = random.Random(0), date(1970, 1, 20)
    days = [date(1970, 1, 1) + timedelta(rng.randint(-130, 130)) for _ in range(300)]
    blocks_df = (
        spark.createDataFrame([(day,) for day in days], "day date")
        .groupBy(day_sets.block_index("day").alias("block"))
        .agg(day_sets.collect("day").alias("days"))
    )
    block = F.col("block")
    since_start = day_sets.intersect(F.col("days"), day_sets.since(F.lit(start), block))
    actual = blocks_df.select(
        day_sets.to_dates(F.col("days"), block),
        day_sets.size(since_start),
        day_sets.earliest_date(since_start, block),
    ).collect()
    expected_since_start = {day for day in days if day >= start}
    assert sorted(day for row in actual for day in row[0]) == sorted(set(days))
    assert sum(row[1] for row in actual) == len(expected_since_start)
    assert min(row[2] for row in actual if row[2]) == min(expected_since_start)


def test_parse_lines_assigns_first_matching_status(spark):
    # Synthetic CSV lines, each built to trigger its expected status.
    cases = {
        "": "blank",
        "POST_DATE,SKU": "bad_shape",
        'x,1,1,a"b,,,,1': "bad_shape",
        "post_date,,,,,,,": "header",
        "2024/2/30,x,,,,,,": "bad_date",
        "2024/2/3,1.5,,,,,,": "bad_number",
        "2024/2/3,1,1,,,,,": "missing_value",
        '"2024/2/3",1.0,-2,"a, ""b""", ,"",,007': "ok",
    }
    lines_df = spark.createDataFrame([(text,) for text in cases], "line_text string")
    parsed = parse_lines(lines_df).drop("line_text").collect()
    assert [row.status for row in parsed] == list(cases.values())
    assert parsed[-1][1:] == (date(2024, 2, 3), 1, -2, 'a, "b"', " ", None, None, 7)
    assert {value for row in parsed[:-1] for value in row[1:]} == {None}


@pytest.mark.parametrize("window_rows, is_sliced", [(100, True), (1000, False)])
def test_running_totals_of_large_and_small_groups(
    spark, monkeypatch, window_rows, is_sliced
):
    monkeypatch.setattr("shelfgap.operators.ranking.MAX_WINDOW_ROWS", window_rows)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 4 + ["cold", None]), n, rng.randint(-5, 9))
        for n in range(600)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        amounts_df = spark.createDataFrame(rows, "key string, n int, amount int")
        result_df = running_totals(
            amounts_df, ["key"], [F.desc("n")], sum=F.col("amount")
        )
    assert (sum("slices" in path for path in result_df.inputFiles()) > 4) == is_sliced
    groups = group_rows(collect_rows(result_df.orderBy(F.desc("n"))), "key")
    assert sum(map(len, groups.values())) == len(rows)
    for group in groups.values():
        *prefix_sums, total = accumulate((row["amount"] for row in group), initial=0)
        assert [row["sum_before"] for row in group] == prefix_sums
        assert {row["sum_total"] for row in group} == {total}


def test_classification_metrics_match_hand_computed_values(spark):
    cases = [
        ([0, 0, 1, 2], [0, 1, 1, 1], (1 / 2, 3 / 11, 7 / 18)),
        ([0, 0], [0, 3], (1 / 2, 0, 1 / 3)),
        ([0], [1], (0, 0, 0)),
        ([1, 1], [1, 1], (1, 1, 1)),
    ]
    rows = [
        (n, *pair) for n, case in enumerate(cases) for pair in zip(case[0], case[1])
    ]
    scored_df = spark.createDataFrame(rows, "n int, actual int, predicted int")
    metrics_df = classification_metrics(scored_df, ["n"]).orderBy("n")
    result_df = metrics_df.select("accuracy", "kappa", "f1_macro")
    assert [tuple(row) for row in result_df.collect()] == [
        pytest.approx(case[2]) for case in cases
    ]


def test_area_under_roc_matches_pairwise_concordance(spark):
    rng = random.Random(0)
    rows = [
        ("mixed", score := rng.randint(0, 9), rng.random() < score / 9)
        for _ in range(200)
    ]
    schema = "key string, score int, sold boolean"
    scored_df = spark.createDataFrame([*rows, ("alone", 1, True)], schema)
    class_scores = (
        [score for _, score, sold in rows if sold == label] for label in (True, False)
    )
    expected = (np.sign(np.subtract.outer(*class_scores)).mean() + 1) / 2
    actual = dict(area_under_roc(scored_df, ["key"], "score", "sold").collect())
    assert actual == {"mixed": pytest.approx(expected), "alone": None}
