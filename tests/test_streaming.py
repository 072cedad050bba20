"""Test streaming jobs across micro-batches: late data, duplicates and replay after a crash."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfgap.operators.cascade.panel import enrich_displays
from shelfgap.operators.forest.model_input import select_model_input
from shelfgap.plans.cascade.history import save_history
from shelfgap.plans.forest.saved_models import save_models
from shelfgap.sources.inbox import watch_csv_files, watch_parquet_files
from shelfgap.sources.tables import read_table
from shelfgap.streaming.csv_inbox import start_csv_ingest
from shelfgap.streaming.daily_rows import start_panel, start_profiles, start_upsert
from shelfgap.streaming.flag_rows import (
    STORE_GROUP,
    start_eligibility,
    start_mismatches,
    start_open_outages,
    start_weekly_rates,
)
from shelfgap.streaming.output import StreamOutput, await_all
from shelfgap.streaming.scoring import start_cascade_scoring, start_forest_scoring
from tests.helpers import (
    SCHEMAS,
    make_daily_row,
    day,
    make_feature_row,
    table,
    write_table,
)


class CrashingJob:
    """Run each micro-batch twice to simulate a crash just before the checkpoint commit."""

    def __init__(self, spark, folder, start, *table_names, **job_kwargs):
        self.output = StreamOutput(spark, str(folder / "output"))
        self._folder = folder
        self._start = start
        self._fixed = job_kwargs
        self._batch = 0
        self.streams = []
        for name in table_names:
            (folder / name).mkdir()
            self.streams.append(
                watch_parquet_files(spark, str(folder / name), SCHEMAS[name])
            )

    def deliver(self, **tables):
        for name, rows in tables.items():
            write_table(self._folder / name / f"{self._batch}.parquet", name, rows)
        self._run()
        commit_files = list(
            self._folder.glob(f"output/progress/*/commits/*{self._batch}*")
        )
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        self._run()
        self._batch += 1

    def stored(self, name, *columns):
        df = read_table(self.output.spark, self.output.path(name)).drop(
            "batch_id", STORE_GROUP
        )
        return sorted(df.select(*columns).collect())

    def appended(self, name, *columns):
        df = self.output.spark.read.parquet(self.output.path(name))
        return sorted(df.select(*columns).collect())

    def _run(self):
        await_all(self._start(*self.streams, output=self.output, **self._fixed))


def make_flag_rows(flag, *offsets):
    return [make_feature_row(1, offset, flag) for offset in offsets]


@pytest.fixture(scope="module")
def displays(spark):
    periods = [{"sku": 1, "store_num": 1, "pres_eff_date": str(day(0))}]
    presentation_df = table(spark, "presentation_dates", periods)
    return enrich_displays(presentation_df, table(spark, "sku_info", []))


def test_panel_keeps_duplicates_and_quarantines_invalid_rows(spark, tmp_path, displays):
    job = CrashingJob(spark, tmp_path, start_panel, "daily_stock", displays=displays)
    excluded_rows = [
        make_daily_row(0, 1, 1, post_date="n/a"),
        make_daily_row(0, 1, 1, sku=2),
        make_daily_row(-1, 1, 1),
    ]
    job.deliver(
        daily_stock=[make_daily_row(0, 1, 3), make_daily_row(0, 1, 3), *excluded_rows]
    )
    assert job.appended("panel", "post_date", "inv_oh_ut_qn") == [(day(0), 3)] * 2
    assert job.appended("quarantine", "sku", "reason") == [
        (1, "bad_date"),
        (2, "no_presentation"),
    ]


def test_upsert_ignores_stale_updates(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_upsert, "daily_stock")
    job.deliver(
        daily_stock=[make_daily_row(0, 5, 1, hour=5), make_daily_row(1, 5, 1, hour=5)]
    )
    bad_date_row = make_daily_row(0, 5, 9, post_date="n/a")
    job.deliver(
        daily_stock=[
            make_daily_row(0, 5, 2, hour=4),
            make_daily_row(1, 5, 0, hour=6),
            bad_date_row,
        ]
    )
    assert job.stored("latest", "post_date", "sls_ut_qn") == [(day(0), 1), (day(1), 0)]
    assert job.appended("quarantine", "post_date") == [("n/a",)]


def test_profiles_count_distinct_dates_across_batches(spark, tmp_path, displays):
    job = CrashingJob(spark, tmp_path, start_profiles, "daily_stock", displays=displays)
    job.deliver(daily_stock=[make_daily_row(0, 5, 0), make_daily_row(7, 5, 0)])
    job.deliver(daily_stock=[make_daily_row(0, 5, 3)])
    profiles = job.stored(
        "profiles", "n_rows", "stock_dates", "sale_dates", "mean_units"
    )
    assert profiles == [(3, 2, 1, 1)]
    assert not (tmp_path / "output/progress/profiles/state").exists()


def test_weekly_rates_deduplicate_series_days(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_weekly_rates, "stock_flags")
    job.deliver(stock_flags=make_flag_rows("Inv", 0, 1, 700))
    job.deliver(stock_flags=make_flag_rows("StockOut", 1, 1, 2))
    weeks = job.stored("weekly", "week_start", "n_days", "stockout_days")
    assert weeks == [(day(-1), 3, 2), (day(699), 1, 0)]


def test_late_flags_move_eligibility_earlier(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_eligibility, "stock_flags")
    job.deliver(stock_flags=make_flag_rows("Inv", 3, 9) + make_flag_rows(None, 1))
    assert job.stored("eligible", "*") == [("1-1", 2, 1, day(9))]
    job.deliver(stock_flags=make_flag_rows("Inv", 3))
    assert job.stored("eligible", "*") == [("1-1", 3, 1, day(3))]
    assert job.stored("flag_counts", "first_in_dates") == [([day(3), day(3)],)]


def test_late_in_stock_flags_shorten_then_close_outage(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_open_outages, "stock_flags")
    job.deliver(stock_flags=make_flag_rows("StockOut", *range(7)))
    assert job.stored("outages", "out_since", "out_days", "alert") == [
        (day(0), 7, True)
    ]
    job.deliver(stock_flags=make_flag_rows("Inv", 2))
    assert job.stored("outages", "out_since", "out_days", "alert") == [
        (day(3), 4, False)
    ]
    assert job.stored("open_days", "open_dates") == [(list(map(day, range(3, 7))),)]
    job.deliver(stock_flags=make_flag_rows("Inv", 6))
    assert job.stored("outages", "*") == []


@pytest.mark.parametrize(
    ("start", "state", "report", "n_reported"),
    [
        (start_open_outages, "open_days", "outages", 2),
        (start_eligibility, "flag_counts", "eligible", 1),
    ],
)
def test_batch_rewrites_only_affected_stores(
    spark, tmp_path, start, state, report, n_reported
):
    job = CrashingJob(spark, tmp_path, start, "stock_flags")
    stores = (-40, 1, 2**62)
    flags = make_flag_rows("Inv", 0) + make_flag_rows("StockOut", 1)
    job.deliver(
        stock_flags=[row | {"store_num": store} for row in flags for store in stores]
    )
    job.deliver(stock_flags=make_flag_rows("Inv", 2))
    latest_version_dir = max((tmp_path / "output" / state).glob("v*"))
    assert spark.read.parquet(str(latest_version_dir)).select(
        "store_num"
    ).collect() == [(1,)]
    assert job.stored(state, "store_num") == [(store,) for store in stores]
    assert len(job.stored(report, "*")) == n_reported


def test_mismatch_is_reported_once_regardless_of_arrival_order(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_mismatches, "daily_stock", "stock_flags")
    first_flags = make_flag_rows("Inv", 1) + make_flag_rows("StockOut", 2)
    job.deliver(
        daily_stock=[make_daily_row(0, 4, 0), make_daily_row(2, 4, 0)],
        stock_flags=first_flags,
    )
    second_flags = make_flag_rows("StockOut", 0, 2)
    job.deliver(
        daily_stock=[make_daily_row(1, 0, 0), make_daily_row(2, 0, 0)],
        stock_flags=second_flags,
    )
    kinds = ["false_stockout", "false_in_stock", "false_stockout"]
    assert job.stored("mismatches", "post_date", "kind") == list(
        zip(map(day, range(3)), kinds)
    )


def test_cascade_scores_each_stockout_row_exactly_once(spark, tmp_path, displays):
    history_path = str(tmp_path / "history")
    sales = [make_daily_row(0, 5, 2), make_daily_row(7, 5, 2)]
    save_history(table(spark, "daily_stock", sales), displays, history_path)
    job_kwargs = {"displays": displays, "history": history_path}
    job = CrashingJob(
        spark, tmp_path, start_cascade_scoring, "daily_stock", **job_kwargs
    )
    job.deliver(
        daily_stock=[
            make_daily_row(14, 0, 0),
            make_daily_row(14, 0, 0),
            make_daily_row(16, 5, 0),
        ]
    )
    job.deliver(daily_stock=[make_daily_row(1, 0, 0)])
    estimates = job.stored("estimates", "post_date", "method", "sls_ut_qn_pred")
    assert estimates == [
        (day(1), "default", 0),
        (day(14), "exact", 2),
        (day(14), "exact", 2),
    ]


def test_backlog_is_processed_in_micro_batches_with_aqe_enabled(spark, tmp_path):
    for n in range(9):
        write_table(
            tmp_path / f"inbox/{n}.parquet", "stock_flags", make_flag_rows("Inv", n)
        )
    stream = watch_parquet_files(
        spark, str(tmp_path / "inbox"), SCHEMAS["stock_flags"], 1
    )
    output = StreamOutput(spark, str(tmp_path / "output"))
    sink = output.batches("flags")

    def write_batch(batch_df, batch_id):
        # Splitting skewed join partitions requires adaptive query execution (AQE).
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        sink.append(batch_df, batch_id)

    await_all([output.each_batch(stream, "flags", write_batch)])
    assert (sink.last_batch(), sink.read().count()) == (8, 9)


def test_forest_scoring_deduplicates_redelivered_stockouts(spark, tmp_path):
    models_path = str(tmp_path / "models")
    history = [make_feature_row(1, n, "Inv", 2) for n in range(3)]
    save_models(
        select_model_input(table(spark, "daily_features", history)), models_path
    )
    job = CrashingJob(
        spark, tmp_path, start_forest_scoring, "daily_features", models=models_path
    )
    job.deliver(daily_features=make_flag_rows("StockOut", 5) + make_flag_rows("Inv", 6))
    unscorable_rows = [
        make_feature_row(1, 5, "StockOut", style_sales=None),
        make_feature_row(2, 5, "StockOut"),
    ]
    job.deliver(daily_features=make_flag_rows("StockOut", 5) + unscorable_rows)
    expected = [("no_model", None), ("null_feature", None), ("scored", 2)]
    assert job.stored("scores", "status", "pred") == expected


def test_each_csv_file_is_loaded_once(spark, tmp_path):
    job = CrashingJob(spark, tmp_path, start_csv_ingest)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job.streams.append(watch_csv_files(spark, str(inbox)))
    # Synthetic input files; the first ends with a truncated line.
    (inbox / "day 1.csv").write_text(
        "POST_DATE,,,,,,,\n2023/1/2,1,2,,,,,3\n\n2023/1/2,1\n"
    )
    job.deliver()
    (inbox / "day 2.csv").write_text("2023/1/3,1,2,,,,,4\n2023/1/4,1,2,,,,,-1\n")
    job.deliver()
    assert job.stored("ledger", "*") == [
        ("day 1.csv", 4, 1, 2, 1, day(0), day(0), 3),
        ("day 2.csv", 2, 2, 0, 0, day(1), day(2), 3),
    ]
    assert job.stored("daily", "sls_ut_qn") == [(-1,), (3,), (4,)]
    assert job.stored("quarantine", "*") == [("day 1.csv", "2023/1/2,1", "bad_shape")]


def test_query_failure_stops_all_queries_in_job(spark, tmp_path, displays):
    write_table(
        tmp_path / "inbox/0.parquet", "daily_stock", [make_daily_row(0, 1, None)]
    )
    stream = watch_parquet_files(spark, str(tmp_path / "inbox"), SCHEMAS["daily_stock"])
    queries = start_panel(
        stream, displays, StreamOutput(spark, str(tmp_path / "output"), "1 second")
    )
    with pytest.raises(StreamingQueryException, match="units sold. is null"):
        await_all(queries)
    assert not any(query.isActive for query in queries)
