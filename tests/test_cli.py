"""End-to-end tests for each CLI command, from argument parsing to written output."""

import inspect

import pytest

from shelfgap.cli import STREAMS, main
from shelfgap.sources.csv_files import write_csv
from shelfgap.sources.tables import read_table
from tests.helpers import day, make_feature_row, write_data_dir, write_table

FEATURES = [make_feature_row(1, 7 * n, "Inv", 2) for n in range(3)] + [
    make_feature_row(1, 21, "StockOut")
]
# There are two stock-out days, because a quantity that occurs only once is an outlier, even zero.
DAILY = [
    {
        **row,
        "post_date": f"{row['post_date']:%Y/%m/%d}",
        "inv_oh_ut_qn": row["sls_ut_qn"],
    }
    for row in (*FEATURES, make_feature_row(1, 28, "StockOut"))
]
COHORT_ARGS = (
    "--features @/data/daily_features.parquet --flags @/data/stock_flags.parquet"
)


@pytest.fixture
def run(spark, tmp_path):
    """Write input tables to ``tmp_path/data``; return a CLI runner expanding @ to ``tmp_path``."""
    write_data_dir(
        tmp_path / "data",
        daily_stock=DAILY,
        sku_info=[{"sku": 1}],
        presentation_dates=[{"sku": 1, "store_num": 1, "pres_eff_date": str(day(0))}],
        daily_features=FEATURES,
        stock_flags=FEATURES,
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def column(spark, tmp_path):
    """Return a function that reads a column's sorted values from a plain or maintained table."""

    def read_column(table_dir, name):
        return sorted(
            row[name] for row in read_table(spark, str(tmp_path / table_dir)).collect()
        )

    return read_column


def test_cascade(spark, run, column, tmp_path):
    for name in ("daily_stock", "sku_info", "presentation_dates"):
        write_csv(
            spark.read.parquet(f"{tmp_path}/data/{name}.parquet"), f"{tmp_path}/{name}"
        )
    input_args = "--daily @/daily_stock --presentation @/presentation_dates"
    run(f"cascade {input_args} --skus @/sku_info --newness-days 7 --output @/out")
    assert column("out", "floorset") == ["", "", "", "Newness", "Newness"]
    with pytest.raises(SystemExit, match="lacks the required column.*style_id"):
        run(f"cascade {input_args} --skus @/daily_stock --output @/other")


def test_cascade_refresh_and_export(spark, run, column):
    run("cascade-refresh --data @/data --table @/estimate")
    run("cascade-refresh --data @/data --table @/estimate --since 2023-06-01")
    run("table @/estimate --name refreshed_estimate --export @/plain")
    assert spark.table("refreshed_estimate").count() == 5
    assert column("plain", "method") == [
        "default",
        "exact",
        "observed",
        "observed",
        "observed",
    ]
    assert column("plain", "sls_ut_qn_pred") == [0, 2, 2, 2, 2]


def test_cascade_reads_loaded_displays(run, column, tmp_path):
    (tmp_path / "1.csv").write_text(
        "STORE_NUM;SKU;PRES_DISC_DATE;PRES_EFF_DATE\n1;1;;2.1.2023\n"
    )
    run(
        "displays --files @/1.csv --options sep=; --refuse-ambiguous --table @/displays"
    )
    input_args = "--daily @/data/daily_stock.parquet --skus @/data/sku_info.parquet --format parquet"
    run(
        f"cascade {input_args} --presentation @/displays --loaded-displays --output @/out"
    )
    assert column("out", "sls_ut_qn_pred") == [0, 2, 2, 2, 2]


def test_forest_supports_per_table_formats_and_options(spark, run, tmp_path):
    features_df = spark.read.parquet(f"{tmp_path}/data/daily_features.parquet")
    features_df.write.json(
        f"{tmp_path}/wide", dateFormat="dd.MM.yyyy", ignoreNullFields=False
    )
    features_df.select("ooo_flag", "store_num", "sku").write.csv(
        f"{tmp_path}/flags", sep=";"
    )
    run(
        "forest --features @/wide --features-format json --features-options dateFormat=dd.MM.yyyy"
        " --flags @/flags --flags-format csv --flags-options sep=; header=false"
        " --flags-schema ooo_flag:string,store_num:int,sku:int"
        " --target @/out --target-format orc --target-options compression=zlib"
        " --target-partition-by department_id"
    )
    assert [row.pred for row in spark.read.orc(f"{tmp_path}/out").collect()] == [2] * 4
    assert list(tmp_path.glob("out/department_id=1/*.zlib.orc"))


def test_forest_from_export_overwrites_features_and_appends_predictions(
    spark, run, column, tmp_path
):
    graded_rows = [{**row, "dept_store_grade": "A"} for row in DAILY]
    write_table(tmp_path / "daily", "daily_stock", graded_rows)
    sku_row = dict.fromkeys(["sku", "style_id", "class_id", "department_id"], 1)
    write_table(tmp_path / "skus", "sku_info", [sku_row])
    for _ in range(2):
        run(
            "forest-from-export --daily @/daily --skus @/skus --table own_features --target @/out"
        )
    features_df = spark.table("own_features")
    assert (features_df.count(), len(features_df.columns)) == (5, 42)
    assert column("out", "pred") == [2] * 10


def test_cascade_scoring_stream(run, column, tmp_path):
    write_table(tmp_path / "inbox/first.parquet", "daily_stock", DAILY)
    run("cascade-save --data @/data --history @/history")
    run(
        "stream cascade-scoring --daily @/inbox --data @/data --history @/history --output @/out"
    )
    assert column("out/estimates", "method") == ["default", "exact"]
    with pytest.raises(SystemExit, match="needs --daily, --flags"):
        run("stream mismatches --daily @/inbox --output @/out")


def test_stream_options_match_function_signatures():
    for start_stream, options in STREAMS.values():
        assert list(inspect.signature(start_stream).parameters).index("output") == len(
            options
        )


def test_cohort_and_query(run, column):
    run(f"cohort {COHORT_ARGS} --departments 1 9 --output @/cohort")
    run("query stockout_episodes --data @/data --output @/episodes")
    assert column("cohort", "sls_ut_qn") == [0, 2, 2, 2]
    assert column("episodes", "start_date") == [day(21)]


@pytest.mark.parametrize(
    "command, results",
    [
        ("forest --target @/out", "out"),
        ("forest-batches --folder @/out", "out/results"),
        ("forest-refit --table @/out", "out"),
    ],
)
def test_forest_jobs(run, column, command, results):
    run(f"{command} {COHORT_ARGS}")
    assert column(results, "pred") == [2] * 4


def test_forest_save_and_score(run, column):
    run(f"forest-save {COHORT_ARGS} --models @/models")
    run(
        "forest-score --features @/data/daily_features.parquet --models @/models --target @/out"
    )
    assert column("out", "pred") == [2]


def test_demand_is_overwritten_on_rerun_and_partitioned_by_date(run, column, tmp_path):
    for _ in range(2):
        run("demand --data @/data --table @/demand")
    assert column("demand", "source") == [
        "cascade",
        "forest",
        "observed",
        "observed",
        "observed",
    ]
    assert list(tmp_path.glob(f"demand/*/post_date={day(21)}"))


def test_ingest_and_merge(run, column, tmp_path):
    # Synthetic CSV delivery with one correction and one malformed line.
    (tmp_path / "day.csv").write_text("2023/1/2,1,1,,,,,9\nbroken\n")
    run("ingest --files @/day.csv --table @/valid --quarantine @/bad")
    run("merge --files @/day.csv --table @/daily --daily @/data/daily_stock.parquet")
    assert (column("valid", "sls_ut_qn"), column("bad", "line_no")) == ([9], [2])
    assert column("daily", "sls_ut_qn") == [0, 0, 2, 2, 9]


def test_nightly(run, column, tmp_path):
    # Synthetic CSV delivery that restates the first stock-out day as in stock.
    (tmp_path / "day.csv").write_text(f"{day(21):%Y/%m/%d},1,1,,,,4,0\n")
    run("nightly --data @/data --files @/day.csv --delivery 20230124 --folder @/night")
    assert column("night/changes", "change_type") == ["withdrawn"]


def test_features_are_overwritten_on_rerun(run, column, tmp_path):
    write_table(
        tmp_path / "daily.parquet",
        "daily_stock",
        [*DAILY, {**DAILY[0], "post_date": "?"}],
    )
    for _ in range(2):
        run(
            "features --daily @/daily.parquet --skus @/data/sku_info.parquet --table @/features"
        )
    assert column("features", "ooo_flag") == ["Inv"] * 3 + ["StockOut"] * 2
    assert column("features_quarantine", "post_date") == ["?"]
