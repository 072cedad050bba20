"""Tests for store exports whose column order and date format are inferred from the files."""

import logging
from datetime import date

import pytest

from shelfgap.functions.dates import display_date
from shelfgap.operators.date_spellings import (
    CANDIDATE_DATE_FORMATS,
    AmbiguousDateFormatError,
    infer_formats,
)
from shelfgap.plans.ingest.displays import load_display_exports
from shelfgap.schemas import DISPLAY_DATES, SchemaMismatch
from shelfgap.session import temporary_settings
from shelfgap.sources.csv_files import read_csv_input
from shelfgap.sources.dataset import Dataset
from tests.helpers import content

HEADER = "sku,store_num,pres_eff_date,pres_disc_date\n"
JAN_2 = date(2024, 1, 2)
JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
# Synthetic exports, including deliberately malformed data.
FILES = {
    "month first.csv": f"{HEADER}1,1,01/02/2024,1/31/2024\n1,1,01/02/2024,1/31/2024\n",
    "north/day [first].csv": "PRES_DISC_DATE,Pres_Eff_Date,note,STORE_NUM,SKU\r\n"
    "31/01/2024,01/02/2024,x,2,1\r\n",
    "either.csv": f"{HEADER}1,3,01/02/2024,\n",
    "alike.csv": f"{HEADER}1,4,02/02/2024,\n",
    "named.csv": f'\N{BYTE ORDER MARK}{HEADER}1,5,"Jan 31, 2024","Feb 30, 2024"\n2,5,TBD,\n',
    "outvoted.csv": f"\n{HEADER}1,6,2024.01.31,2024.2.1\n2,6,2024-01-31T00:00:00,\n",
    "undated.csv": f"{HEADER}1,7,,\n",
    "no rows.csv": HEADER,
    "no lines.csv": "",
}


@pytest.fixture
def exports(tmp_path):
    for name, text in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    return tmp_path / "in"


def infer_date_formats(spark, *date_strings, named=()):
    df = spark.createDataFrame([(text,) for text in date_strings], "start string")
    return set(infer_formats(df, ["start"], named))


def test_infers_column_order_and_date_format_per_file(spark, exports, caplog):
    with caplog.at_level(logging.WARNING, "shelfgap"):
        for _ in range(2):
            result = load_display_exports(spark, str(exports), "loaded_displays")
    assert content(spark.table("loaded_displays")) == [
        *[(1, 1, JAN_2, JAN_31, 0, False)] * 2,
        (2, 1, FEB_1, JAN_31, 1, False),
        (3, 1, JAN_2, None, 0, True),
        (4, 1, date(2024, 2, 2), None, 0, False),
        (5, 1, JAN_31, None, 3, False),
        (5, 2, None, None, 3, False),
        (6, 1, JAN_31, FEB_1, 2, False),
        (6, 2, None, None, 2, False),
        (7, 1, None, None, None, False),
    ]
    assert content(result.undated) == [(5, 2), (6, 2), (7, 1)]
    assert content(result.files.filter("spelling = 2").select("n_dates", "n_read")) == [
        (3, 2)
    ]
    assert (
        "either.csv" in caplog.text
        and "3 series have no readable first day" in caplog.text
    )


def test_load_can_reject_ambiguous_dates_and_missing_columns(spark, exports, tmp_path):
    target = tmp_path / "displays"
    with pytest.raises(AmbiguousDateFormatError, match="1 file.*either.csv"):
        load_display_exports(spark, str(exports), str(target), refuse_ambiguous=True)
    for text in ("sku,store_num,pres_disc_date\n1,8,\n", "1,8,,\n"):
        (exports / "short.csv").write_text(text)
        with pytest.raises(SchemaMismatch, match="short.csv lacks .*pres_eff_date"):
            load_display_exports(spark, str(exports), str(target))
    assert not target.exists()


def test_resolves_reordered_columns_by_name_across_file_splits(spark, pairs, tmp_path):
    (tmp_path / "a.csv").write_text("key;value\n" + "key;1\n" * 500)
    (tmp_path / "b.csv").write_text("# made by hand\nVALUE;Key\n" + "2;monkey\n" * 500)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv_input(
            spark, str(tmp_path), pairs().schema, {"sep": ";", "comment": "#"}
        )
        assert content(df) == [("key", 1)] * 500 + [("monkey", 2)] * 500


@pytest.mark.parametrize(("in_name", "in_file"), [("key", "value"), ("value", "key")])
def test_preserves_partition_columns_when_column_order_differs(
    spark, pairs, tmp_path, in_name, in_file
):
    for partition, text in {
        1: f"{in_file},note\n1,x\n",
        2: f"note,{in_file}\ny,2\n",
    }.items():
        (tmp_path / f"{in_name}={partition}").mkdir()
        (tmp_path / f"{in_name}={partition}/rows.csv").write_text(text)
    assert content(read_csv_input(spark, str(tmp_path), pairs().schema)) == [
        ("1", 1),
        ("2", 2),
    ]


@pytest.mark.parametrize("encoding", ["UTF-16", "UTF-16BE", "ISO-8859-1"])
def test_resolves_columns_by_name_in_non_utf8_files(spark, pairs, tmp_path, encoding):
    (tmp_path / "a.csv").write_bytes("key,value\r\nné,1\r\n".encode(encoding))
    (tmp_path / "b.csv").write_bytes("VALUE,KEY\r\n2,größe\r\n".encode(encoding))
    options = {"encoding": encoding, "multiLine": True}
    df = read_csv_input(spark, str(tmp_path), pairs().schema, options)
    assert content(df) == [("größe", 2), ("né", 1)]


def test_infers_every_candidate_date_format(spark):
    select_list = ", ".join(
        f'date_format(DATE "{JAN_31}", "{pattern}")'
        for pattern in CANDIDATE_DATE_FORMATS
    )
    samples = dict(
        zip(CANDIDATE_DATE_FORMATS, spark.sql(f"SELECT {select_list}").first())
    )
    # Formats with different separators can be tested in the same batch.
    while samples:
        patterns = {
            tuple(c for c in samples[p] if not c.isalnum()): p for p in samples
        }.values()
        assert infer_date_formats(
            spark, "TBD", None, *map(samples.pop, patterns)
        ) == set(patterns)


def test_parses_mixed_unambiguous_date_formats(spark):
    samples = [
        "2024/1/31",
        "01/31/2024",
        "1/31/24",
        "2024-01-31",
        "31-01-2024",
        "31-Jan-2024",
    ]
    samples += [
        "31-JAN-24",
        "31JAN2024",
        "20240131",
        "Jan 31, 2024",
        "January 31, 2024",
    ]
    samples += ["1/31/2024 0:00", "1/31/2024 11:59:00 PM", "2024-01-31 23:59:59 UTC"]
    samples += [
        "2024-01-31 00:00:00.0",
        "2024-01-31 00:00:00.0000000",
        "2024-01-31T23:59:59.999Z",
    ]
    df = spark.createDataFrame([(text,) for text in samples], "start string")
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        parsed_df = df.select(display_date(df.start, infer_formats(df, ["start"])))
        assert content(parsed_df) == [(JAN_31,)] * len(samples)


def test_inference_preserves_dates_parsed_by_default_formats(spark, sample):
    periods_df = Dataset(spark, sample.path).presentation_dates
    formats = infer_formats(periods_df, DISPLAY_DATES)
    assert {"yyyy-M-d", "yyyy/M/d", "M/d/yyyy"} <= set(formats)
    for name in DISPLAY_DATES:
        default = display_date(periods_df[name])
        inferred = display_date(periods_df[name], formats)
        assert periods_df.filter(
            default.isNotNull() & ~default.eqNullSafe(inferred)
        ).isEmpty()


@pytest.mark.parametrize(
    "texts", [["01/02/2024", "3/3/2024"], ["13/01/2024", "01/13/2024"]]
)
def test_ambiguous_day_month_order_requires_explicit_format(spark, texts):
    with pytest.raises(AmbiguousDateFormatError, match="d/M/yyyy"):
        infer_date_formats(spark, "2024-01-31", *texts)
    assert infer_date_formats(spark, "2024-01-31", texts[0], named=["d/M/yyyy"]) == {
        "d/M/yyyy",
        "yyyy-M-d",
    }
