"""Tests for parsing export dates through a lookup of distinct date strings."""

from datetime import date

from shelfgap.operators.posting_dates import parse_dates_via_lookup
from tests.helpers import make_daily_row, table

VALID_DATES = ["2024/01/05", "2024/1/5", "2024/1/5"]
INVALID_DATES = ["2024/02/30", "2024-01-05", "2024/01/05 ", "", "", None]


def test_parses_distinct_date_strings_without_shuffling_or_dropping_rows(spark, capsys):
    export_rows = [
        make_daily_row(0, 3, 1) | {"post_date": text}
        for text in VALID_DATES + INVALID_DATES
    ]
    parsed_df = parse_dates_via_lookup(table(spark, "daily_stock", export_rows))
    parsed_df.explain()
    main_plan, lookup_plan = capsys.readouterr().out.split("BroadcastExchange")
    assert (
        "RLIKE" in lookup_plan
        and "RLIKE" not in main_plan
        and "Exchange" not in main_plan
    )
    assert [row.post_date for row in parsed_df.collect()] == [date(2024, 1, 5)] * 3 + [
        None
    ] * 6
