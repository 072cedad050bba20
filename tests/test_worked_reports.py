"""Check the reports built on the rule-based estimate against hand-calculated values.

The input is ``worked_example``. Dates are day offsets from its first Monday.
"""

import pytest

from tests.helpers import assert_column_values, write_data_dir
from tests.worked_example import build_example_tables

NEW, CARRIED = "Newness", "Carryover"

# (weekday, floorset, size, color, row count, in-stock date count, sale date count, mean units)
EXACT_PROFILES = [
    ("Monday", NEW, "1", "1", 2, 2, 2, 2.5),
    ("Monday", CARRIED, "1", "1", 3, 3, 1, 1 / 3),
    ("Monday", CARRIED, "1", "2", 2, 2, 2, 1.0),
    ("Tuesday", NEW, "1", "2", 2, 2, 2, 1.0),
    ("Tuesday", NEW, "2", "1", 1, 1, 1, 2.0),
    ("Tuesday", CARRIED, "2", "1", 1, 1, 1, 3.0),
]

# Query name -> the columns to compare, followed by all expected rows.
EXPECTED = {
    "series_activity": (
        "sku_str n_rows sale_ct active outlier_rows stockout_rows first_sale_date max_units",
        ("1-1", 11, 4, True, 1, 5, 7, 3),
        ("2-1", 5, 4, True, 0, 1, 1, 1),
        ("3-1", 7, 3, True, 0, 2, 1, 3),
        ("4-1", 2, 1, False, 0, 0, None, None),
    ),
    "quantity_frequencies": (
        "scope store_num sls_ut_qn n_rows share singleton",
        *(
            (*scope, units, n, n / 23, n == 1)
            for scope in (("store", 1), ("all", None))
            for units, n in {-1: 2, 0: 10, 1: 6, 2: 2, 3: 2, 9: 1}.items()
        ),
    ),
    "demand_profiles": (
        "tier dayofweek_nm floorset size_id color_id n_rows stock_dates sale_dates mean_units",
        *(("exact", *profile) for profile in EXACT_PROFILES),
        *(
            ("prior_floorset", weekday, CARRIED if floorset == NEW else "EOL", *rest)
            for weekday, floorset, *rest in EXACT_PROFILES
        ),
        ("any_color", "Monday", NEW, "1", None, 2, 2, 2, 2.5),
        ("any_color", "Monday", CARRIED, "1", None, 5, 3, 2, 0.6),
        ("any_color", "Tuesday", NEW, "1", None, 2, 2, 2, 1.0),
        ("any_color", "Tuesday", NEW, "2", None, 1, 1, 1, 2.0),
        ("any_color", "Tuesday", CARRIED, "2", None, 1, 1, 1, 3.0),
        ("style", "Monday", NEW, None, None, 2, 2, 2, 2.5),
        ("style", "Monday", CARRIED, None, None, 5, 3, 2, 0.6),
        ("style", "Tuesday", NEW, None, None, 3, 2, 2, 4 / 3),
        ("style", "Tuesday", CARRIED, None, None, 1, 1, 1, 3.0),
    ),
    "cascade_backtest": (
        "method n_rows n_hits units_sold units_estimated mae",
        ("exact", 9, 6, 10, 9, 1 / 3),
        ("style", 1, 0, 2, 1, 1.0),
        ("prior_floorset", 1, 0, 3, 2, 1.0),
    ),
    "cascade_explanation": (
        "sku post_date exact_mean any_color_mean style_mean prior_floorset_mean uncapped_units "
        "sls_ut_qn_pred",
        (1, 0, 2.5, 2.5, 2.5, None, 0, 0),
        (1, 21, 2.5, 2.5, 2.5, None, 2, 2),
        (1, 49, 1 / 3, 0.6, 0.6, 2.5, 0, 0),
        (1, 70, None, None, None, 1 / 3, 0, 0),
        (1, 72, None, None, None, None, 0, 0),
        (2, 14, None, 2.5, 2.5, None, 2, 1),
        (3, 28, None, None, 0.6, None, 0, 0),
        (3, 29, 3.0, 3.0, 3.0, 2.0, 3, 3),
    ),
    "cascade_past_only": (
        "sku post_date method sls_ut_qn_pred probability n_history",
        (1, 0, "prelaunch", 0, 1.0, 0),
        (1, 21, "exact", 2, 1.0, 2),
        (1, 49, "exact", 0, 2 / 3, 3),
        (1, 70, "prior_floorset", 0, 2 / 3, 3),
        (1, 72, "default", 0, 1.0, 0),
        (2, 14, "any_color", 1, 1.0, 1),
        (3, 28, "default", 0, 1.0, 0),
        (3, 29, "exact", 3, 1.0, 1),
    ),
    # Quantities 2 and 3 occur only once per class and are outliers, as is SKU 3's quantity of 1.
    "cascade_by_class": (
        "class_id sku post_date method sls_ut_qn_pred",
        *((10, "1", n, "outlier", units) for n, units in ((7, 2), (14, 3), (56, 9))),
        *((10, "1", n, "observed", units) for n, units in ((28, 0), (35, 0), (42, 1))),
        *((10, "1", n, "prelaunch", 0) for n in (0, 21)),
        (10, "1", 49, "exact", 0),
        (10, "1", 70, "prior_floorset", 0),
        (10, "1", 72, "default", 0),
        *((10, "2", n, "observed", 1) for n in (1, 8, 35, 42)),
        (10, "2", 14, "default", 0),
        *((20, "3", n, "outlier", units) for n, units in ((1, 2), (22, 3), (38, 1))),
        *((20, "3", n, "default", 0) for n in (28, 29)),
    ),
    "cascade_row_accounting": (
        "outcome n_rows units_sold share",
        ("before_presentation", 1, 1, 1 / 26),
        ("inactive_series", 2, 1, 2 / 26),
        ("neither", 3, -1, 3 / 26),
        ("observed", 11, 15, 11 / 26),
        ("outlier", 1, 9, 1 / 26),
        ("exact", 3, 0, 3 / 26),
        *((method, 1, 0, 1 / 26) for method in ("prelaunch", "default")),
        *((tier, 1, 0, 1 / 26) for tier in ("any_color", "style", "prior_floorset")),
    ),
    "missed_units_rollup": (
        "level department_id n_rows stockout_rows units_sold missed_units missed_share",
        *((level, None, 20, 8, 24, 6, 0.2) for level in ("total", "division")),
        *(
            (level, 1, 16, 6, 19, 3, 3 / 22)
            for level in ("department", "class", "style")
        ),
        *((level, 2, 4, 2, 5, 3, 3 / 8) for level in ("department", "class", "style")),
    ),
    "missed_units_interval": (
        "department_id n_series missed_units",
        (1, 2, 3),
        (2, 1, 3),
    ),
    "missed_units_pareto": (
        "position sku missed_units n_stores cumulative_share band",
        (1, 3, 3, 1, 0.5, "A"),
        (2, 1, 2, 1, 5 / 6, "A"),
        (3, 2, 1, 1, 1.0, "B"),
    ),
    "size_curves": (
        "style_id size_id units_sold demand_units sold_share demand_share understated",
        ("1", "1", 19, 22, 19 / 24, 22 / 30, False),
        ("1", "2", 5, 8, 5 / 24, 8 / 30, True),
    ),
    "missed_units_by_outage": (
        "sku start_date end_date n_days missed_units",
        *((1, n, n, 1, 2 * (n == 21)) for n in (0, 21, 49, 70, 72)),
        (2, 14, 14, 1, 1),
        (3, 28, 29, 2, 3),
    ),
    "missed_revenue": (
        "position sku start_date missed_cents unpriced_days unpriced_units",
        (1, 3, 28, 3 * 800, 0, 0),
        (2, 1, 21, 2 * 500, 0, 0),
        *(
            (position, 1, n, None, 1, 0)
            for position, n in enumerate((0, 49, 70, 72), 3)
        ),
        (7, 2, 14, None, 1, 1),
    ),
    "missed_units_store_week": (
        "week_start stockout_rows stockout_skus units_sold missed_units missed_change "
        "missed_to_date store_rank",
        (-1, 1, 1, 3, 0, None, 0, 1),
        (6, 0, 0, 3, 0, 0, 0, 1),
        (13, 1, 1, 3, 1, 1, 1, 1),
        (20, 1, 1, 3, 2, 1, 3, 1),
        (27, 2, 1, 0, 3, 1, 6, 1),
        (34, 0, 0, 1, 0, -3, 6, 1),
        (41, 0, 0, 2, 0, 0, 6, 1),
        (48, 1, 1, 0, 0, 0, 6, 1),
        (55, 0, 0, 9, 0, 0, 6, 1),
        (69, 2, 1, 0, 0, None, 6, 1),
    ),
    "top_missed_skus": (
        "position sku missed_units stockout_days last_stockout_date mean_probability",
        (1, 3, 3, 2, 29, 5 / 6),
        (2, 1, 2, 5, 72, 13 / 15),
        (3, 2, 1, 1, 14, 1.0),
    ),
    # Correcting SKU 3's day 22 also revises its day 29 estimate, though that row is not updated.
    "estimate_restatements": (
        "sku post_date old_units new_units change_type action",
        (1, 49, 0, None, "withdrawn", "updated"),
        (2, 49, None, 1, "added", "inserted"),
        (3, 29, 3, 2, "revised", "kept"),
    ),
}


@pytest.fixture(scope="module")
def worked(open_folder, tmp_path_factory):
    dataset = open_folder(
        write_data_dir(tmp_path_factory.mktemp("worked"), **build_example_tables())
    )
    return dataset.start([*EXPECTED, "floorset_threshold_sweep", "days_of_cover"])


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(worked, name):
    assert_column_values(worked.rows(name), *EXPECTED[name])


def test_threshold_sweep_reassigns_days_between_floorsets(worked):
    threshold_pairs = [(14, 15), (21, 30), (28, 45)]
    rows = worked.rows("floorset_threshold_sweep")
    assert_column_values(
        [
            row
            for row in rows
            if (row["newness_days"], row["eol_days"]) in threshold_pairs
        ],
        "newness_days method stockout_rows missed_units mean_probability",
        *(
            (n, method, 1, 0, 1.0)
            for n, _ in threshold_pairs
            for method in ("prelaunch", "default")
        ),
        *((n, "any_color", 1, 1, 1.0) for n in (14, 21)),
        *((n, "style", 1, 0, 2 / 3) for n in (14, 21)),
        (14, "exact", 4, 3, 3 / 4),
        (21, "exact", 3, 5, 8 / 9),
        (21, "prior_floorset", 1, 0, 2 / 3),
        *((28, method, 1, 1, 2 / 3) for method in ("any_color", "style")),
        (28, "exact", 2, 2, 7 / 12),
        (28, "prior_floorset", 2, 2, 3 / 4),
    )


def test_days_of_cover_uses_trailing_four_weeks_and_skips_missing_dates(worked):
    assert_column_values(
        [row for row in worked.rows("days_of_cover") if row["sku"] == 1],
        "post_date demand_units stock_units window_days mean_demand cover_days",
        (0, 0, 0, 1, 0.0, None),
        (7, 2, 5, 2, 1.0, 5.0),
        (14, 3, 3, 3, 5 / 3, 1.8),
        (21, 2, 0, 4, 1.75, 0.0),
        (28, 0, 5, 4, 1.75, 20 / 7),
        (35, 0, 5, 4, 1.25, 4.0),
        (42, 1, 5, 4, 0.75, 20 / 3),
        (49, 0, 0, 4, 0.25, 0.0),
        (56, 9, 9, 4, 2.5, 3.6),
        (70, 0, 0, 3, 3.0, 0.0),
        (72, 0, 0, 4, 2.25, 0.0),
    )
