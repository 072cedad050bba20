"""Single-store test data with hand-calculated estimates. All SKUs are on display from day 0."""

from datetime import datetime

from tests.helpers import make_daily_row, day

# (SKU, day offset, stock, units sold, expected result)
# The expected result is (method, estimate, probability), or None if the row is filtered out.
WORKED_EXAMPLE = [
    (1, -7, 5, 1, None),  # not on display yet
    (1, 0, 0, 0, ("prelaunch", 0, 1.0)),
    (1, 7, 5, 2, ("observed", 2, None)),
    (1, 14, 1, 3, ("observed", 3, None)),
    (1, 21, 0, 0, ("exact", 2, 1.0)),  # 2.5 rounds to 2 (round half to even)
    (1, 28, 5, 0, ("observed", 0, None)),
    (1, 35, 5, 0, ("observed", 0, None)),
    (1, 42, 5, 1, ("observed", 1, None)),
    (1, 49, 0, 0, ("exact", 0, 2 / 3)),  # probability of zero sales
    (1, 56, 9, 9, ("outlier", 9, None)),
    (1, 70, 0, 0, ("prior_floorset", 0, 2 / 3)),
    (1, 72, 0, 0, ("default", 0, 1.0)),  # no in-stock history for Wednesdays
    (2, 1, 5, 1, ("observed", 1, None)),
    (2, 8, 5, 1, ("observed", 1, None)),
    (2, 14, 0, 0, ("any_color", 1, 1.0)),  # estimate of 2 from SKU 1, capped at 1
    (2, 35, 5, 1, ("observed", 1, None)),
    (2, 42, 5, 1, ("observed", 1, None)),
    (3, 1, 5, 2, ("observed", 2, None)),
    (3, 22, 5, 3, ("observed", 3, None)),
    (
        3,
        28,
        -2,
        0,
        ("style", 0, 2 / 3),
    ),  # 3/5 truncates to 0; two of three dates had sales
    (3, 29, 0, 0, ("exact", 3, 1.0)),  # day 22 is already in the Carryover floorset
    (3, 36, 0, -1, None),  # returns with zero stock
    (3, 37, 0, -1, None),
    (3, 38, "", 1, None),  # unknown stock
    (4, 7, 5, 1, None),  # inactive series: only one sale
    (4, 14, 0, 0, None),
]

_SKU_COLUMNS = ("sku", "style_id", "color_id", "size_id", "class_id", "department_id")
_SKUS = [
    (1, 1, 1, 1, 10, 1),
    (2, 1, 2, 1, 10, 1),
    (3, 1, 1, 2, 20, 2),
    (4, 2, 1, 1, 20, 2),
]

# (SKU, valid-from day, valid-to day, price in cents, load hour)
_PRICES = [
    (1, 10, 30, 500, 1),
    (3, 0, None, 1000, 9),
    (3, 29, 29, 700, 1),
    (3, 29, 29, 800, 2),
    (3, 29, 40, 900, 2),
    (3, 29, 29, 0, 3),
]

# Synthetic CSV export: a correction, a restock, a new stockout and a malformed line.
_DAILY_EXPORT_LINES = [
    f"{day(22):%Y/%m/%d},3,1,,,78,5,2",
    f"{day(49):%Y/%m/%d},1,1,,,51,5,0",
    f"{day(49):%Y/%m/%d},2,1,,,51,0,0",
    "cut,off",
]


def build_example_tables() -> dict[str, list[dict]]:
    """Build the input tables for the example. Every SKU reaches end of life on day 100."""
    return {
        "daily_stock": [
            make_daily_row(
                n, None if stock == "" else stock, units, sku=sku, days_to_eol=100 - n
            )
            for sku, n, stock, units, _ in WORKED_EXAMPLE
        ],
        "sku_info": [dict(zip(_SKU_COLUMNS, sku), division_id=5) for sku in _SKUS],
        "presentation_dates": [
            {"sku": sku, "store_num": 1, "pres_eff_date": str(day(0))}
            for sku, *_ in _SKUS
        ],
        "selling_prices": [
            {
                "sku": sku,
                "store_num": 1,
                "valid_from": day(start_day),
                "valid_to": end_day and day(end_day),
                "price_cents": cents,
                "loaded_at": datetime(2023, 1, 1, hour),
            }
            for sku, start_day, end_day, cents, hour in _PRICES
        ],
        "daily_csv_lines": [
            {"file_name": "night.csv", "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(_DAILY_EXPORT_LINES, 1)
        ],
    }
