"""Small input tables with a high density of real-world data quality issues.

All data here, including the corrupted dates, flags and CSV lines, is synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from itertools import product

from shelfgap.functions.dates import WEEKDAYS

FIRST_DAY, N_DAYS = date(2024, 1, 3), 72
STORES = (900, 901, 902, 7, -1, 1001)
SKUS = range(1, 13)

INVALID_DATES = (
    *(
        "2024/02/30",
        "2024/13/01",
        "0000/00/00",
        "24/1/5",
        "2024-01-05",
        "2024/001/05",
        "n/a",
        "",
    ),
    *(
        " 2024/01/05",
        "2024/01/05 ",
        "2024/01/05\n",
        "2024/01/05T1",
        "+2024/01/05",
        "２０２４/1/5",
    ),
)
EDGE_CASE_WEEKDAYS = (
    None,
    "",
    "nan",
    "MONDAY",
    " Monday ",
    'a,"b"',
    "two\nlines",
    "c\r\nd",
    "\\",
    "é",
)
EDGE_CASE_FLAGS = (None, "", "inv", "Inv ", "STOCKOUT", "NotSet", "Return")

EDGE_CASE_LINES = (
    None,
    "",
    " ",
    ",,,,,,,",
    "POST_DATE,SKU,STORE_NUM,DAYOFWEEK_NM,DEPT_STORE_GRADE,days_to_EOL,INV_OH_UT_QN,SLS_UT_QN",
    '"post_date",a,b,c,d,e,f,g',
    "POST_DATE,SKU",
    "2024/3/11,1,900,Monday,A,5,2",
    "2024/3/11,1,900,Monday,A,5,2,1,",
    "2024/3/11,1,900,Monday,A,5,2,1," * 900,
    '2024/3/11,2,900,"' + 'x""y,' * 5000 + '",A,5,2,1',
    '2024/3/11,1,900,Mon"day,A,5,2,1',
    '2024/3/11,1,900,"Monday,A,5,2,1',
    '2024/3/11,1,900,"Monday"x,A,5,2,1',
    '2024/3/11,1,900, "Monday",A,5,2,1',
    '2024/3/11,3,900,"B, ""é""","""",5.0,"",-0',
    '"2024/03/12","4","900","","A","-4","-1","007"',
    "2024/3/12,5,900,two\nlines,A\r,,,1",
    "2024/3/12,6,900,Monday,A,5,2,1\n",
    "\N{BYTE ORDER MARK}2024/3/12,6,900,Monday,A,5,2,1",
    "2024/3/12,7,900,Monday,A,-9223372036854775808,9223372036854775807,1",
    *(f"{text},1,900,Monday,A,5,2,1" for text in INVALID_DATES),
    *(
        f"2024/3/11,1,900,Monday,A,5,{number},1"
        for number in (
            "1.5",
            "3.00",
            "3.",
            "+3",
            " 3",
            "4.1E+11",
            "-",
            "٣",
            "9223372036854775808",
        )
    ),
    "2024/3/11,,900,Monday,A,5,2,1",
    '2024/3/11,1,900,Monday,A,5,2,""',
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the seven input tables as lists of dicts, where a missing column means null."""
    rng = random.Random(seed)
    sku_rows = {sku: _make_sku_row(sku) for sku in SKUS[:-2]}
    tables = {"sku_info": list(sku_rows.values()), "presentation_dates": []}
    records = []
    for store, sku in product(STORES, SKUS):
        if store == 900 or rng.random() < 0.4:
            tables["presentation_dates"] += _make_display_rows(rng, store, sku)
            records += _series(rng, store, sku)
    tables["presentation_dates"] += _make_display_rows(
        rng, 555, 1
    ) + _make_display_rows(rng, 555, 2)
    tables["daily_stock"] = [_make_daily_row(rng, record) for record in records]
    tables["stock_flags"] = [
        {**record, "ooo_flag": _choose_flag(rng, record)}
        for record in records
        if record["sku"] != 4
    ]
    tables["daily_features"] = [
        _make_feature_row(rng, record, sku_rows) for record in records
    ]
    for name in ("daily_stock", "stock_flags", "daily_features"):
        tables[name] += rng.sample(tables[name], 60) + [rng.choice(tables[name])] * 300
        rng.shuffle(tables[name])
    tables["daily_csv_lines"] = _make_csv_lines(rng, records)
    tables["selling_prices"] = [
        _make_price_row(rng, record) for record in rng.sample(records, 250)
    ] * 2
    for row in tables["daily_stock"]:
        row["dept_store_grade"] = rng.choice(["A"] * 9 + ["B", "a", "", None])
    tables["daily_stock"] += [
        {**row, "dept_store_grade": "É"} for row in tables["daily_stock"][:9]
    ]

    # This series is retained for its two sales, but null stock excludes it from all estimates.
    null_stock_row = {
        "sku": 13,
        "store_num": 900,
        "sls_ut_qn": 1,
        "loaded_at": datetime(2024, 1, 9),
    }
    tables["daily_stock"] += [
        {**null_stock_row, "post_date": f"2024/1/{n}"} for n in (5, 6)
    ]
    tables["presentation_dates"].append({**null_stock_row, "pres_eff_date": "2024-1-1"})
    tables["sku_info"].append({**null_stock_row, "department_id": 8})
    return tables


def _make_sku_row(sku: int) -> dict:
    """Build a ``sku_info`` row.

    SKUs 1 and 7 share a style, color and size, as do 2 and 8. SKUs 9 and 10 have null
    attributes, and 11 and 12 are omitted from the table.
    """
    return {
        "sku": sku,
        "style_id": None if sku == 9 else 70 + (sku in (5, 6)),
        "color_id": sku % 2,
        "size_id": None if sku == 10 else (sku - 1) % 6 // 2,
        "class_id": None if sku == 10 else 30 + (sku > 5),
        "department_id": {6: 7, 10: None}.get(sku, 1 + sku % 2),
        "division_id": None if sku == 3 else 10,
    }


def _make_display_rows(rng: random.Random, store: int, sku: int) -> list[dict]:
    def random_date_string(offset: int) -> str | None:
        day = FIRST_DAY + timedelta(offset)
        valid_strings = [
            f"{day}",
            f"{day:%Y/%m/%d}",
            f"{day.month}/{day.day}/{day.year}",
        ]
        return rng.choice(valid_strings * 8 + [None, "TBD", "2023-11-31", f"{day} "])

    return [
        {
            "sku": sku,
            "store_num": store,
            "pres_eff_date": random_date_string(rng.randint(-10, 12)),
            "pres_disc_date": random_date_string(rng.choice([-20, 30, 31, 60, 9000])),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2]))
    ]


def _series(rng: random.Random, store: int, sku: int) -> list[dict]:
    sales_rate = rng.choice([0.02, 0.4, 1, 1, 3, 3])
    end_of_life = rng.choice([None, 50, 85, 85, 200])
    offsets = list(range(rng.choice([3, 12] + [N_DAYS] * 8)))
    offsets += rng.choice([[], [], [441, 448], [-19730]])
    records, is_stockout = [], rng.random() < 0.3
    for offset in offsets:
        is_stockout ^= rng.random() < (0.15 if is_stockout else 0.07)
        has_no_sales = is_stockout or (sku % 3 == 0 and 20 <= offset < 34)
        for _ in range(rng.choice([0] + [1] * 25 + [2, 2])):
            units = 0 if has_no_sales else int(rng.expovariate(1 / sales_rate))
            units = rng.choice([units] * 150 + [-1, -1, -3, rng.randint(20, 10**9)])
            stock = rng.choice([0, 0, -2]) if is_stockout else rng.randint(0, 30)
            day = FIRST_DAY + timedelta(offset)
            records.append(
                {
                    "post_date": day,
                    "sku": sku,
                    "store_num": store,
                    "dayofweek_nm": rng.choice(
                        [WEEKDAYS[day.weekday()]] * 150 + [*EDGE_CASE_WEEKDAYS]
                    ),
                    "days_to_eol": end_of_life and end_of_life - offset,
                    "inv_oh_ut_qn": None if rng.random() < 0.02 else stock,
                    "sls_ut_qn": units,
                }
            )
    return records


def _make_daily_row(rng: random.Random, record: dict) -> dict:
    post_date = record["post_date"]
    date_strings = [
        f"{post_date:%Y/%m/%d}",
        f"{post_date.year}/{post_date.month}/{post_date.day}",
    ]
    load_delay = timedelta(
        rng.choice([1] * 9 + [40 if record["store_num"] in (900, 7) else 2])
    )
    return {
        **record,
        "post_date": rng.choice(date_strings * 300 + [*INVALID_DATES]),
        "loaded_at": datetime.combine(min(post_date, date(2024, 3, 14)), time(1))
        + load_delay,
    }


def _choose_flag(rng: random.Random, record: dict) -> str | None:
    correct_flag = (
        "Inv"
        if (record["inv_oh_ut_qn"] or 0) > 0 or record["sls_ut_qn"] > 0
        else "StockOut"
    )
    return rng.choice(
        [correct_flag] * 150 + ["Inv", "StockOut"] * 3 + [*EDGE_CASE_FLAGS]
    )


def _make_feature_row(
    rng: random.Random, record: dict, sku_rows: dict[int, dict]
) -> dict:
    store, sku = record["store_num"], record["sku"]
    invalid_values = [None, float("nan"), float("-inf")] if sku == 8 else []
    return {
        **record,
        **sku_rows.get(sku, {}),
        **rng.choice(
            [{}] * 60 + [{"department_id": 3}, {"size_id": None}, {"color_id": 5}]
        ),
        "product_key": rng.choice(
            [f"{store}-{sku}"] * 90 + [None, f"{sku}-{store}", "900-1"]
        ),
        "ooo_flag": _choose_flag(rng, record),
        "fiscal_week": 202400 + record["post_date"].isocalendar().week,
        "str_country": "North" if store > 0 else None,
        "str_state": rng.choice(["Coast"] * 20 + ["coast", None]),
        "brand": rng.choice(["Own", None]),
        "brand_store_format": "Mall" if store > 900 else "Street",
        "outlet_strategy": rng.choice(["full", "outlet"]),
        "style_desc": 'long, "quoted"\ntext ' * (200 if sku == 2 else 1),
        "department_inventory": rng.choice(
            [float(rng.randint(80, 99))] * 20 + invalid_values
        ),
        "style_sales": float(record["sls_ut_qn"] + rng.randint(0, 1)),
        "dpt_grade_class_si": rng.choice([-0.0, 0.9, 1.1, 1e300]),
        "style_inventory": None if sku == 1 else float(rng.randint(5, 9)),
        "store_style_si": 1.0,
        "dpt_grade_style_si": rng.random(),
    }


def _make_csv_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    lines = list(EDGE_CASE_LINES)
    for record in rng.choices(rng.sample(records, 60), k=120):
        values = {
            **record,
            **rng.choice([{}, {"sls_ut_qn": 8}, {"inv_oh_ut_qn": None}]),
        }
        template = "{post_date:%Y/%m/%d},{sku},{store_num},,A,{days_to_eol},{inv_oh_ut_qn},{sls_ut_qn}"
        lines.append(template.format(**values).replace("None", ""))
    file_names = (
        "a.csv",
        "B.csv",
        "é 1+1%.csv",
        "_b/c:d*.gz",
        "\U0001f600.csv",
        "～.csv",
    )
    rows = [
        {"file_name": rng.choice(file_names), "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
    return [*rows, {"file_name": "blank.csv", "line_no": 1, "line_text": None}]


def _make_price_row(rng: random.Random, record: dict) -> dict:
    start = FIRST_DAY + timedelta(rng.choice([-9, 10, 10, 30, 31, 50]))
    return {
        **record,
        "valid_from": rng.choice([start] * 9 + [None]),
        "valid_to": rng.choice(
            [None, *(start + timedelta(n) for n in (-3, 0, 6, 6, 20, 27_000))]
        ),
        "price_cents": rng.choice([999, 1250, 1999, 4500, 199_900, 0, -5, None]),
        "loaded_at": datetime(2024, 1, rng.randint(1, 2)),
    }
