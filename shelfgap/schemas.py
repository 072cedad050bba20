"""Input table schemas and the key columns shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEYS = ("store_num", "sku")
SERIES_DAY_KEYS = ("post_date", "store_num", "sku")

# When a schema declares these as integers, all readers truncate fractional values toward zero.
UNIT_COLUMNS = ("inv_oh_ut_qn", "sls_ut_qn")

# Start and end dates of a presentation period, both inclusive.
DISPLAY_DATES = ("pres_eff_date", "pres_disc_date")

_BIGINT = LongType()
_DATE = DateType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The raw daily export from the stores. Dates are strings because some cannot be parsed.
DAILY_EXPORT = _schema(
    post_date=_STRING,
    sku=_BIGINT,
    store_num=_BIGINT,
    dayofweek_nm=_STRING,
    dept_store_grade=_STRING,
    days_to_eol=_BIGINT,
    inv_oh_ut_qn=_BIGINT,
    sls_ut_qn=_BIGINT,
)

# The ingested export, with each row's load timestamp.
DAILY_STOCK = StructType([*DAILY_EXPORT, *_schema(loaded_at=TimestampNTZType())])

SKU_ATTRIBUTES = _schema(
    sku=_BIGINT, style_id=_BIGINT, color_id=_BIGINT, size_id=_BIGINT
)

SKU_INFO = StructType(
    [
        *SKU_ATTRIBUTES,
        *_schema(class_id=_BIGINT, department_id=_BIGINT, division_id=_BIGINT),
    ]
)

PRESENTATION_DATES = _schema(
    sku=_BIGINT, store_num=_BIGINT, pres_eff_date=_STRING, pres_disc_date=_STRING
)

SERIES_FLAGS = _schema(sku=_BIGINT, store_num=_BIGINT, ooo_flag=_STRING)

STOCK_FLAGS = StructType([*_schema(post_date=_DATE), *SERIES_FLAGS])

DAILY_CSV_LINES = _schema(file_name=_STRING, line_no=_BIGINT, line_text=_STRING)

SELLING_PRICES = _schema(
    sku=_BIGINT,
    store_num=_BIGINT,
    valid_from=_DATE,
    valid_to=_DATE,
    price_cents=_BIGINT,
    loaded_at=TimestampNTZType(),
)

DAILY_FEATURES = _schema(
    post_date=_DATE,
    sku=_BIGINT,
    store_num=_BIGINT,
    outlet_strategy=_STRING,
    product_key=_STRING,
    dayofweek_nm=_STRING,
    brand=_STRING,
    dept_store_grade=_STRING,
    department_id=_BIGINT,
    department_desc=_STRING,
    division_id=_BIGINT,
    division_desc=_STRING,
    brand_store_format=_STRING,
    cc=_STRING,
    class_id=_BIGINT,
    class_desc=_STRING,
    color_id=_BIGINT,
    color_desc=_STRING,
    style_id=_BIGINT,
    style_desc=_STRING,
    size_desc=_STRING,
    size_id=_BIGINT,
    str_country=_STRING,
    str_state=_STRING,
    fiscal_week=_BIGINT,
    inv_oh_ut_qn=_BIGINT,
    sls_ut_qn=_BIGINT,
    ooo_flag=_STRING,
    life_cycle_flag=_STRING,
    item_cycle_type=_STRING,
    department_inventory=_DOUBLE,
    department_sales=_DOUBLE,
    class_inventory=_DOUBLE,
    class_sales=_DOUBLE,
    style_inventory=_DOUBLE,
    style_sales=_DOUBLE,
    store_class_si=_DOUBLE,
    store_dept_si=_DOUBLE,
    store_style_si=_DOUBLE,
    dpt_grade_class_si=_DOUBLE,
    dpt_grade_dept_si=_DOUBLE,
    dpt_grade_style_si=_DOUBLE,
)


def with_fractional_units(schema: StructType) -> StructType:
    """Return the schema with its unit columns as doubles, for goods sold by weight or length."""
    return _schema(
        **{f.name: _DOUBLE if f.name in UNIT_COLUMNS else f.dataType for f in schema}
    )


class SchemaMismatch(ValueError):
    """Raised when a table's column names or types do not match the expected schema."""


def require_columns(columns: list[str], schema: StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` if ``columns`` lacks a column of ``schema``, ignoring case."""
    present = {name.lower() for name in columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing:
        raise SchemaMismatch(
            f"{source} lacks the required column(s): {', '.join(missing)}"
        )


def require_same_columns(
    incoming_schema: StructType, stored_schema: StructType, target: str
) -> None:
    """Raise ``SchemaMismatch`` if column names or types differ, ignoring column order."""
    incoming = column_types(incoming_schema)
    stored = column_types(stored_schema)
    differences = [
        f"{name} is {incoming.get(name, 'absent')} in the rows and {stored.get(name, 'absent')} there"
        for name in sorted(incoming.keys() | stored.keys())
        if incoming.get(name) != stored.get(name)
    ]
    if differences:
        raise SchemaMismatch(f"The rows do not fit {target}: {'; '.join(differences)}")


def column_types(schema: StructType) -> dict[str, str]:
    """Map each lowercased column name to its SQL type string."""
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
