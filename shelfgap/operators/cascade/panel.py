"""Build the daily panel: one row per day on display, with SKU attributes and a life-cycle stage.

Every step is a projection, a filter or a join to a static table, so all support streaming input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfgap.functions.dates import days_between, display_date, posting_date
from shelfgap.functions.keys import to_key_string
from shelfgap.functions.stock import units_sold_or_raise, has_net_sales
from shelfgap.operators.joins import attach_sku_attributes
from shelfgap.schemas import DISPLAY_DATES, SERIES_KEYS
from shelfgap.sources.scratch import hint_broadcast_or_shuffle_hash, stage

# The life-cycle stages (floorsets) of a SKU in a store, in order.
NEWNESS = "Newness"
CARRYOVER = "Carryover"
EOL = "EOL"

SKU_KEYS = ("style_id", "size_id", "color_id")

PANEL_COLUMNS = (
    "post_date",
    "sku",
    "store_num",
    "dayofweek_nm",
    *SKU_KEYS,
    "days_started",
    "days_to_eol",
    "floorset",
    "inv_oh_ut_qn",
    "sls_ut_qn",
    "sale_flag",
    "inv_flag",
)


@dataclass(frozen=True)
class LifeCycle:
    """A SKU is Newness for its first ``newness_days`` on display and EOL for its last ``eol_days``."""

    newness_days: int = 21
    eol_days: int = 30

    def floorset(self) -> Column:
        """Return each row's life-cycle stage. EOL takes precedence over Newness.

        If the end of life is unknown, a SKU stays in Newness for one extra day. Its stage then
        becomes the empty string, which is treated as a regular grouping value.
        """
        days_on_display = F.col("days_started")
        days_to_eol = F.col("days_to_eol")
        return (
            F.when(days_to_eol <= self.eol_days, EOL)
            .when(
                (days_on_display > self.newness_days) & (days_to_eol > self.eol_days),
                CARRYOVER,
            )
            .when(days_on_display <= self.newness_days + 1, NEWNESS)
            .otherwise("")
        )


def parse_posting_dates(daily: DataFrame) -> DataFrame:
    """Parse ``post_date`` as a date, or null if invalid. No-op for loaded rows, already parsed."""
    if daily.schema["post_date"].dataType == DateType():
        return daily
    return daily.withColumn("post_date", posting_date(F.col("post_date")))


def filter_valid_dates(daily: DataFrame) -> DataFrame:
    """Parse ``post_date`` in the daily export and drop rows where it is missing or invalid."""
    return parse_posting_dates(daily).filter(F.col("post_date").isNotNull())


def parse_presentation_dates(
    presentation: DataFrame, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse the display start and end dates. Invalid values become null."""
    parsed_dates = {name: display_date(F.col(name), formats) for name in DISPLAY_DATES}
    return presentation.withColumns(parsed_dates)


def normalize_keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert grouping columns to strings so that missing values form their own group."""
    return rows.withColumns({name: to_key_string(name) for name in columns})


def enrich_displays(
    presentation: DataFrame,
    sku_info: DataFrame,
    *extra_columns: str,
    date_formats: Sequence[str] = ()
) -> DataFrame:
    """Join SKU attributes to the presentation rows that have a valid start date.

    Joining the two small tables first means the daily rows need only one join. ``extra_columns``
    lists additional ``sku_info`` columns to include.
    """
    displays = (
        parse_presentation_dates(presentation, date_formats)
        .filter(F.col("pres_eff_date").isNotNull())
        .select(*SERIES_KEYS, "pres_eff_date")
        .transform(attach_sku_attributes, sku_info, *SKU_KEYS, *extra_columns)
        .transform(normalize_keys, SKU_KEYS)
    )
    return stage(displays, "displays")


def repair_inventory(daily: DataFrame) -> DataFrame:
    """Floor closing stock at units sold, since those units must have been in stock. Keep nulls."""
    stock = F.col("inv_oh_ut_qn")
    units_sold = F.col("sls_ut_qn")
    return daily.withColumn(
        "inv_oh_ut_qn", F.when(stock < units_sold, units_sold).otherwise(stock)
    )


def attach_presentation(
    daily: DataFrame, displays: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each daily row to every display of its series and add ``days_started``."""
    joined = daily.join(
        hint_broadcast_or_shuffle_hash(displays), list(SERIES_KEYS), how
    )
    return joined.withColumn("days_started", days_between("pres_eff_date", "post_date"))


def filter_presented(paired: DataFrame) -> DataFrame:
    """Keep rows dated on or after the display start date."""
    # Without coalesce, the optimizer would add a null check that parses every date again.
    return paired.filter("coalesce(days_started, -1) >= 0")


def assign_floorset(panel: DataFrame, life_cycle: LifeCycle = LifeCycle()) -> DataFrame:
    """Add each row's life-cycle stage."""
    return panel.withColumn("floorset", life_cycle.floorset())


def add_activity_flags(panel: DataFrame) -> DataFrame:
    """Add 0/1 flags indicating whether each day had a sale and whether it had stock."""
    conditions = {"sale_flag": has_net_sales(), "inv_flag": F.col("inv_oh_ut_qn") > 0}
    return panel.withColumns(
        {
            name: F.when(condition, 1).otherwise(0).cast("bigint")
            for name, condition in conditions.items()
        }
    )


def prepare_panel(
    daily: DataFrame, displays: DataFrame, life_cycle: LifeCycle = LifeCycle()
) -> DataFrame:
    """Build the panel from the daily export and the output of ``enrich_displays``.

    Rows are not deduplicated, and a series with multiple displays gets one row per day per display.
    """
    extra_columns = [
        name
        for name in displays.columns
        if name not in (*PANEL_COLUMNS, "pres_eff_date")
    ]
    return (
        daily.withColumn("sls_ut_qn", units_sold_or_raise())
        .transform(parse_posting_dates)
        .transform(repair_inventory)
        .transform(normalize_keys, ["dayofweek_nm"])
        .transform(attach_presentation, displays)
        .transform(filter_presented)
        .transform(assign_floorset, life_cycle)
        .transform(add_activity_flags)
        .select(*PANEL_COLUMNS, *extra_columns)
    )
