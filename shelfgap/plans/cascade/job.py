"""End-to-end rule-based job: read the three exported inputs and write the estimate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgap import schemas
from shelfgap.functions.dates import display_date
from shelfgap.functions.stock import units_sold_or_raise
from shelfgap.operators.cascade.imputation import (
    estimate_by_cascade,
    format_estimate_for_output,
)
from shelfgap.operators.cascade.panel import LifeCycle, enrich_displays, prepare_panel
from shelfgap.operators.cascade.states import stage_panel, build_stock_states
from shelfgap.operators.date_spellings import infer_formats
from shelfgap.sources.csv_files import Options, read_csv_input, write_csv
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.scratch import create_scratch_dir, scratch_step
from shelfgap.sources.tables import Table, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InputFormat:
    """Read settings for the inputs: CSV files, or tables and directories in another ``format``.

    ``options`` is passed to Spark's reader and ``same_headers`` to ``read_csv_input``. An input
    given as a ``Table`` uses its own format and options.

    ``date_formats`` lists additional display date formats, and ``infer_dates`` detects any that
    are not listed. With ``fractional_units``, a quantity such as 0.75 counts as a sale or as stock
    and only the final estimates are integers; without it, fractions are truncated on read.
    """

    format: str = "csv"
    options: Options = field(default_factory=dict)
    same_headers: bool = False
    date_formats: Sequence[str] = ()
    infer_dates: bool = False
    fractional_units: bool = False

    def read(
        self, spark: SparkSession, source: Table | str, schema: StructType
    ) -> DataFrame:
        """Read one input with the columns of ``schema``."""
        if self.fractional_units:
            schema = schemas.with_fractional_units(schema)
        if isinstance(source, Table):
            return read_table(spark, source, schema)
        if self.format == "csv":
            return read_csv_input(
                spark, source, schema, self.options, self.same_headers
            )
        return read_table(spark, Table(source, self.format, self.options), schema)


def run_cascade(
    spark: SparkSession,
    daily: Table | str,
    skus: Table | str,
    presentation: Table | str,
    output: str,
    life_cycle: LifeCycle = LifeCycle(),
    uniform_rounding: bool = False,
    exports: InputFormat = InputFormat(),
) -> DataFrame:
    """Estimate every stock-out in the inputs and write the result to the new directory ``output``.

    Returns the written rows. Fails on a missing column, a type mismatch, null units sold or an
    ambiguous field order when inferring date formats. Logs a warning for displays whose start date
    cannot be parsed.
    """
    daily_df = exports.read(spark, daily, schemas.DAILY_EXPORT)
    sku_info = exports.read(spark, skus, schemas.SKU_ATTRIBUTES)
    presentation_df = exports.read(spark, presentation, schemas.PRESENTATION_DATES)
    formats = exports.date_formats
    if exports.infer_dates:
        formats = infer_formats(presentation_df, schemas.DISPLAY_DATES, formats)
        log.info("Display dates are read as %s", formats)
    report_display_dates(presentation_df, formats)

    with scratch_step():
        displays = enrich_displays(presentation_df, sku_info, date_formats=formats)
        # This filter drops no rows. It fails the job on null units, even for rows not on display.
        validated_df = daily_df.filter(units_sold_or_raise().isNotNull())
        states = build_stock_states(
            stage_panel(prepare_panel(validated_df, displays, life_cycle))
        )
        estimate = format_estimate_for_output(
            estimate_by_cascade(states, uniform_rounding=uniform_rounding)
        )
        estimate.write.parquet(output)
    return spark.read.schema(estimate.schema).parquet(output)


def report_display_dates(presentation: DataFrame, formats: Sequence[str] = ()) -> None:
    """Log how many display dates are unreadable, and warn of the displays that this loses."""
    raw_dates = list(map(F.col, schemas.DISPLAY_DATES))
    counts = map(
        F.count,
        [*raw_dates, *(display_date(raw_date, formats) for raw_date in raw_dates)],
    )
    n_starts, n_ends, n_parsed_starts, n_parsed_ends = presentation.agg(*counts).first()
    n_dates = n_starts + n_ends
    n_unparseable = n_dates - n_parsed_starts - n_parsed_ends
    log.info("%d of %d display dates are unreadable", n_unparseable, n_dates)
    if not n_parsed_starts:
        log.warning(
            "No display has a readable start, so the estimate is empty; name the format"
        )
    elif n_dropped := n_starts - n_parsed_starts:
        log.warning(
            "%d displays are left out, as their start is in no known spelling",
            n_dropped,
        )


# Read settings for the files written by ``export_as_csv``.
INTERNAL_CSV_FORMAT = InputFormat(options={"multiLine": True}, same_headers=True)


def export_as_csv(
    output_dir: str, daily: DataFrame, skus: DataFrame, presentation: DataFrame
) -> list[str]:
    """Write the three ``run_cascade`` inputs as CSV under ``output_dir`` and return their paths."""
    tables = {
        f"{output_dir}/daily": daily,
        f"{output_dir}/skus": skus,
        f"{output_dir}/presentation": presentation,
    }
    for path, table in tables.items():
        write_csv(table.drop("loaded_at"), path)
    return list(tables)


def cascade_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units each stock-out day would have sold, using comparable in-stock days.

    The dataset's tables are first exported as CSV, the format in which the job receives them.
    """
    data = Dataset(spark, data_dir)
    work_dir = create_scratch_dir(spark, "cascade")
    input_paths = export_as_csv(
        work_dir, data.daily_stock, data.sku_info, data.presentation_dates
    )
    return run_cascade(
        spark, *input_paths, f"{work_dir}/estimate", exports=INTERNAL_CSV_FORMAT
    )
