"""Estimate retail demand lost to stock-outs.

A location containing a slash is a file or folder path; anything else is a Spark catalog table.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap import schemas
from shelfgap.arguments import (
    Args,
    CommandLineApp,
    optional,
    required_option,
    spark_options,
    table_from_args,
    table_options,
)
from shelfgap.catalog import QUERIES
from shelfgap.functions.stock import is_flagged_in_stock, is_flagged_stockout
from shelfgap.operators.cascade.panel import LifeCycle
from shelfgap.operators.date_spellings import AmbiguousDateFormatError
from shelfgap.operators.forest.cohort import DEPARTMENTS
from shelfgap.operators.forest.model_input import (
    filter_screened_rows,
    select_model_input,
)
from shelfgap.operators.forest.spec import DEPARTMENT_MODEL, STYLE_MODEL
from shelfgap.plans.cascade.history import save_history
from shelfgap.plans.cascade.job import InputFormat, run_cascade
from shelfgap.plans.cascade.refresh import refresh_estimate, write_estimate
from shelfgap.plans.cascade.restatements import NightlyTables
from shelfgap.plans.cascade.steps import load_displays
from shelfgap.plans.demand.combined import publish_demand
from shelfgap.plans.forest.batches import BATCH_SIZE, BatchedRun
from shelfgap.plans.forest.feature_table import build_feature_table
from shelfgap.plans.forest.from_export import run_from_export
from shelfgap.plans.forest.job import run_forest
from shelfgap.plans.forest.refit import refit_changed, write_results
from shelfgap.plans.forest.saved_models import save_models, score_stockouts
from shelfgap.plans.forest.steps import extract_cohort, read_cohort
from shelfgap.plans.ingest.csv_lines import ingest_lines, read_lines
from shelfgap.plans.ingest.displays import load_display_exports
from shelfgap.plans.ingest.merge import merge_delivery, write_daily_table
from shelfgap.sources.dataset import Dataset
from shelfgap.sources.inbox import watch_csv_files, watch_parquet_files
from shelfgap.sources.published import PublishedTable
from shelfgap.sources.tables import Table, append_results, read_table
from shelfgap.streaming import csv_inbox, daily_rows, flag_rows, scoring
from shelfgap.streaming.output import StreamOutput, await_all

MODELS = {"department": DEPARTMENT_MODEL, "style": STYLE_MODEL}

# Maps each streaming job to its start function and the options that supply its arguments, in order.
STREAMS = {
    "csv-ingest": (csv_inbox.start_csv_ingest, ["csv"]),
    "panel": (daily_rows.start_panel, ["daily", "data"]),
    "upsert": (daily_rows.start_upsert, ["daily"]),
    "profiles": (daily_rows.start_profiles, ["daily", "data"]),
    "weekly-rates": (flag_rows.start_weekly_rates, ["flags"]),
    "eligibility": (flag_rows.start_eligibility, ["flags"]),
    "open-outages": (flag_rows.start_open_outages, ["flags"]),
    "mismatches": (flag_rows.start_mismatches, ["daily", "flags"]),
    "cascade-scoring": (scoring.start_cascade_scoring, ["daily", "data", "history"]),
    "forest-scoring": (scoring.start_forest_scoring, ["features", "models"]),
}

_APP = CommandLineApp(
    "shelfgap", __doc__, schemas.SchemaMismatch, AmbiguousDateFormatError
)
_command, main = _APP.command, _APP.run

_DATA_OPTION = required_option(
    "--data", "folder that holds the input tables as <name>.parquet"
)
_FEATURES_OPTIONS = table_options("features", "the feature table")
_TARGET_OPTIONS = table_options("target", "the result table", is_target=True)
_EXPORT_OPTIONS = (
    *table_options("daily", "the loaded daily export"),
    *table_options("skus", "the product master"),
)
_MODEL_OPTION = optional("--model", "feature set", choices=MODELS, default="department")
_FORMAT_OPTION = optional(
    "--format", "Spark data source of the tables", default="parquet"
)
_DEPARTMENTS_OPTION = optional(
    "--departments", "those to take", type=int, nargs="+", default=DEPARTMENTS
)
_COHORT_OPTIONS = (
    *_FEATURES_OPTIONS,
    *table_options("flags", "the flag table"),
    _DEPARTMENTS_OPTION,
    _FORMAT_OPTION,
)


def _get_source_tables(args: Args) -> tuple[Table, Table]:
    return table_from_args(args, "features"), table_from_args(args, "flags")


def _load_cohort(spark: SparkSession, args: Args) -> DataFrame:
    return read_cohort(spark, *_get_source_tables(args), args.departments)


@_command(
    "cascade",
    required_option("--daily", "CSV file or folder of the daily export"),
    required_option("--skus", "CSV file or folder of the product master"),
    required_option("--presentation", "CSV file or folder of the display dates"),
    required_option("--output", "new folder for the estimate"),
    optional(
        "--newness-days",
        "days that a SKU is new",
        type=int,
        default=LifeCycle.newness_days,
    ),
    optional(
        "--eol-days", "days that a SKU is ending", type=int, default=LifeCycle.eol_days
    ),
    optional(
        "--uniform-rounding", "do not truncate in the style tier", action="store_true"
    ),
    optional(
        "--format", "Spark data source of the inputs, if they are tables", default="csv"
    ),
    spark_options("--options", "the inputs, such as sep=; or multiLine=true"),
    optional(
        "--same-headers", "all files of an input have one header", action="store_true"
    ),
    optional(
        "--loaded-displays",
        "--presentation is a table of `displays`",
        action="store_true",
    ),
    optional(
        "--date-formats", "further patterns of display dates", nargs="+", default=()
    ),
    optional(
        "--infer-dates", "find the patterns that are not named", action="store_true"
    ),
    optional("--fractional-units", "keep the fractions of units", action="store_true"),
)
def _cascade(spark: SparkSession, args: Args) -> None:
    """Run the rule-based estimator on three CSV inputs."""
    presentation = (
        Table(args.presentation) if args.loaded_displays else args.presentation
    )
    locations = args.daily, args.skus, presentation, args.output
    life_cycle = LifeCycle(args.newness_days, args.eol_days)
    reader_args = args.format, dict(args.options), args.same_headers
    input_format = InputFormat(
        *reader_args, args.date_formats, args.infer_dates, args.fractional_units
    )
    run_cascade(spark, *locations, life_cycle, args.uniform_rounding, input_format)


@_command(
    "displays",
    required_option("--files", "folder of the stores' CSV exports of display dates"),
    required_option("--table", "location for the typed rows"),
    spark_options("--options", "the files"),
    optional(
        "--refuse-ambiguous",
        "stop if day and month could be swapped",
        action="store_true",
    ),
)
def _displays(spark: SparkSession, args: Args) -> None:
    """Load display dates, inferring each file's column order and date format."""
    locations = (args.files, args.table)
    options = dict(args.options)
    result = load_display_exports(
        spark, *locations, args.refuse_ambiguous, options=options
    )
    result.files.groupBy("spelling", "ambiguous").count().withColumnRenamed(
        "count", "files"
    ).show()


@_command(
    "cascade-refresh",
    _DATA_OPTION,
    required_option("--table", "location of the stored estimate"),
    optional(
        "--since",
        "redo stores with rows loaded since then",
        type=datetime.fromisoformat,
    ),
)
def _cascade_refresh(spark: SparkSession, args: Args) -> None:
    """Write the rule-based estimate, or with --since recompute stores with late-arriving rows."""
    dataset = Dataset(spark, args.data)
    if args.since:
        refresh_estimate(
            dataset.daily_stock, load_displays(dataset), args.table, args.since
        )
    else:
        write_estimate(dataset.daily_stock, load_displays(dataset), args.table)


@_command(
    "nightly",
    _DATA_OPTION,
    required_option("--files", "delivered CSV file or folder"),
    required_option(
        "--delivery", "number of the delivery, greater than the last one's"
    ),
    required_option(
        "--folder", "folder of the stored tables; a new one starts from the data folder"
    ),
)
def _nightly(spark: SparkSession, args: Args) -> None:
    """Merge a delivery, publish the updated rule-based estimate and record the changes."""
    dataset = Dataset(spark, args.data)
    tables = NightlyTables(spark, args.folder)
    displays = load_displays(dataset)
    if not tables.estimate.exists():
        tables.start(dataset.daily_stock, displays)
    changes = tables.restate(
        read_lines(spark, args.files), displays, int(args.delivery)
    )
    changes.groupBy("change_type").count().show()


@_command(
    "cascade-save",
    _DATA_OPTION,
    required_option("--history", "new folder for profiles and caps"),
)
def _cascade_save(spark: SparkSession, args: Args) -> None:
    """Save the demand profiles, first sales and caps used to score incoming stock-outs."""
    dataset = Dataset(spark, args.data)
    save_history(dataset.daily_stock, load_displays(dataset), args.history)


@_command(
    "features",
    *_EXPORT_OPTIONS,
    _FORMAT_OPTION,
    required_option("--table", "location of the feature table"),
)
def _features(spark: SparkSession, args: Args) -> None:
    """Build the stock-out flags and the twelve features, replacing the previous run's output."""
    build_feature_table(
        spark, table_from_args(args, "daily"), table_from_args(args, "skus"), args.table
    )


@_command(
    "cohort",
    *_COHORT_OPTIONS,
    required_option("--output", "new Parquet folder for the rows"),
)
def _extract(spark: SparkSession, args: Args) -> None:
    """Extract the distinct feature rows of the series that are eligible for a model."""
    extract_cohort(spark, *_get_source_tables(args), args.departments).write.parquet(
        args.output
    )


@_command(
    "forest",
    *_COHORT_OPTIONS,
    _MODEL_OPTION,
    *_TARGET_OPTIONS,
    optional("--skipped", "location for the skipped series, if not <target>_skipped"),
)
def _forest(spark: SparkSession, args: Args) -> None:
    """Fit a random forest per series, score its stock-outs and append the results."""
    tables = *_get_source_tables(args), table_from_args(args, "target")
    result = run_forest(
        spark, *tables, MODELS[args.model], args.departments, args.skipped
    )
    result.skipped.groupBy("status").count().withColumnRenamed(
        "count", "skipped_series"
    ).show()


@_command(
    "forest-from-export",
    *_EXPORT_OPTIONS,
    required_option("--table", "location of the feature table"),
    *_TARGET_OPTIONS,
    *(_MODEL_OPTION, _DEPARTMENTS_OPTION, _FORMAT_OPTION),
)
def _forest_from_export(spark: SparkSession, args: Args) -> None:
    """Build the feature table from the raw daily export, and run the random forest job on it."""
    tables = (
        table_from_args(args, "daily"),
        table_from_args(args, "skus"),
        args.table,
        table_from_args(args, "target"),
    )
    stockouts = run_from_export(spark, *tables, MODELS[args.model], args.departments)
    stockouts.groupBy("status").count().withColumnRenamed("count", "stockouts").show()


@_command(
    "forest-batches",
    *_COHORT_OPTIONS,
    _MODEL_OPTION,
    required_option("--folder", "folder for the run's progress and results"),
    optional("--batch-size", "series per batch", type=int, default=BATCH_SIZE),
    optional("--max-batches", "stop after so many batches", type=int),
)
def _forest_batches(spark: SparkSession, args: Args) -> None:
    """Run the random forest job in checkpointed batches, or resume an unfinished run."""
    batched_run = BatchedRun(spark, args.folder, MODELS[args.model])
    if not batched_run.is_planned():
        batched_run.plan(_load_cohort(spark, args), args.batch_size)
    batched_run.resume(args.max_batches)


@_command(
    "forest-refit",
    *_COHORT_OPTIONS,
    _MODEL_OPTION,
    required_option("--table", "location of the stored results"),
    optional(
        "--since", "refit series with rows from this day on", type=date.fromisoformat
    ),
)
def _forest_refit(spark: SparkSession, args: Args) -> None:
    """Write the random forest results, or with --since refit the series that have changed."""
    if args.since:
        actions = refit_changed(
            _load_cohort(spark, args), args.table, args.since, MODELS[args.model]
        )
        actions.groupBy("action").count().show()
    else:
        write_results(_load_cohort(spark, args), args.table, MODELS[args.model])


@_command(
    "forest-save",
    *_COHORT_OPTIONS,
    _MODEL_OPTION,
    required_option("--models", "new folder for the models"),
)
def _forest_save(spark: SparkSession, args: Args) -> None:
    """Fit a random forest per series on all its in-stock days, and save the models."""
    spec = MODELS[args.model]
    screened = filter_screened_rows(
        select_model_input(_load_cohort(spark, args), spec), spec
    )
    save_models(screened.filter(is_flagged_in_stock()), args.models, spec)


@_command(
    "forest-score",
    *_FEATURES_OPTIONS,
    _MODEL_OPTION,
    required_option("--models", "folder of the saved models"),
    *_TARGET_OPTIONS,
    _FORMAT_OPTION,
)
def _forest_score(spark: SparkSession, args: Args) -> None:
    """Score the stock-outs of a feature table with saved models, and append the results."""
    spec = MODELS[args.model]
    features = read_table(
        spark, table_from_args(args, "features"), schemas.DAILY_FEATURES
    )
    stockouts = select_model_input(features.filter(is_flagged_stockout()), spec)
    scored = score_stockouts(stockouts, args.models, spec)
    columns = (
        *schemas.SERIES_DAY_KEYS,
        "product_key",
        "status",
        "n_train",
        "pred",
        "max_prob",
    )
    append_results(scored.select(*columns), table_from_args(args, "target"))


@_command(
    "demand", _DATA_OPTION, required_option("--table", "location of the planning table")
)
def _demand(spark: SparkSession, args: Args) -> None:
    """Publish one demand value per series-day, replacing the previous run's output."""
    publish_demand(Dataset(spark, args.data), args.table)


@_command(
    "ingest",
    required_option("--files", "delivered CSV file or folder"),
    required_option("--table", "location for the valid rows"),
    required_option("--quarantine", "location for the bad lines"),
)
def _ingest(spark: SparkSession, args: Args) -> None:
    """Load delivered CSV files and quarantine invalid lines."""
    lines = ingest_lines(read_lines(spark, args.files), args.table, args.quarantine)
    lines.groupBy("status").count().show()


@_command(
    "merge",
    required_option("--files", "delivered CSV file or folder"),
    required_option("--table", "location of the stored daily table"),
    optional(
        "--daily", "location of the loaded export from which to create a missing table"
    ),
)
def _merge(spark: SparkSession, args: Args) -> None:
    """Merge delivered CSV files into the stored daily table."""
    if args.daily and not PublishedTable(spark, args.table).exists():
        write_daily_table(
            read_table(spark, args.daily, schemas.DAILY_STOCK), args.table
        )
    merge_delivery(read_lines(spark, args.files), args.table)


@_command(
    "stream",
    ("job", {"choices": STREAMS}),
    required_option("--output", "folder for the job's tables and progress"),
    optional(
        "--interval", "keep running and look for files this often, such as '5 minutes'"
    ),
    optional("--csv", "folder in which CSV files of the daily export arrive"),
    optional("--daily", "folder in which Parquet files of daily rows arrive"),
    optional("--flags", "folder in which Parquet files of flags arrive"),
    optional("--features", "folder in which Parquet files of feature rows arrive"),
    optional("--data", "data folder with the product master and the display dates"),
    optional("--history", "folder written by cascade-save"),
    optional("--models", "folder written by forest-save"),
)
def _stream(spark: SparkSession, args: Args) -> None:
    """Run a streaming job on the available files, resuming from its checkpoint."""
    start_job, required_args = STREAMS[args.job]
    if not all(getattr(args, name) for name in required_args):
        raise SystemExit(f"shelfgap: {args.job} needs --{', --'.join(required_args)}")
    readers = {
        "csv": lambda path: watch_csv_files(spark, path),
        "daily": lambda path: watch_parquet_files(spark, path, schemas.DAILY_STOCK),
        "flags": lambda path: watch_parquet_files(spark, path, schemas.STOCK_FLAGS),
        "features": lambda path: watch_parquet_files(
            spark, path, schemas.DAILY_FEATURES
        ),
        "data": lambda path: load_displays(Dataset(spark, path)),
    }
    inputs = (readers.get(name, str)(getattr(args, name)) for name in required_args)
    await_all(start_job(*inputs, StreamOutput(spark, args.output, args.interval)))


@_command(
    "query",
    ("name", {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"}),
    _DATA_OPTION,
    optional(
        "--output", "new folder for the result; without it the first rows are shown"
    ),
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run a report or job by name on the tables of a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


@_command(
    "table",
    ("location", {"help": "location of a table that a job keeps up to date"}),
    optional(
        "--name", "name under which the catalog is to show its current rows from now on"
    ),
    optional("--export", "new folder for a copy of the current rows"),
)
def _table(spark: SparkSession, args: Args) -> None:
    """Register a published table in the catalog or export it, and list its unused folders."""
    table = PublishedTable(spark, args.location)
    if args.name:
        table.publish_as(args.name)
    if args.export:
        table.read().write.parquet(args.export)
    for folder in table.unused_folders():
        print(folder)
