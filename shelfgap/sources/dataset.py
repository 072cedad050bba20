"""Access to the retail chain's tables, stored as ``<name>.parquet`` in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap import schemas
from shelfgap.session import RUNTIME_DEFAULTS, apply_defaults
from shelfgap.sources.tables import read_table

# Spark's default 128 MB split holds about 30 million daily rows, more than a task can aggregate.
DAILY_DEFAULTS = RUNTIME_DEFAULTS | {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class Dataset:
    """The input tables in a data directory, each validated against its schema on first access.

    Jobs start by opening a dataset, so the constructor also applies ``DAILY_DEFAULTS``, which
    covers sessions created elsewhere.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_defaults(spark, DAILY_DEFAULTS)
        self.data_dir = data_dir

    @cached_property
    def daily_stock(self) -> DataFrame:
        """Units sold and on hand per store, SKU and day, as exported."""
        return self._read("daily_stock", schemas.DAILY_STOCK)

    @cached_property
    def sku_info(self) -> DataFrame:
        """The product master, one row per SKU."""
        return self._read("sku_info", schemas.SKU_INFO)

    @cached_property
    def presentation_dates(self) -> DataFrame:
        """The periods in which a SKU is on display in a store."""
        return self._read("presentation_dates", schemas.PRESENTATION_DATES)

    @cached_property
    def daily_features(self) -> DataFrame:
        """The warehouse's wide daily table, with flags and precomputed measures."""
        return self._read("daily_features", schemas.DAILY_FEATURES)

    @cached_property
    def stock_flags(self) -> DataFrame:
        """The warehouse's stock flag table, which determines the series to model."""
        return self._read("stock_flags", schemas.STOCK_FLAGS)

    @cached_property
    def daily_csv_lines(self) -> DataFrame:
        """Raw CSV lines of the daily export, one unparsed line per row."""
        return self._read("daily_csv_lines", schemas.DAILY_CSV_LINES)

    @cached_property
    def selling_prices(self) -> DataFrame:
        """Unit prices per series and validity period. Periods may overlap."""
        return self._read("selling_prices", schemas.SELLING_PRICES)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)
