"""Reader for a corpus stored as ``<name>.parquet`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.session import RUNTIME_DEFAULTS, apply_defaults

# Cap the Arrow batch size: Spark's default batch of 10,000 texts would be buffered twice in the JVM
# and twice in Python.
_SESSION_DEFAULTS = RUNTIME_DEFAULTS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}


class Corpus:
    """The tables in a data directory. Creating an instance applies the package's session defaults."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = apply_defaults(spark, _SESSION_DEFAULTS)
        self._data_dir = data_dir

    @property
    def documents(self) -> DataFrame:
        """Documents, with ``doc_id``, ``text`` and any metadata columns."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (``item_id``, ``text``) that must not appear in the training data."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns, with ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def labels(self, name: str) -> DataFrame:
        """Return ``doc_id`` and the column ``name``, aliased to ``label``, for labelled documents."""
        return self._read("labels").select("doc_id", F.col(name).alias("label"))

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._data_dir}/{name}.parquet")
