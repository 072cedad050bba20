"""Stockout imputation: apply the first matching rule to each stockout, then cap the estimate.

prelaunch     a new SKU with no sales yet: 0 units
four tiers    the mean of comparable in-stock days (see ``profiles``)
default       no comparable days: 0 units
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.keys import series_key
from shelfgap.functions.numbers import sum_if
from shelfgap.operators.cascade.panel import NEWNESS, SKU_KEYS
from shelfgap.operators.cascade.profiles import STYLE, attach_profiles
from shelfgap.operators.cascade.states import (
    IN_STOCK,
    OUTLIER,
    STORE_SCOPE,
    classify_stock_state,
    summarize_series,
)
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.scratch import stage

OBSERVED = "observed"
PRELAUNCH = "prelaunch"
DEFAULT = "default"

ESTIMATE_COLUMNS = (
    "post_date",
    "sku",
    "store_num",
    "dayofweek_nm",
    *SKU_KEYS,
    "floorset",
    "inv_oh_ut_qn",
    "sls_ut_qn",
    "sls_ut_qn_pred",
    "sku_str",
    "probability",
    "method",
)


def is_before_first_sale() -> Column:
    """True for rows dated before the series' first sale; null if the series has no sales."""
    return F.col("post_date") < F.col("first_sale_date")


def is_imputed() -> Column:
    """True for the stockout rows of an estimate."""
    return ~F.col("method").isin(OBSERVED, OUTLIER)


def estimate_totals() -> list[Column]:
    """Return the ``stockout_rows``, ``units_sold`` and ``missed_units`` aggregate expressions."""
    return [
        F.count_if(is_imputed()).alias("stockout_rows"),
        F.sum("sls_ut_qn").alias("units_sold"),
        sum_if(is_imputed(), "sls_ut_qn_pred").alias("missed_units"),
    ]


def round_with_confidence(uniform_rounding: bool = False) -> tuple[Column, Column]:
    """Return the integer unit estimate and its probability, derived from each row's profile.

    The mean is rounded half to even, and an estimate of 0 reports the probability of no sale.
    Unless ``uniform_rounding`` is set, the style tier truncates instead and always reports the
    probability of a sale. Rows without a profile get 0 units with probability 1.
    """
    mean = F.col("mean_units")
    sale_probability = F.col("sale_probability")
    should_round = F.lit(uniform_rounding) | (F.col("tier") != STYLE)
    units = F.when(should_round, F.rint(mean)).otherwise(mean).cast("bigint")
    probability = F.when(should_round & (units == 0), 1 - sale_probability).otherwise(
        sale_probability
    )
    return F.coalesce(units, F.lit(0)), F.coalesce(probability, F.lit(1.0))


def cap_units(units: Column) -> Column:
    """Cap an estimate at the series' maximum in-stock sales, if known.

    The result is truncated to an integer, so a cap of 0.75 gives 0.
    """
    return F.least(units, F.col("max_units")).cast("bigint")


def finalize_estimates(
    stockouts: DataFrame, uniform_rounding: bool = False, unsold: Column | None = None
) -> DataFrame:
    """Add ``method``, ``sls_ut_qn_pred`` and ``probability`` to stockouts joined with profiles.

    ``unsold`` overrides ``is_before_first_sale`` for rows that have been aggregated across dates.
    """
    is_prelaunch = (F.col("floorset") == NEWNESS) & (
        is_before_first_sale() if unsold is None else unsold
    )
    units, probability = round_with_confidence(uniform_rounding)
    return stockouts.withColumns(
        {
            "method": F.when(is_prelaunch, PRELAUNCH).otherwise(
                F.coalesce("tier", F.lit(DEFAULT))
            ),
            "sls_ut_qn_pred": cap_units(F.when(is_prelaunch, 0).otherwise(units)),
            "probability": F.when(is_prelaunch, 1.0).otherwise(probability),
        }
    )


def impute_stockouts(
    states: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    uniform_rounding: bool = False,
) -> DataFrame:
    """Return the stockout rows of a cleaned panel with their estimates and matched profiles."""
    return finalize_estimates(attach_profiles(states, scope), uniform_rounding)


def get_observed_rows(states: DataFrame) -> DataFrame:
    """Return the in-stock and outlier rows of a cleaned panel, using actual sales as demand."""
    return states.filter(F.col("state").isin(IN_STOCK, OUTLIER)).withColumns(
        {
            "method": F.when(F.col("state") == OUTLIER, OUTLIER).otherwise(OBSERVED),
            "sls_ut_qn_pred": F.col("sls_ut_qn").cast("bigint"),
            "probability": F.lit(None).cast("double"),
        }
    )


def estimate_by_cascade(
    states: DataFrame,
    scope: Sequence[str] = STORE_SCOPE,
    uniform_rounding: bool = False,
    reusable: bool = False,
) -> DataFrame:
    """Estimate demand for every row of a cleaned panel whose state is not ``neither``.

    Only the stockouts are shuffled for the profile join. The panel is scanned three times, so
    materialize it with ``stage_panel`` first if it is expensive to compute. With ``reusable``, the
    imputed stockouts are staged in scratch storage so that later reads do not recompute them.
    """
    observed = get_observed_rows(states)
    imputed = impute_stockouts(states, scope, uniform_rounding).select(observed.columns)
    return observed.unionByName(stage(imputed, "stockouts") if reusable else imputed)


def aggregate_series_totals(panel: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``stockout_rows``, ``units_sold`` and ``missed_units`` per series.

    ``summarize_series`` already aggregates the observed rows, so only stockouts are estimated.
    """
    series = stage(summarize_series(panel), "series")
    stockouts = impute_stockouts(classify_stock_state(panel, series))
    missed_units = stockouts.groupBy(*SERIES_KEYS).agg(
        F.sum("sls_ut_qn_pred").alias("missed_units")
    )
    totals = series.selectExpr(
        *SERIES_KEYS,
        "observed_rows + stockout_rows AS n_rows",
        "stockout_rows",
        "observed_units AS units_sold",
    )
    return (
        totals.filter("n_rows > 0")
        .join(missed_units, list(SERIES_KEYS), "left")
        .fillna({"missed_units": 0})
    )


def format_estimate_for_output(estimate: DataFrame, *extra_columns: str) -> DataFrame:
    """Project an estimate to the output schema, with string IDs and the SKU-store key."""
    string_ids = {name: F.col(name).cast("string") for name in ("sku", "store_num")}
    keyed = estimate.withColumns(
        {**string_ids, "sku_str": series_key("sku", "store_num")}
    )
    return keyed.select(*ESTIMATE_COLUMNS, *extra_columns)
