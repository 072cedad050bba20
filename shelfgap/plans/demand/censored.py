"""Daily demand rates estimated from right-censored sales.

On a day when a series sold out, units sold are only a lower bound on demand. The rate is the
maximum likelihood estimate (MLE) of the Poisson mean given the uncensored ("open") days and these
lower bounds. Spark aggregates each series to a few sums and a histogram of its sold-out
quantities; only the root-finding runs in Python, one Arrow batch at a time.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.numbers import sum_if
from shelfgap.functions.stock import is_in_stock_by_units
from shelfgap.schemas import SERIES_KEYS
from shelfgap.sources.dataset import Dataset

# Pickle the solver by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 200
_TOLERANCE = 1e-13
_MAX_EXPONENT = 600
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def estimate_rates(daily: DataFrame) -> DataFrame:
    """Compute mean sales and the MLE demand rate for each series with an uncensored day."""
    units = F.col("sls_ut_qn")
    is_uncensored = F.col("sold_out_at").isNull()
    sold_out_at = F.when(F.col("inv_oh_ut_qn") <= 0, units).alias("sold_out_at")
    histogram = (
        daily.filter(is_in_stock_by_units() & (units >= 0))
        .groupBy(*SERIES_KEYS, sold_out_at)
        .agg(F.count("*").alias("n_days"), F.sum(units.cast("double")).alias("units"))
    )
    bounds = F.collect_list(F.when(~is_uncensored, F.struct("sold_out_at", "n_days")))
    series_stats = histogram.groupBy(*SERIES_KEYS).agg(
        sum_if(is_uncensored, "n_days").alias("n_open"),
        sum_if(~is_uncensored, "n_days").alias("n_sold_out"),
        (F.sum("units") / F.sum("n_days")).alias("naive_rate"),
        sum_if(is_uncensored, "units").alias("open_units"),
        F.sort_array(bounds).alias("bounds"),
    )
    mle_rate_udf = F.arrow_udf(_solve_mle_rates, "double")
    rate = mle_rate_udf("n_open", "open_units", "naive_rate", "bounds")
    return (
        series_stats.filter("n_open > 0")
        .withColumn("demand_rate", rate)
        .drop("open_units", "bounds")
    )


def censored_demand_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' daily demand, correcting for sales censored by selling out."""
    return estimate_rates(Dataset(spark, data_dir).daily_stock)


def _solve_mle_rates(
    n_open: pa.Array, open_units: pa.Array, naive_rate: pa.Array, bounds: pa.Array
) -> pa.Array:
    """Find the root of the log-likelihood's gradient for each series using Newton's method.

    The gradient is decreasing and convex, and the naive rate lies below its root, so the iterates
    increase to the root without overshooting.
    """
    n_open, open_units, rate = (
        np.array(x, float) for x in (n_open, open_units, naive_rate)
    )
    series_idx = np.repeat(np.arange(len(rate)), bounds.value_lengths().to_numpy())
    min_demand, n_days = (
        np.array(field, float) for field in bounds.flatten().flatten()
    )
    for _ in range(_MAX_STEPS):
        if not len(series_idx):
            return pa.array(rate)
        tail_gradient = _log_tail_derivative(min_demand, rate[series_idx])
        tail_curvature = tail_gradient * np.maximum(
            1 + tail_gradient - (min_demand - 1) / rate[series_idx], 0
        )
        active_idx, offsets = np.unique(series_idx, return_index=True)
        gradient = (
            open_units[active_idx] / rate[active_idx]
            - n_open[active_idx]
            + np.add.reduceat(n_days * tail_gradient, offsets)
        )
        curvature = open_units[active_idx] / rate[active_idx] ** 2 + np.add.reduceat(
            n_days * tail_curvature, offsets
        )
        step = np.zeros_like(rate)
        step[active_idx] = np.maximum(gradient / curvature, 0)
        rate += step
        unconverged = (step > _TOLERANCE * rate)[series_idx]
        series_idx = series_idx[unconverged]
        min_demand = min_demand[unconverged]
        n_days = n_days[unconverged]
    raise RuntimeError(f"A demand rate did not settle within {_MAX_STEPS} steps")


def _log_tail_derivative(min_demand: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Return the derivative of log P(demand >= min_demand) with respect to the rate.

    That probability is the integral of the gamma density x^(min_demand-1) e^-x from 0 to the rate.
    It is computed relative to the density at the rate, by Gauss-Legendre quadrature over the
    non-negligible interval, so neither cost nor accuracy depends on the size of the quantities.
    """
    power = min_demand - 1
    start, end = _integration_bounds(power, rate)
    distance_to_rate = (rate - end)[:, None] + np.outer(end - start, (_NODES + 1) / 2)
    log_density = (
        power[:, None] * np.log1p(-distance_to_rate / rate[:, None]) + distance_to_rate
    )
    density = np.exp(np.minimum(log_density, _MAX_EXPONENT))
    return 2 / (end - start) / (density * _WEIGHTS).sum(axis=1)


def _integration_bounds(
    power: np.ndarray, rate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval of [0, ``rate``] outside which x^power e^-x is below e^-40 of its peak.

    It extends ten standard deviations from the mode, or less where the density falls steeply.
    """
    peak = np.minimum(rate, power)
    std_dev = np.sqrt(power)
    steepness = np.maximum(np.maximum(4 * std_dev, power - peak), 1)
    start = np.maximum(peak - 40 * peak / steepness, 0)
    return start, np.minimum(rate, power + 10 * std_dev + 40)
