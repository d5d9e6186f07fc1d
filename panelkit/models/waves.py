"""Logistic curve fitting for each location's cumulative cases."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.columns import DATE, LOCATION_KEY
from panelkit.operators.series import collect_case_series

START_RATES = (0.05, 0.1, 0.2, 0.4)
MIN_RATE, MAX_RATE = 1e-3, 2.0
# Upper bound on a curve's growth after the last observed day, as a power of e.
MAX_GROWTH_AHEAD = 7.0

_RESULT_COLUMNS = ("final_size", "rate", "midpoint_day", "rmse")
_MAX_STEPS = 25
_MIN_IMPROVEMENT = 1e-4


class LogisticCurve(NamedTuple):
    """Parameters and RMSE of a logistic fit. ``shape`` is the unit-height curve on the fitted days."""

    final_size: float
    rate: float
    midpoint_day: float
    rmse: float
    shape: np.ndarray


def fit_waves(documents: DataFrame, min_days: int = 21) -> DataFrame:
    """Fit ``final_size / (1 + exp(-rate * (t - midpoint_day)))`` to each location's positive totals.

    ``t`` counts calendar days from the location's ``first_date``. ``final_size`` is unreliable if the
    series has not reached its inflection point, indicated by a midpoint after the last observed day.
    """
    series = collect_case_series(documents).filter(F.size("points") >= min_days)
    fit_udf = F.arrow_udf(_fit_logistic_batch, "array<double>")
    fitted = series.withColumn(
        "fit", fit_udf(f"points.{DATE}", "points.total_confirmed")
    )
    return fitted.select(
        *LOCATION_KEY,
        F.size("points").cast("bigint").alias("days_used"),
        F.col("points")[0][DATE].alias("first_date"),
        *[
            F.col("fit")[index].alias(name)
            for index, name in enumerate(_RESULT_COLUMNS)
        ],
    )


def fit_logistic(days: np.ndarray, totals: np.ndarray) -> LogisticCurve:
    """Fit a logistic curve to the totals by least squares. ``days`` must ascend from 0.

    A grid search over integer midpoints and a few rates avoids local minima, and Gauss-Newton steps
    then refine the best candidate. A step that does not reduce the error is retried at a smaller size.
    """
    best = _fit_final_size(days, totals, *_scan(days, totals))
    step_size = 1.0
    for _ in range(_MAX_STEPS):
        candidate = _fit_final_size(
            days, totals, *_gauss_newton_step(days, totals, best, step_size)
        )
        improvement = best.rmse - candidate.rmse
        best, step_size = (
            (candidate, min(1.0, step_size * 2))
            if improvement > 0
            else (best, step_size / 4)
        )
        if abs(improvement) <= _MIN_IMPROVEMENT * best.rmse:
            break
    return best


def _logistic(exponent: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-exponent, 300)))


def _fit_final_size(
    days: np.ndarray, totals: np.ndarray, rate: float, midpoint: float
) -> LogisticCurve:
    """Fit a curve with a fixed rate and midpoint, solving for its final size in closed form."""
    shape = _logistic(rate * (days - midpoint))
    final_size = (shape @ totals) / (shape @ shape)
    residuals = totals - final_size * shape
    return LogisticCurve(
        final_size, rate, midpoint, np.sqrt(residuals @ residuals / len(days)), shape
    )


def _gauss_newton_step(
    days: np.ndarray, totals: np.ndarray, curve: LogisticCurve, step_size: float
) -> tuple[float, float]:
    """Return the rate and midpoint after one damped Gauss-Newton step, clipped to their bounds."""
    slope = curve.shape * (1 - curve.shape)
    jacobian = np.stack(
        [curve.shape, slope * (days - curve.midpoint_day), -slope * curve.rate], 1
    )
    delta = (
        step_size
        * np.linalg.lstsq(jacobian, totals / curve.final_size - curve.shape)[0]
    )
    rate = min(max(curve.rate + delta[1], MIN_RATE), MAX_RATE)
    max_midpoint = days[-1] + MAX_GROWTH_AHEAD / rate
    return rate, min(max(curve.midpoint_day + delta[2], -days[-1]), max_midpoint)


def _scan(days: np.ndarray, totals: np.ndarray) -> tuple[float, float]:
    """Grid-search for the initial rate and integer midpoint that maximize the explained sum of squares."""
    dense_totals = np.bincount(days.astype(int), totals)
    observation_counts = np.bincount(days.astype(int))
    candidates = []
    for rate in START_RATES:
        shape = _logistic(rate * np.arange(-days[-1], days[-1] + 1))
        explained = _fft_cross_correlate(
            dense_totals, shape
        ) ** 2 / _fft_cross_correlate(observation_counts, shape**2)
        candidates.append((explained.max(), rate, float(explained.argmax())))
    return max(candidates)[1:]


def _fft_cross_correlate(values: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Use the FFT to compute the dot product of ``values`` with ``curve`` centred on each day."""
    fft_size = 1 << len(curve).bit_length()
    correlation = np.fft.irfft(
        np.fft.rfft(values, fft_size) * np.fft.rfft(curve[::-1], fft_size), fft_size
    )
    return correlation[len(values) - 1 : len(curve)]


def _fit_logistic_batch(dates: pa.Array, totals: pa.Array) -> pa.Array:
    fits = []
    for location_dates, location_totals in zip(dates, totals):
        days = location_dates.values.view(pa.int32()).to_numpy().astype(float)
        curve = fit_logistic(
            days - days[0], location_totals.values.to_numpy().astype(float)
        )
        fits.append([getattr(curve, name) for name in _RESULT_COLUMNS])
    return pa.array(fits, pa.list_(pa.float64()))
