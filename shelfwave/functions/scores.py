"""Shock scores, shock flags and forecast error metrics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnan, sqrt, stddev_samp, when

# A shock is at least this many standard deviations from the expected value.
SHOCK_THRESHOLD = 3.0
# Added to the standard deviation to avoid division by zero on a constant series.
EPSILON = 1e-6


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < float("inf")


def z_score(
    value: Column | str, expected: Column | str, stddev: Column | str
) -> Column:
    """Return the signed distance of ``value`` from ``expected``, in standard deviations."""
    return (_to_column(value) - _to_column(expected)) / (_to_column(stddev) + EPSILON)


def shock_score(
    value: Column | str, expected: Column | str, stddev: Column | str
) -> Column:
    """Return the absolute z-score, which treats spikes and drops equally."""
    return F.abs(z_score(value, expected, stddev))


def shock_flag(score: Column | str, threshold: float = SHOCK_THRESHOLD) -> Column:
    """Return 1 if ``score`` is at least ``threshold``, else 0. Null and NaN scores return 0."""
    return when((_to_column(score) >= threshold) & ~isnan(score), 1).otherwise(0)


def mean_and_stddev(
    value: Column | str, window: WindowSpec | None = None
) -> list[Column]:
    """Return the mean and sample standard deviation, as aggregates or over a window frame.

    If all values are equal, the mean is exactly that value. Dividing their sum can introduce a
    floating-point rounding error, which a z-score would amplify a million times.
    """
    mean, stddev, minimum = (
        statistic if window is None else statistic.over(window)
        for statistic in (avg(value), stddev_samp(value), F.min(value))
    )
    return [when(stddev == 0, minimum).otherwise(mean), stddev]


def mae(forecast: Column | str, actual: Column | str) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return avg(F.abs(_to_column(forecast) - _to_column(actual)))


def rmse(forecast: Column | str, actual: Column | str) -> Column:
    """Return the root mean squared error over rows where both values are non-null."""
    error = _to_column(forecast) - _to_column(actual)
    return sqrt(avg(error * error))
