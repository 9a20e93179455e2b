"""Per-series regression on a base level, a linear trend and weekly seasonality."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    bit_or,
    col,
    cos,
    count,
    datediff,
    expr,
    hypot,
    sin,
    sqrt,
    var_pop,
)

from shelfwave.columns import SERIES_KEYS, SERIES_DAY_KEYS
from shelfwave.operators.slicing import repartition_by_series

_REGRESSION_TERMS = ["day", "sine", "cosine"]
_ALL_WEEKDAYS_MASK = 0b1111111


def fit_trend(silver: DataFrame, min_days: int = 28) -> DataFrame:
    """Fit demand by least squares on an intercept, the day number and a seven-day sinusoid.

    A series needs ``min_days`` distinct dates that cover every weekday. Days are numbered from
    its first date. All readings are used, including shocks. They are pre-aggregated to daily
    means weighted by reading count, which gives the same fit from at most one row per day.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    weight = col("n_values")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(series_window) / F.sum(weight).over(
            series_window
        )

    phase = math.tau * (col("day") % 7) / 7
    weekday_bit = expr("shiftleft(1, weekday(date))")
    daily_df = (
        repartition_by_series(silver)
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            count("*").alias("n_values"),
            avg("demand").alias("demand"),
            var_pop("demand").alias("variance_within"),
        )
        .withColumns(
            {
                "day": datediff("date", F.min("date").over(series_window)).cast(
                    "double"
                ),
                "n_days": count("*").over(series_window),
                "weekdays": bit_or(weekday_bit).over(series_window),
            }
        )
        .where((col("n_days") >= min_days) & (col("weekdays") == _ALL_WEEKDAYS_MASK))
        .withColumns({"sine": sin(phase), "cosine": cos(phase)})
    )

    # Centring removes the intercept from the normal equations and keeps them well conditioned.
    variables = [*_REGRESSION_TERMS, "demand"]
    centred = {name: col(name) - col(f"mean_{name}") for name in variables}
    moments_df = daily_df.withColumns(
        {f"mean_{name}": weighted_mean(col(name)) for name in variables}
    )
    moments_df = moments_df.withColumns(
        {
            f"{a}_{b}": weighted_mean(centred[a] * centred[b])
            for a in _REGRESSION_TERMS
            for b in variables
        }
    )
    slopes = _solve_linear_system(
        [[col(f"{a}_{b}") for a in _REGRESSION_TERMS] for b in _REGRESSION_TERMS],
        [col(f"{a}_demand") for a in _REGRESSION_TERMS],
    )
    fitted_df = moments_df.withColumns(
        {f"per_{term}": slope for term, slope in zip(_REGRESSION_TERMS, slopes)}
    )

    residual = centred["demand"] - sum(
        col(f"per_{term}") * centred[term] for term in _REGRESSION_TERMS
    )
    base_level = col("mean_demand") - sum(
        col(f"per_{t}") * col(f"mean_{t}") for t in _REGRESSION_TERMS
    )
    sum_squared_errors = F.sum(weight * (residual * residual + col("variance_within")))
    return fitted_df.groupBy(*SERIES_KEYS).agg(
        F.sum(weight).alias("n_rows"),
        any_value(base_level).alias("base_level"),
        any_value("per_day").alias("trend"),
        hypot(any_value("per_sine"), any_value("per_cosine")).alias("weekly_amplitude"),
        sqrt(sum_squared_errors / F.sum(weight)).alias("rmse"),
    )


def _solve_linear_system(
    matrix_columns: list[list[Column]], rhs: list[Column]
) -> list[Column]:
    """Solve a 3x3 linear system using Cramer's rule."""

    def determinant(a: list[Column], b: list[Column], c: list[Column]) -> Column:
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    return [
        determinant(*matrix_columns[:i], rhs, *matrix_columns[i + 1 :])
        / determinant(*matrix_columns)
        for i in range(3)
    ]
