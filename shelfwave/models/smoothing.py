"""Per-series simple exponential smoothing, a local baseline for the global forest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
)

from shelfwave.columns import SERIES_KEYS
from shelfwave.operators.folding import fold_series
from shelfwave.operators.slicing import SLICE

SMOOTHING_FACTORS = tuple(tenths / 10 for tenths in range(1, 10))


def fit_smoothing(
    silver: DataFrame, weights: Sequence[float] = SMOOTHING_FACTORS
) -> DataFrame:
    """Return the best ``alpha``, its RMSE and its forecast for each series with 2+ readings.

    The level is initialized to the first demand value and updated by ``alpha`` times each error.
    All smoothing factors in ``weights`` are evaluated in one pass; ties go to the smallest.
    """
    level_fields = [f"level_{i}" for i in range(len(weights))]
    sse_fields = [f"squares_{i}" for i in range(len(weights))]

    def build_state(
        n_rows: Column, levels: list[Column], sse_values: list[Column]
    ) -> Column:
        fields = zip(
            ["n_rows", *level_fields, *sse_fields], [n_rows, *levels, *sse_values]
        )
        return struct(*(value.alias(name) for name, value in fields))

    def init_state(levels: list[Column]) -> Column:
        return build_state(lit(0), levels, [lit(0.0)] * len(weights))

    def update_state(state: Column, reading: Column) -> Column:
        demand = reading["demand"]
        levels = [coalesce(state[name], demand) for name in level_fields]
        errors = [demand - level for level in levels]
        return build_state(
            state["n_rows"] + 1,
            [
                level + alpha * error
                for level, alpha, error in zip(levels, weights, errors)
            ],
            [state[name] + error * error for name, error in zip(sse_fields, errors)],
        )

    slice_states_df = fold_series(
        silver,
        start=init_state([lit(None).cast("double")] * len(weights)),
        advance=lambda state, readings: aggregate(readings, state, update_state),
        hand_over=lambda state: init_state([state[name] for name in level_fields]),
    )

    def build_candidate(alpha: float, level_field: str, sse_field: str) -> Column:
        rmse = sqrt(try_divide(F.sum(sse_field), F.sum("n_rows") - 1))
        return struct(
            F.round(rmse, 6).alias("compared"),
            lit(alpha).alias("alpha"),
            rmse.alias("rmse"),
            max_by(level_field, SLICE).alias("y_hat"),
        )

    best_fit = array_min(
        array(*map(build_candidate, weights, level_fields, sse_fields))
    )
    return (
        slice_states_df.select(*SERIES_KEYS, SLICE, "state.*")
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("n_rows").alias("n_rows"), best_fit.alias("best"))
        .where(col("n_rows") > 1)
        .select(*SERIES_KEYS, "n_rows", "best.alpha", "best.rmse", "best.y_hat")
    )
