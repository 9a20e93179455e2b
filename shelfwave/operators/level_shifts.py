"""Level shift detection using a two-sided CUSUM (Page, 1954)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from shelfwave.columns import SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.functions.scores import SHOCK_THRESHOLD, z_score
from shelfwave.operators.folding import fold_series
from shelfwave.operators.slicing import with_running_totals
from shelfwave.sources.folders import materialize

_CHUNK_ROWS = 512
_ALARM_SCHEMA = (
    "struct<date: date, demand: double, direction: string,"
    " baseline_mean: double, baseline_std: double>"
)


def _build_cusum_state(
    alarms: Column, n_rows=0, mean=0.0, sum_squares=0.0, up=0.0, down=0.0
) -> Column:
    """Build the state struct: baseline count, mean and sum of squared deviations, both CUSUMs and alarms."""
    fields = {
        "n_rows": n_rows,
        "mean": mean,
        "squares": sum_squares,
        "up": up,
        "down": down,
    }
    return struct(
        *(lit(v).alias(name) for name, v in fields.items()), alarms.alias("alarms")
    )


def cusum_level_shifts(
    silver: DataFrame, baseline_rows: int = 28, slack: float = 0.5, limit: float = 8.0
) -> DataFrame:
    """Return one row per level shift, with the baseline it was detected against.

    The first ``baseline_rows`` readings of a series set its baseline. Each later reading adds
    ``z - slack`` to the upward sum and ``-z - slack`` to the downward sum; both are floored at 0.
    Z-scores are clipped to the shock threshold so that a single spike does not count as a shift.
    A sum above ``limit`` raises an alarm, and the readings after it set a new baseline.
    """

    def update_state(state: Column, reading: Column) -> Column:
        demand = reading["demand"]
        alarms = state["alarms"]
        n_rows = state["n_rows"]
        mean = state["mean"]
        sum_squares = state["squares"]

        # Welford's algorithm keeps the standard deviation of equal values at exactly 0.
        new_mean = mean + (demand - mean) / (n_rows + 1)
        new_sum_squares = sum_squares + (demand - mean) * (demand - new_mean)

        stddev = sqrt(sum_squares / (baseline_rows - 1))
        z_cap = lit(SHOCK_THRESHOLD)
        z = greatest(-z_cap, least(z_cap, z_score(demand, mean, stddev)))
        up = greatest(lit(0.0), state["up"] + z - slack)
        down = greatest(lit(0.0), state["down"] - z - slack)

        def exceeds_limit(cusum: Column) -> Column:
            # Rounding is slow, so short-circuit on the unrounded comparison first.
            return (cusum > limit) & (F.round(cusum, 6) > limit)

        def reset_with_alarm(direction: str) -> Column:
            alarm = struct(reading["date"], demand, lit(direction), mean, stddev)
            return _build_cusum_state(concat(alarms, array(alarm.cast(_ALARM_SCHEMA))))

        return (
            when(
                n_rows < baseline_rows,
                _build_cusum_state(alarms, n_rows + 1, new_mean, new_sum_squares),
            )
            .when(exceeds_limit(up), reset_with_alarm("rise"))
            .when(exceeds_limit(down), reset_with_alarm("fall"))
            .otherwise(_build_cusum_state(alarms, n_rows, mean, sum_squares, up, down))
        )

    empty_alarms = array().cast(f"array<{_ALARM_SCHEMA}>")

    def clear_alarms(state: Column) -> Column:
        return state.withField("alarms", empty_alarms)

    def fold_readings(state: Column, readings: Column) -> Column:
        # Spark copies the state at every step, so keep earlier alarms out of the inner fold.
        def fold_chunk(acc: Column, chunk_start: Column) -> Column:
            return aggregate(
                F.slice(readings, chunk_start, _CHUNK_ROWS),
                clear_alarms(acc),
                update_state,
                lambda result: result.withField(
                    "alarms", concat(acc.alarms, result.alarms)
                ),
            )

        chunk_starts = sequence(lit(1), size(readings), lit(_CHUNK_ROWS))
        return aggregate(chunk_starts, state, fold_chunk)

    states_df = fold_series(
        silver, _build_cusum_state(empty_alarms), fold_readings, clear_alarms
    )
    alarms_df = materialize(states_df.select(*SERIES_KEYS, inline("state.alarms")))
    return with_running_totals(
        alarms_df, SERIES_KEYS, SERIES_SORT_COLUMNS, {"shift_no": lit(1)}
    ).select(
        *SERIES_KEYS,
        col("shift_no").cast("int"),
        *SERIES_SORT_COLUMNS,
        "direction",
        "baseline_mean",
        "baseline_std",
    )
