"""Shock recovery time: how long demand takes to return to its baseline range."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    isnull,
    lead,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    when,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.functions.scores import EPSILON, SHOCK_THRESHOLD, shock_score
from shelfwave.operators.shocks import is_shock, prior_window_shocks
from shelfwave.operators.slicing import (
    SLICE,
    Oversized,
    find_skewed_groups,
    get_rows_per_slice,
)
from shelfwave.sources.folders import materialize

_SHOCK = [*READING_COLUMNS, "direction"]
_BASELINE = ["prior_mean", "prior_std"]
_SLICE_KEY = [*SERIES_KEYS, SLICE]
_SEARCH_RESULT = "date date, store_id string, item_id string, demand double, direction string, recovered_on date"
_QUICK_ROWS = 7
_READINGS_PER_STEP = 256
_NEVER = np.iinfo(np.int32).max


def shock_recovery_time(
    silver: DataFrame, threshold: float = SHOCK_THRESHOLD
) -> DataFrame:
    """For each shock, find the first later date with a reading in the shock's baseline range.

    The lookahead is unbounded; ``recovered_on`` and ``recovery_days`` are null if demand never
    recovers.
    """
    if skewed_groups := find_skewed_groups(silver, SERIES_KEYS, SERIES_SORT_COLUMNS):
        regular_df, skewed_df = skewed_groups.split(silver.select(*READING_COLUMNS))
        shocks_df = _find_recoveries_by_series(regular_df, threshold).unionByName(
            _find_recoveries_by_slice(skewed_df, skewed_groups, threshold)
        )
    else:
        shocks_df = _find_recoveries_by_series(silver, threshold)
    return shocks_df.withColumn("recovery_days", datediff("recovered_on", "date"))


def _find_recoveries_by_series(silver: DataFrame, threshold: float) -> DataFrame:
    """Find recovery dates, using a lookahead window for the common case of a quick recovery.

    Only the rows from a series' first unresolved shock onwards go through the full search.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(*SERIES_SORT_COLUMNS)

    def lead_date_if_recovered(offset: int) -> Column:
        day, demand = (
            lead(name, offset).over(series_window) for name in SERIES_SORT_COLUMNS
        )
        return when(
            (day > col("date")) & (shock_score(demand, *_BASELINE) < threshold), day
        )

    quick_recovery_date = coalesce(
        *map(lead_date_if_recovered, range(1, _QUICK_ROWS + 1))
    )
    labelled_df = prior_window_shocks(silver, threshold).withColumn(
        "recovered_on", quick_recovery_date
    )
    is_unresolved = is_shock() & isnull("recovered_on")
    search_input_df = labelled_df.withColumns(
        {
            "direction": when(is_unresolved, col("direction")),
            "is_reading": F.max(is_unresolved).over(series_window),
        }
    )
    resolved_df = labelled_df.where(is_shock() & ~is_unresolved).select(
        *_SHOCK, "recovered_on"
    )
    return resolved_df.unionByName(
        _search(search_input_df.where("is_reading"), SERIES_KEYS, threshold)
    )


def _search(df: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Search each group's ``is_reading`` rows for the recovery date of each of its shocks.

    Shocks are the rows with a non-null ``direction``.
    """

    def search_group(group: pa.Table) -> pa.Table:
        shocks = group.filter(group["direction"].is_valid())
        readings = (
            group.select(SERIES_SORT_COLUMNS)
            .filter(group["is_reading"])
            .sort_by("date")
        )
        days = _find_first_days_in_range(readings, shocks, threshold)
        recovered_on = pa.array(days, pa.date32(), mask=days == _NEVER)
        return shocks.select(_SHOCK).append_column("recovered_on", recovered_on)

    required_cols = dict.fromkeys([*_SHOCK, *_BASELINE, "is_reading", *keys])
    return (
        df.select(*required_cols)
        .groupBy(*keys)
        .applyInArrow(search_group, _SEARCH_RESULT)
    )


def _find_first_days_in_range(
    readings: pa.Table, shocks: pa.Table, threshold: float
) -> np.ndarray:
    """Return each shock's recovery date as an epoch day, or ``_NEVER`` if there is none.

    Readings are scanned in batches. An unresolved shock is compared with a full batch only if the
    batch value nearest its baseline mean is in range, which happens at most twice per shock.
    """
    days = readings["date"].cast(pa.int32()).to_numpy()
    values = readings["demand"].to_numpy()
    shock_days = shocks["date"].cast(pa.int32()).to_numpy()
    mean = shocks["prior_mean"].to_numpy()
    scale = shocks["prior_std"].to_numpy() + EPSILON

    def is_in_range(candidates: np.ndarray, shock_idx: np.ndarray) -> np.ndarray:
        return (
            np.abs(candidates - mean[shock_idx, None]) / scale[shock_idx, None]
            < threshold
        )

    recovered_on = np.full(shocks.num_rows, _NEVER, dtype=np.int32)
    for start in range(0, len(days), _READINGS_PER_STEP):
        batch = slice(start, start + _READINGS_PER_STEP)
        pending_idx = np.flatnonzero(
            (recovered_on == _NEVER) & (shock_days < days[batch][-1])
        )
        sorted_values = np.sort(values[batch])
        insertion_idx = np.searchsorted(sorted_values, mean[pending_idx])
        nearest_values = sorted_values.take(
            insertion_idx[:, None] + [-1, 0], mode="clip"
        )
        candidate_idx = pending_idx[
            is_in_range(nearest_values, pending_idx).any(axis=1)
        ]
        is_recovered = is_in_range(values[batch], candidate_idx) & (
            days[batch] > shock_days[candidate_idx, None]
        )
        recovered_on[candidate_idx] = np.where(is_recovered, days[batch], _NEVER).min(
            axis=1
        )
    return recovered_on


def _find_recoveries_by_slice(
    silver: DataFrame, skewed_groups: Oversized, threshold: float
) -> DataFrame:
    """Find recovery dates in skewed series by searching their time-ordered slices.

    Each shock starts in the slice of the earliest sort position where it could recover. The number
    of slices searched doubles on each pass (exponential search), which limits unnecessary scans.
    """
    labelled_df = materialize(
        prior_window_shocks(silver, threshold).select(*_SHOCK, *_BASELINE)
    )
    # Loosen the bound slightly so that rounding cannot skip a reading. The search itself is exact.
    lower_bound = 0.999 * col("prior_mean") - 1.001 * threshold * (
        col("prior_std") + EPSILON
    )
    shocks_df = labelled_df.dropna(subset="direction").withColumns(
        {"day": date_add("date", 1), "value": nanvl(lower_bound, lit(-1.0))}
    )
    keyed_readings_df = labelled_df.select(
        *READING_COLUMNS, col("date").alias("day"), col("demand").alias("value")
    )
    sliced_df = skewed_groups.cut(
        shocks_df.unionByName(keyed_readings_df, True), [*SERIES_KEYS, "day", "value"]
    )

    readings_df = sliced_df.where(isnull("direction")).select(*READING_COLUMNS, SLICE)
    last_slice = F.max(SLICE).over(Window.partitionBy(*SERIES_KEYS))
    last_slices_df = (
        sliced_df.select(*_SLICE_KEY).distinct().withColumn("last_slice", last_slice)
    )
    pending_df = (
        sliced_df.dropna(subset="direction")
        .drop("day", "value")
        .join(last_slices_df, _SLICE_KEY)
    )

    result_df, n_slices = None, 2
    while True:
        searched_df = materialize(
            _search_next_slices(pending_df, readings_df, n_slices, threshold)
        )
        is_pending = isnull("recovered_on") & (
            col(SLICE) + n_slices <= col("last_slice")
        )
        resolved_df = searched_df.where(~is_pending).select(*_SHOCK, "recovered_on")
        result_df = resolved_df if result_df is None else result_df.union(resolved_df)
        pending_df = searched_df.where(is_pending).drop("recovered_on")
        if pending_df.isEmpty():
            return result_df
        pending_df = pending_df.withColumn(SLICE, col(SLICE) + n_slices)
        n_slices *= 2


def _search_next_slices(
    pending_df: DataFrame, readings_df: DataFrame, n_slices: int, threshold: float
) -> DataFrame:
    """Add ``recovered_on`` by searching each pending shock's next ``n_slices`` slices.

    If a slice receives too many shocks, the shocks are salted into shards and the readings are
    replicated to each shard.
    """
    end_slice = least(col(SLICE) + n_slices - 1, "last_slice")
    shock_slices_df = pending_df.withColumn(SLICE, explode(sequence(SLICE, end_slice)))
    shock_counts_df = shock_slices_df.groupBy(*_SLICE_KEY).count()
    n_shards = 1 + (
        shock_counts_df.agg(F.max("count")).first()[0] or 0
    ) // get_rows_per_slice(shock_slices_df.sparkSession)

    replicated_df = readings_df.join(
        shock_counts_df, _SLICE_KEY, "left_semi"
    ).withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    sharded_df = shock_slices_df.withColumn(
        "shard", pmod(F.hash(*READING_COLUMNS), n_shards)
    ).unionByName(replicated_df, True)
    recoveries_df = _search(
        sharded_df.withColumn("is_reading", isnull("direction")),
        [*_SLICE_KEY, "shard"],
        threshold,
    )
    first_recovery_df = recoveries_df.groupBy(*READING_COLUMNS).agg(
        F.min("recovered_on").alias("recovered_on")
    )
    return pending_df.join(first_recovery_df, READING_COLUMNS)
