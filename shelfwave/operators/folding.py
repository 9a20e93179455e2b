"""Stateful folds over the ordered rows of each series."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lag,
    lit,
    sort_array,
    struct,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.frames import top_n_per_group
from shelfwave.operators.slicing import SLICE, find_skewed_groups
from shelfwave.sources.folders import materialize

_SLICE_KEY = [*SERIES_KEYS, SLICE]
_NUM_PARALLEL_PASSES = 3


def fold_series(
    silver: DataFrame,
    start: Column,
    advance: Callable[[Column, Column], Column],
    hand_over: Callable[[Column], Column],
) -> DataFrame:
    """Fold each series from the initial state ``start`` and return each slice's final ``state``.

    A non-skewed series is a single slice. ``advance(state, readings)`` applies an ordered array
    of readings to a state. ``hand_over`` converts one slice's final state into the next slice's
    initial state by clearing the accumulated results.

    The slices of a skewed series are folded speculatively in parallel, all from ``start`` at
    first. Slices with a stale initial state are recomputed until none remain, so the result
    matches a sequential fold. A recurrence whose final state does not depend on its initial
    state converges in two passes. Others fall back to one slice per series in each pass.
    """
    sorted_readings = sort_array(collect_list(struct(*SERIES_SORT_COLUMNS))).alias(
        "readings"
    )
    final_state = advance(col("entry"), col("readings")).alias("state")

    def fold_slices(df: DataFrame) -> DataFrame:
        return df.select(*_SLICE_KEY, "entry", final_state)

    def fold_unsliced(df: DataFrame) -> DataFrame:
        series_df = df.groupBy(*SERIES_KEYS).agg(sorted_readings)
        return fold_slices(series_df.withColumns({SLICE: lit(0), "entry": start})).drop(
            "entry"
        )

    readings = silver.select(*READING_COLUMNS)
    skewed_groups = find_skewed_groups(readings, SERIES_KEYS, SERIES_SORT_COLUMNS)
    if not skewed_groups:
        return fold_unsliced(readings)

    regular_df, skewed_df = skewed_groups.split(readings)
    sliced_df = skewed_groups.cut(skewed_df, [*SERIES_KEYS, *SERIES_SORT_COLUMNS])
    # Write one slice per file so that a pass over a few slices can skip the other files.
    partitioned_df = sliced_df.repartitionByRange(skewed_groups.n_slices, SLICE)
    slices_df = materialize(partitioned_df.groupBy(*_SLICE_KEY).agg(sorted_readings))
    states_df = materialize(fold_slices(slices_df.withColumn("entry", start)))
    previous_state = lag(hand_over(col("state"))).over(
        Window.partitionBy(*SERIES_KEYS).orderBy(SLICE)
    )
    for n_passes in itertools.count(1):
        stale_df = (
            states_df.withColumn("due", coalesce(previous_state, start))
            .where(~col("due").eqNullSafe(col("entry")))
            .select(*_SLICE_KEY, col("due").alias("entry"))
        )
        if n_passes >= _NUM_PARALLEL_PASSES:
            stale_df = top_n_per_group(stale_df, SERIES_KEYS, [SLICE], 1)
        if not (stale_slice_ids := stale_df.agg(collect_set(SLICE)).first()[0]):
            break
        recomputed_df = fold_slices(
            slices_df.where(col(SLICE).isin(stale_slice_ids)).join(stale_df, _SLICE_KEY)
        )
        states_df = materialize(
            states_df.join(stale_df, _SLICE_KEY, "left_anti").unionByName(recomputed_df)
        )
    return fold_unsliced(regular_df).unionByName(states_df.drop("entry"))
