"""Skew-aware window computations over groups of any size.

A window function sorts each group in a single task. That is fastest for a typical series of a
few thousand rows, but does not scale to one holding a third of the table, as when a feed
assigns every row a default id. Group sizes are therefore estimated first. Regular groups use a
plain window. Skewed groups are range-partitioned into consecutive slices that are processed in
parallel, and only the data needed across slice boundaries is exchanged. Both paths are exact.

The sort columns must uniquely identify each row within its group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfwave.columns import SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.sources.folders import materialize

SLICE = "slice_no"
SLICE_ROWS_SETTING = "spark.shelfwave.sliceRows"
TASK_ROWS_SETTING = "spark.shelfwave.taskRows"

_DEFAULT_TASK_ROWS = 1_000_000
_DEFAULT_SLICE_ROWS = 200_000
# Caps the slice count, even if slices then exceed their configured size. This bounds every
# computation that has one row per slice.
_MAX_SLICES = 100_000
# Above this many skewed groups, slice all groups instead of listing the skewed ones in a filter.
_MAX_LISTED_GROUPS = 1_000
_PROBES_PER_SLICE = 32


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows from one group to assign to a task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, using the estimate ``n_rows`` to keep partition sizes bounded.

    Spark sizes tasks by compressed bytes, but readings are many times larger in memory. The
    partition count grows by doubling so that steps with similar estimates share one shuffle.
    """
    spark = df.sparkSession
    if n_rows <= get_rows_per_task(spark):
        return df.repartition(*keys)
    n_partitions = spark.sparkContext.defaultParallelism
    while n_partitions * get_rows_per_task(spark) < n_rows:
        n_partitions *= 2
    return df.repartition(n_partitions, *keys)


@dataclass(frozen=True)
class Oversized:
    """Skewed groups too large for one task: a predicate matching their rows, and a slice count."""

    contains: Column
    n_slices: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize ``df`` once and split it into regular and skewed groups."""
        materialized_df = materialize(df)
        return materialized_df.where(~self.contains), materialized_df.where(
            self.contains
        )

    def cut(self, df: DataFrame, sort_columns: Sequence[Column | str]) -> DataFrame:
        """Range-partition ``df`` by ``sort_columns`` into numbered slices of roughly equal size.

        The result is materialized because Spark resamples range boundaries on each evaluation.
        """
        partitioned_df = df.repartitionByRange(self.n_slices, *sort_columns)
        return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> Oversized | None:
    """Return the skewed groups, if any. This affects the execution strategy, never the results."""
    return estimate_group_sizes(df, keys, sort_columns)[1]


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str] | None = None
) -> tuple[int, Oversized | None]:
    """Return the estimated row count and the skewed groups, if any.

    Samples one row in a few thousand using a hash filter, which Spark applies before any
    shuffle. Falls back to random sampling when there are no ``sort_columns`` to identify rows.
    """
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    stride = max(
        1, min(rows_per_slice, get_rows_per_task(df.sparkSession)) // _PROBES_PER_SLICE
    )
    if sort_columns is None:
        sample_df = df.select(*keys).sample(1 / stride, seed=0)
    else:
        sample_df = df.select(*keys, *sort_columns).where(
            xxhash64(*keys, *sort_columns) % stride == 0
        )
    group_hash = xxhash64(lit(0), *keys)
    group_sizes = sample_df.select(group_hash.alias("group")).rollup("group")
    group_sizes = group_sizes.agg((count("*") * stride).alias("n_rows"))
    # The rollup's grand total has a null group, so it sorts first.
    large_groups_df = group_sizes.where(
        isnull("group") | (col("n_rows") > rows_per_slice)
    ).orderBy("group")
    total, *skewed_groups = large_groups_df.limit(_MAX_LISTED_GROUPS + 2).collect() or [
        Row(n_rows=0)
    ]
    if not skewed_groups:
        return total.n_rows, None
    if len(skewed_groups) > _MAX_LISTED_GROUPS:
        is_skewed, n_rows = lit(True), total.n_rows
    else:
        is_skewed = group_hash.isin([r.group for r in skewed_groups])
        n_rows = sum(r.n_rows for r in skewed_groups)
    return total.n_rows, Oversized(
        is_skewed, min(math.ceil(n_rows / rows_per_slice), _MAX_SLICES)
    )


def repartition_by_series(readings_df: DataFrame) -> DataFrame:
    """Repartition deduplicated readings by series, unless any series is skewed.

    Downstream per-series aggregations and windows then reuse this shuffle. With skew, each
    shuffles separately, so partial aggregation can reduce the skewed series first.
    """
    n_rows, skewed_groups = estimate_group_sizes(
        readings_df, SERIES_KEYS, SERIES_SORT_COLUMNS
    )
    return (
        readings_df
        if skewed_groups
        else repartition_by_row_count(readings_df, SERIES_KEYS, n_rows)
    )


def with_sliding_columns(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` that read at most ``before`` preceding and ``after`` following rows."""
    group_window_columns = columns(Window.partitionBy(*keys).orderBy(*sort_columns))
    n_rows, skewed_groups = estimate_group_sizes(df, keys, sort_columns)

    def apply_group_window(df: DataFrame) -> DataFrame:
        needs_repartition = keys and n_rows > get_rows_per_task(df.sparkSession)
        return (
            repartition_by_row_count(df, keys, n_rows) if needs_repartition else df
        ).withColumns(group_window_columns)

    if not skewed_groups:
        return apply_group_window(df)

    regular_df, skewed_df = skewed_groups.split(df)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*sort_columns)
    full_slice_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(slice_window)
    sliced_df = skewed_groups.cut(skewed_df, [*keys, *sort_columns]).withColumns(
        {
            "n_before": row_number - 1,
            "n_after": count("*").over(full_slice_frame) - row_number,
        }
    )
    # Rows whose frame crosses a slice boundary are computed over only the group's rows near
    # boundaries, which include every row in those frames.
    frame_within_slice = (col("n_before") >= before) & (col("n_after") >= after)
    near_boundary = least("n_before", "n_after") < before + after
    interior_df = sliced_df.withColumns(columns(slice_window)).where(frame_within_slice)
    boundary_df = (
        sliced_df.where(near_boundary)
        .withColumns(group_window_columns)
        .where(~frame_within_slice)
    )
    regular_df = apply_group_window(regular_df)
    return regular_df.unionByName(
        interior_df.unionByName(boundary_df).select(*regular_df.columns)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    sort_columns: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``."""

    def build_cumulative_sums(*partition_columns: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        cumulative_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.sum(value).over(cumulative_frame) for name, value in totals.items()
        }

    skewed_groups = find_skewed_groups(df, keys, sort_columns)
    if not skewed_groups:
        return df.withColumns(build_cumulative_sums(*keys))

    regular_df, skewed_df = skewed_groups.split(df)
    # A struct join key makes the join null-safe.
    sliced_df = skewed_groups.cut(skewed_df, [*keys, *sort_columns]).withColumn(
        "slice_key", struct(*keys, SLICE)
    )
    preceding_slices_frame = (
        Window.partitionBy(*(f"slice_key.{key}" for key in keys))
        .orderBy(f"slice_key.{SLICE}")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_slices_frame).alias(name) for name in totals)
    )
    offsets_df = (
        sliced_df.groupBy("slice_key")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select("slice_key", preceding_totals.alias("carried"))
    )
    skewed_totals_df = sliced_df.join(offsets_df, "slice_key").withColumns(
        {
            name: slice_sum + coalesce(col("carried")[name], lit(0))
            for name, slice_sum in build_cumulative_sums("slice_key").items()
        }
    )
    regular_df = regular_df.withColumns(build_cumulative_sums(*keys))
    return regular_df.unionByName(skewed_totals_df.select(*regular_df.columns))
