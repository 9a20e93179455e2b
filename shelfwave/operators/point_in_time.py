"""Point-in-time correct features, computed as of each reading's ingestion time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    least,
    lit,
    reverse,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.operators.cleaning import filter_valid_rows
from shelfwave.operators.features import DAYS_PER_WEEK
from shelfwave.operators.slicing import SLICE, find_skewed_groups
from shelfwave.sources.folders import materialize


def features_as_known(bronze: DataFrame) -> DataFrame:
    """Compute lags and rolling statistics for each valid reading as of its ingestion time.

    ``known_at`` is the reading's first ingestion time. Later loads never change a result, so
    late-arriving data cannot leak into a backtest on these features.
    """
    # Pass timestamps as epoch microseconds, because Arrow would attach the session time zone.
    readings_df = (
        filter_valid_rows(bronze, "ingested_at")
        .groupBy(*READING_COLUMNS)
        .agg(unix_micros(F.min("ingested_at")).alias("known_at"))
    )
    skewed_groups = find_skewed_groups(readings_df, SERIES_KEYS, SERIES_SORT_COLUMNS)
    if not skewed_groups:
        return _compute_features(_with_prior_values(readings_df, SERIES_KEYS))
    regular_df, skewed_df = skewed_groups.split(readings_df)
    sliced_df = _with_prior_values_across_slices(
        skewed_groups.cut(skewed_df, [*SERIES_KEYS, *SERIES_SORT_COLUMNS])
    )
    return _compute_features(
        _with_prior_values(regular_df, SERIES_KEYS).unionByName(sliced_df)
    )


def _with_prior_values(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``earlier``: up to seven preceding values as of the row's ``known_at``, nearest first.

    A window function is enough when none of the seven preceding rows arrived after the row. The
    other rows are flagged with ``asks`` and need a backward search, which is limited to the
    candidate rows that could supply one of their seven values.
    """
    asc_window = Window.partitionBy(*keys).orderBy(*SERIES_SORT_COLUMNS)
    desc_window = Window.partitionBy(*keys).orderBy(*map(desc, SERIES_SORT_COLUMNS))
    preceding = asc_window.rowsBetween(-DAYS_PER_WEEK, -1)
    following = desc_window.rowsBetween(-DAYS_PER_WEEK, -1)
    known_at = col("known_at")
    flagged_df = df.withColumn(
        "asks", (F.max(known_at).over(preceding) > known_at).eqNullSafe(True)
    )
    windowed_df = flagged_df.withColumn(
        "earlier", reverse(collect_list("demand").over(preceding))
    )

    min_lookup_time = F.min(when(col("asks"), known_at)).over(desc_window)
    is_candidate = F.max("asks").over(following) | (
        F.max(known_at).over(following) > min_lookup_time
    )
    search_input_df = flagged_df.withColumn(
        "involved", col("asks") | is_candidate
    ).where("involved")
    search_results_df = _search_back(search_input_df.drop("involved"), keys)
    return windowed_df.where("NOT asks").unionByName(search_results_df).drop("asks")


def _search_back(df: DataFrame, keys: list[str]) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return df.groupBy(*keys).applyInArrow(
        _lookup_prior_values, f"{schema}, earlier array<double>"
    )


def _lookup_prior_values(group: pa.Table) -> pa.Table:
    """Return the rows flagged by ``asks``, with their prior values in ``earlier``.

    The search is vectorised, using binary lifting over a sparse table of minimum ``known_at``.
    A row without a reading sorts last, so it gets the last values known as of its ``known_at``.
    """
    group = group.sort_by([(name, "ascending") for name in SERIES_SORT_COLUMNS])
    n_readings = group.num_rows - group["demand"].null_count
    known_at = group["known_at"].to_numpy()
    lookup_indices = np.flatnonzero(group["asks"].to_numpy())

    # Position 0 is a sentinel before the first reading that terminates every search.
    sparse_table = [np.insert(known_at[:n_readings], 0, np.iinfo(np.int64).min)]
    positions = np.arange(n_readings + 1)
    for level in range(n_readings.bit_length() - 1):
        sparse_table.append(
            np.minimum(
                sparse_table[-1], sparse_table[-1][np.maximum(positions - 2**level, 0)]
            )
        )

    cursor = np.minimum(lookup_indices, n_readings)
    matches = []
    for _ in range(DAYS_PER_WEEK):
        for level in reversed(range(len(sparse_table))):
            cursor = cursor - 2**level * (
                sparse_table[level][cursor] > known_at[lookup_indices]
            )
        matches.append(cursor)
        cursor = np.maximum(cursor - 1, 0)
    matches = np.column_stack(matches)
    offsets = np.insert(np.cumsum((matches > 0).sum(axis=1)), 0, 0).astype(np.int32)
    values = group["demand"].combine_chunks().take(matches[matches > 0] - 1)
    return group.take(lookup_indices).append_column(
        "earlier", pa.ListArray.from_arrays(offsets, values)
    )


def _with_prior_values_across_slices(sliced_df: DataFrame) -> DataFrame:
    """Add ``earlier``, searching preceding slices if a row's own has fewer than seven values.

    Each slice with a reading known as of the row's ``known_at`` supplies at least one value, so
    searching the nearest seven such slices is enough.
    """
    within_slice_df = materialize(_with_prior_values(sliced_df, [*SERIES_KEYS, SLICE]))
    is_incomplete = size("earlier") < DAYS_PER_WEEK
    incomplete_df = within_slice_df.where(is_incomplete).withColumnRenamed(
        SLICE, "asker"
    )
    lookup_keys = [*SERIES_KEYS, "asker", "known_at"]

    slice_index_df = (
        sliced_df.groupBy(*SERIES_KEYS, SLICE)
        .agg(F.min("known_at").alias("opened_at"))
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct(SLICE, "opened_at")), asc=False).alias(
                "slices"
            )
        )
    )
    candidate_slices = F.filter(
        "slices",
        lambda s: (s[SLICE] < col("asker")) & (s["opened_at"] <= col("known_at")),
    )
    lookups_df = (
        incomplete_df.select(*lookup_keys)
        .distinct()
        .join(slice_index_df, SERIES_KEYS)
        .select(
            *lookup_keys,
            explode(F.slice(candidate_slices[SLICE], 1, DAYS_PER_WEEK)).alias(SLICE),
        )
    )
    nearest_first = sort_array(collect_list(struct(SLICE, "earlier")), asc=False)
    search_input_df = sliced_df.unionByName(lookups_df, allowMissingColumns=True)
    search_results_df = (
        _search_back(
            search_input_df.withColumn("asks", col("asker").isNotNull()),
            [*SERIES_KEYS, SLICE],
        )
        .groupBy(*lookup_keys)
        .agg(flatten(nearest_first["earlier"]).alias("further"))
    )
    completed_df = incomplete_df.join(
        search_results_df, lookup_keys, "left"
    ).withColumn("earlier", coalesce(concat("earlier", "further"), "earlier"))
    columns = [*READING_COLUMNS, "known_at", "earlier"]
    return (
        within_slice_df.where(~is_incomplete)
        .select(*columns)
        .unionByName(completed_df.select(*columns))
    )


def _compute_features(df: DataFrame) -> DataFrame:
    # Centre on the row's own demand for numerical stability: a constant window then has an exact
    # mean and a standard deviation of exactly 0.
    deltas = [get("earlier", i) - col("demand") for i in range(DAYS_PER_WEEK - 1)]
    n_values = least(size("earlier") + 1, lit(DAYS_PER_WEEK))
    mean_delta = col("shift")
    sum_of_squares = mean_delta * mean_delta + sum(
        zeroifnull((x - mean_delta) * (x - mean_delta)) for x in deltas
    )
    return df.withColumn("shift", sum(map(zeroifnull, deltas)) / n_values).select(
        *READING_COLUMNS,
        timestamp_micros("known_at").alias("known_at"),
        get("earlier", 0).alias("lag_1"),
        get("earlier", DAYS_PER_WEEK - 1).alias("lag_7"),
        (col("demand") + mean_delta).alias("rolling_mean_7"),
        sqrt(try_divide(sum_of_squares, n_values - 1)).alias("rolling_std_7"),
    )
