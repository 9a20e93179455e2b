"""Per-series baseline mean and standard deviation, with shocks removed by sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, pandas_udf

from shelfwave.columns import SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.functions.scores import (
    EPSILON,
    SHOCK_THRESHOLD,
    mean_and_stddev,
    shock_flag,
    shock_score,
)
from shelfwave.operators.slicing import find_skewed_groups
from shelfwave.sources.folders import materialize

_BASELINE_COLUMN_TYPES = {
    "n_rows": "bigint",
    "n_kept": "bigint",
    "n_rounds": "int",
    "baseline_mean": "double",
    "baseline_std": "double",
}


def clipped_series_baseline(
    silver: DataFrame, threshold: float = SHOCK_THRESHOLD
) -> DataFrame:
    """Compute each series' baseline by iterative sigma clipping.

    Shocks relative to the mean of the remaining readings are removed until none are left.
    ``n_rounds`` counts the iterations that removed a reading; there is no iteration limit.
    """
    if threshold < 1:
        raise ValueError("A threshold below 1 could remove every reading")
    demand_df = silver.select(*SERIES_KEYS, "demand")
    skewed_groups = find_skewed_groups(silver, SERIES_KEYS, SERIES_SORT_COLUMNS)
    if not skewed_groups:
        return _sigma_clip_per_group(demand_df, threshold)
    regular_df, skewed_df = skewed_groups.split(demand_df)
    return _sigma_clip_per_group(regular_df, threshold).unionByName(
        _sigma_clip_distributed(skewed_df, threshold)
    )


def _sigma_clip(values: np.ndarray, threshold: float) -> tuple:
    inliers, n_rounds = np.sort(values), 0
    while inliers[0] != inliers[-1]:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_shock = np.abs(inliers - mean) / (stddev + EPSILON) >= threshold
        if not is_shock.any():
            return len(values), len(inliers), n_rounds, mean, stddev
        inliers = inliers[~is_shock]
        n_rounds = n_rounds + 1
    return (
        len(values),
        len(inliers),
        n_rounds,
        inliers[0],
        0.0 if len(inliers) > 1 else np.nan,
    )


def _sigma_clip_per_group(demand_df: DataFrame, threshold: float) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _BASELINE_COLUMN_TYPES.items())
    )
    def clip(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values, threshold) for values in batch],
            columns=list(_BASELINE_COLUMN_TYPES),
        )

    grouped_df = demand_df.groupBy(*SERIES_KEYS).agg(
        collect_list("demand").alias("values")
    )
    return grouped_df.select(*SERIES_KEYS, clip("values").alias("baseline")).select(
        *SERIES_KEYS, "baseline.*"
    )


def _sigma_clip_distributed(demand_df: DataFrame, threshold: float) -> DataFrame:
    """Sigma-clip with one aggregation per iteration. The inliers are always the readings between
    two bounds, so only one row per series is carried between iterations."""

    def baseline_aggs() -> list[Column]:
        mean, stddev = mean_and_stddev("demand")
        return [
            count("*").alias("n_kept"),
            mean.alias("baseline_mean"),
            stddev.alias("baseline_std"),
            F.min("demand").alias("lowest"),
            F.max("demand").alias("highest"),
        ]

    def is_shock(col_name: str) -> Column:
        return (
            shock_flag(
                shock_score(col_name, "baseline_mean", "baseline_std"), threshold
            )
            == 1
        )

    has_shocks = is_shock("lowest") | is_shock("highest")
    baselines_df = materialize(
        demand_df.groupBy(*SERIES_KEYS)
        .agg(*baseline_aggs())
        .withColumns({"n_rows": col("n_kept"), "n_rounds": lit(0)})
    )
    while not baselines_df.where(has_shocks).isEmpty():
        clipped_df = (
            demand_df.join(baselines_df.where(has_shocks), SERIES_KEYS)
            .where(
                col("demand").between(col("lowest"), col("highest"))
                & ~is_shock("demand")
            )
            .groupBy(*SERIES_KEYS, "n_rows", (col("n_rounds") + 1).alias("n_rounds"))
            .agg(*baseline_aggs())
        )
        baselines_df = materialize(
            baselines_df.where(~has_shocks).unionByName(clipped_df)
        )
    return baselines_df.select(*SERIES_KEYS, *_BASELINE_COLUMN_TYPES)
