"""Shock detectors, each scoring a reading against a different baseline from the same series."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    dayofweek,
    get,
    greatest,
    size,
    sort_array,
    when,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.frames import block_filter_pushdown
from shelfwave.functions.scores import (
    SHOCK_THRESHOLD,
    mean_and_stddev,
    shock_flag,
    shock_score,
    z_score,
)
from shelfwave.operators.slicing import with_sliding_columns

BASELINE_ROWS = 7
# Z-scores stay below 2.27 when the window includes the current row, so they need a lower threshold.
OWN_WINDOW_THRESHOLD = 2.0
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def compute_baseline_z_scores(
    gold: DataFrame, threshold: float = SHOCK_THRESHOLD
) -> DataFrame:
    """Compute each gold row's absolute z-score over a rolling window that includes the row.

    The score cannot exceed 2.27, so rows are only flagged if the threshold is below that.
    """
    score = shock_score("demand", "rolling_mean_7", "rolling_std_7")
    return gold.select(
        *READING_COLUMNS,
        (col("demand") - col("rolling_mean_7")).alias("residual_baseline"),
        score.alias("abs_z_score"),
        shock_flag(score, threshold).alias("is_shock_label"),
    )


def _with_prior_baseline(
    readings_df: DataFrame, keys: list[str], n_rows: int
) -> DataFrame:
    """Add ``prior_mean`` and ``prior_std`` over the preceding ``n_rows`` rows, or null if fewer exist."""

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-n_rows, -1)
        is_full = count("*").over(frame) == n_rows
        mean, stddev = mean_and_stddev("demand", frame)
        return {"prior_mean": when(is_full, mean), "prior_std": when(is_full, stddev)}

    return with_sliding_columns(
        readings_df, keys, SERIES_SORT_COLUMNS, build_baseline_columns, before=n_rows
    )


def prior_window_shocks(
    silver: DataFrame,
    threshold: float = SHOCK_THRESHOLD,
    baseline_rows: int = BASELINE_ROWS,
) -> DataFrame:
    """Label each reading against the preceding rows, so an outlier cannot skew its own baseline.

    Adds ``prior_mean``, ``prior_std``, ``abs_z_score``, ``is_shock_label`` and, for shocks,
    ``direction`` (spike or drop).
    """
    direction = when(col("demand") > col("prior_mean"), "spike").otherwise("drop")
    return (
        _with_prior_baseline(silver.drop("row_hash"), SERIES_KEYS, baseline_rows)
        .withColumn("abs_z_score", shock_score("demand", "prior_mean", "prior_std"))
        .withColumn("is_shock_label", shock_flag("abs_z_score", threshold))
        .withColumn("direction", when(is_shock(), direction))
    )


def is_shock() -> Column:
    return col("is_shock_label") == 1


def weekday_adjusted_shocks(
    silver: DataFrame,
    threshold: float = SHOCK_THRESHOLD,
    baseline_rows: int = BASELINE_ROWS,
) -> DataFrame:
    """Return shocks relative to the same weekday in prior weeks, ignoring regular weekend peaks."""
    readings_df = silver.select(*READING_COLUMNS, dayofweek("date").alias("dow"))
    return (
        _with_prior_baseline(readings_df, [*SERIES_KEYS, "dow"], baseline_rows)
        .withColumnsRenamed({"prior_mean": "weekday_mean", "prior_std": "weekday_std"})
        .withColumn("z_score", z_score("demand", "weekday_mean", "weekday_std"))
        .where(shock_flag(F.abs("z_score"), threshold) == 1)
    )


def robust_shock_scores(
    silver: DataFrame, threshold: float = SHOCK_THRESHOLD, baseline_rows: int = 28
) -> DataFrame:
    """Score readings against the exact median and median absolute deviation of preceding rows.

    Both statistics are robust to outliers, so a recent spike does not mask the next one. Rows
    with insufficient history are dropped.
    """

    def collect_prior_values(window: WindowSpec) -> dict[str, Column]:
        return {
            "prior": collect_list("demand").over(window.rowsBetween(-baseline_rows, -1))
        }

    values = [get("prior", index) for index in range(baseline_rows)]
    lower_mid = (baseline_rows - 1) // 2
    upper_mid = baseline_rows // 2
    median = col("prior_median")

    def kth_abs_deviation(k: int) -> Column:
        # The values closest to the median are contiguous in sorted order, which avoids a second
        # sort: take the largest deviation in each range of k + 1 values, then the minimum of those.
        endpoints = zip(values, values[k:])
        return array_min(
            array(*(greatest(median - low, high - median) for low, high in endpoints))
        )

    score = z_score("demand", median, _MAD_TO_STDDEV * col("prior_mad"))
    scored_df = (
        with_sliding_columns(
            silver.select(*READING_COLUMNS),
            SERIES_KEYS,
            SERIES_SORT_COLUMNS,
            collect_prior_values,
            baseline_rows,
        )
        .where(size("prior") == baseline_rows)
        .withColumn("prior", sort_array("prior"))
        .withColumn("prior_median", (values[lower_mid] + values[upper_mid]) / 2)
        .withColumn(
            "prior_mad",
            (kth_abs_deviation(lower_mid) + kth_abs_deviation(upper_mid)) / 2,
        )
        .withColumn("robust_score", score)
        .withColumn("is_shock", shock_flag(F.abs("robust_score"), threshold))
        .drop("prior")
    )
    # A pushed-down filter on the score would re-sort the array for every element it references.
    return block_filter_pushdown(scored_df)
