"""Descriptive demand reports. A ``readings`` argument accepts either the silver or gold table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    dayofweek,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    stddev_samp,
    trunc,
    xxhash64,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.functions.dates import day_name, explode_date_range
from shelfwave.functions.scores import shock_score

# At this accuracy, a quantile sketch has a relative rank error of at most 1/5,000.
QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_HLL_PRECISION = 14
WINDOW_DAYS = 7


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named layer."""
    count_dfs = [
        df.agg(lit(name).alias("layer"), count("*").alias("row_count"))
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs).orderBy("layer")


def top_shocks(gold: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` rows with the highest absolute rolling z-score.

    Ranking on the rounded score keeps floating-point error from reordering tied shocks.
    """
    score = shock_score("demand", "rolling_mean_7", "rolling_std_7")
    return (
        gold.where(col("rolling_std_7").isNotNull())
        .select(
            *READING_COLUMNS,
            "rolling_mean_7",
            "rolling_std_7",
            score.alias("abs_z_score"),
        )
        .withColumn("size", F.round("abs_z_score", 9))
        .orderBy(desc("size"), *SERIES_KEYS, *SERIES_SORT_COLUMNS)
        .limit(n)
        .drop("size")
    )


def demand_by_weekday(readings: DataFrame) -> DataFrame:
    """Compute mean demand per day of the week."""
    return (
        readings.groupBy(dayofweek("date").alias("dow"))
        .agg(avg("demand").alias("avg_demand"), count("*").alias("row_count"))
        .select(
            "dow", day_name(col("dow")).alias("day_name"), "avg_demand", "row_count"
        )
        .orderBy("dow")
    )


def monthly_seasonality(readings: DataFrame) -> DataFrame:
    """Compute mean demand per series and calendar month, across all years."""
    return (
        readings.groupBy(*SERIES_KEYS, month("date").alias("month"))
        .agg(avg("demand").alias("avg_demand_by_month"))
        .orderBy(*SERIES_KEYS, "month")
    )


def compute_series_volatility(readings: DataFrame) -> DataFrame:
    """Compute the sample standard deviation, mean and count of demand readings per series."""
    return readings.groupBy(*SERIES_KEYS).agg(
        stddev_samp("demand").alias("demand_std"),
        avg("demand").alias("demand_avg"),
        count("*").alias("n_days"),
    )


def most_volatile_series(readings: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` series with the highest standard deviation of demand."""
    stddev_desc = F.round("demand_std", 6).desc_nulls_last()
    return (
        compute_series_volatility(readings).orderBy(stddev_desc, *SERIES_KEYS).limit(n)
    )


def compute_store_demand_windows(readings: DataFrame) -> DataFrame:
    """Aggregate each store's demand over seven-day sliding windows with a one-day slide.

    Readings are pre-aggregated by day, so only the daily totals are exploded into seven windows.
    """
    daily_df = readings.groupBy("store_id", "date").agg(
        count("*").alias("n_rows"),
        F.sum("demand").alias("total"),
        F.max("demand").alias("peak"),
    )
    offset_days = WINDOW_DAYS - 1
    return (
        daily_df.withColumn(
            "window_start",
            explode_date_range(date_sub("date", offset_days), col("date")),
        )
        .groupBy(
            "store_id",
            "window_start",
            date_add("window_start", offset_days).alias("window_end"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total").alias("total_demand"),
            F.max("peak").alias("max_demand"),
        )
    )


def approx_demand_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each store's median, 90th and 99th percentile of demand with mergeable sketches."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "demand", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return readings.groupBy("store_id").agg(
        count("*").alias("n_rows"),
        *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
    )


def approx_active_series(readings: DataFrame) -> DataFrame:
    """Estimate the distinct counts of series and items with sales per month, per year and overall.

    One HyperLogLog sketch per count is built for each month, then merged for the longer periods.
    Sketches ignore duplicates, so the readings do not need to be deduplicated.
    """
    hashed_keys = {"n_series": xxhash64(*SERIES_KEYS), "n_items": xxhash64("item_id")}
    monthly_sketches_df = (
        readings.where(col("demand") > 0)
        .groupBy(trunc("date", "month").alias("first_day"))
        .agg(
            *(
                hll_sketch_agg(key, _HLL_PRECISION).alias(name)
                for name, key in hashed_keys.items()
            )
        )
    )
    date_str = col("first_day").cast("string")
    return (
        monthly_sketches_df.withColumns(
            {"year": date_str.substr(1, 4), "month": date_str.substr(1, 7)}
        )
        .rollup("year", "month")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            )
        )
        .select(coalesce("month", "year", lit("all")).alias("period"), *hashed_keys)
    )
