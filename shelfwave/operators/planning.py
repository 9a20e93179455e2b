"""Demand planning views: imputed demand history and per-series demand classification."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    isnull,
    last,
    lead,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_DAY_KEYS
from shelfwave.functions.dates import explode_date_range
from shelfwave.operators.incidents import zero_demand_runs
from shelfwave.operators.shocks import is_shock, prior_window_shocks
from shelfwave.operators.slicing import repartition_by_row_count, with_running_totals
from shelfwave.sources.folders import materialize

# The cut-offs between smooth, erratic, intermittent and lumpy demand (Syntetos and Boylan, 2005).
_INTERMITTENT_INTERVAL = 1.32
_ERRATIC_SQUARED_CV = 0.49
# ABC analysis cut-offs: the cumulative share of total demand in class A, and in classes A and B.
_CLASS_A_SHARE = 0.8
_CLASS_B_SHARE = 0.95


def _round_for_comparison(value: Column | str) -> Column:
    """Round a sum or ratio so that floating-point summation order does not affect comparisons."""
    return F.round(value, 6)


def _aggregate_labelled_days(silver: DataFrame) -> DataFrame:
    grouped = prior_window_shocks(silver).groupBy(*SERIES_DAY_KEYS)
    return grouped.agg(
        avg("demand").alias("demand"), bool_or(is_shock()).alias("has_shock")
    )


def repaired_history(silver: DataFrame, min_usual_demand: float = 2.0) -> DataFrame:
    """Return a gap-free daily history per series, with imputed demand for abnormal days.

    Missing days, shocks and stock-outs are linearly interpolated between the nearest normal days.
    A run of zeros is a stock-out if the series usually sells at least ``min_usual_demand``.
    """
    daily_df = materialize(_aggregate_labelled_days(silver))
    stock_outs_df = (
        zero_demand_runs(daily_df)
        .where(_round_for_comparison("usual_demand") >= min_usual_demand)
        .select(
            *SERIES_KEYS,
            explode_date_range(col("start_date"), col("end_date")).alias("date"),
        )
    )
    day_kind = (
        when(col("is_out"), "stock_out")
        .when(col("has_shock"), "shock")
        .otherwise("normal")
    )
    # Every stock-out day is a reported day, so a union and aggregation can replace a join.
    # Unlike a join, this shares its shuffle with the window functions below.
    combined_df = daily_df.unionByName(
        stock_outs_df.withColumn("is_out", lit(True)), allowMissingColumns=True
    )
    reported_df = (
        repartition_by_row_count(combined_df, SERIES_KEYS, daily_df.count())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(*(F.max(name).alias(name) for name in ("demand", "has_shock", "is_out")))
    )

    asc_window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    desc_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("date"))
    nearest_normal = last(
        when(day_kind == "normal", struct("date", "demand")), ignorenulls=True
    )
    all_days_df = reported_df.withColumns(
        {
            "until": coalesce(date_sub(lead("date").over(asc_window), 1), "date"),
            "before": nearest_normal.over(asc_window),
            "after": nearest_normal.over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("day", explode_date_range(col("date"), col("until")))

    prev_demand = col("before.demand")
    next_demand = col("after.demand")
    weight = datediff("day", "before.date") / datediff("after.date", "before.date")
    is_reported = col("day") == col("date")
    repaired_df = all_days_df.withColumns(
        {
            "date": col("day"),
            "demand": when(is_reported, col("demand")),
            "day_kind": when(is_reported, day_kind).otherwise("missing"),
            "repaired_demand": coalesce(
                prev_demand + (next_demand - prev_demand) * weight,
                prev_demand,
                next_demand,
            ),
        }
    )
    adjustment = (col("repaired_demand") - col("demand")).alias("adjustment")
    return repaired_df.select(
        *READING_COLUMNS, "day_kind", "repaired_demand", adjustment
    )


def demand_patterns(silver: DataFrame) -> DataFrame:
    """Classify each series by demand pattern (Syntetos-Boylan) and by volume (ABC analysis)."""
    positive_demand = when(col("demand") > 0, col("demand"))
    series_df = (
        _aggregate_labelled_days(silver)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            F.sum("demand").alias("total_demand"),
            try_divide(count("*"), count(positive_demand)).alias("avg_interval"),
            F.pow(stddev_samp(positive_demand) / avg(positive_demand), 2).alias(
                "squared_cv"
            ),
            count_if("has_shock").alias("n_shock_days"),
        )
    )
    series_df = materialize(
        series_df.withColumn("place", -_round_for_comparison("total_demand"))
    )

    volumes_df = series_df.groupBy("place").agg(F.sum("total_demand").alias("volume"))
    ranked_df = with_running_totals(
        volumes_df, [], ["place"], {"so_far": col("volume")}
    )
    grand_total = series_df.agg(F.sum("total_demand")).scalar()
    share_above = zeroifnull(try_divide(col("so_far") - col("volume"), grand_total))

    is_intermittent = _round_for_comparison("avg_interval") >= _INTERMITTENT_INTERVAL
    is_erratic = _round_for_comparison("squared_cv") >= _ERRATIC_SQUARED_CV
    pattern = (
        when(isnull("squared_cv"), "sparse")
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    volume_class = (
        when(_round_for_comparison("share_above") < _CLASS_A_SHARE, "A")
        .when(_round_for_comparison("share_above") < _CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return series_df.join(
        ranked_df.select("place", share_above.alias("share_above")), "place"
    ).select(
        *[*SERIES_KEYS, "n_days", "total_demand", "avg_interval", "squared_cv"],
        pattern.alias("pattern"),
        "share_above",
        volume_class.alias("volume_class"),
        "n_shock_days",
    )
