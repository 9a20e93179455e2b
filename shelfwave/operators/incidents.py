"""Incident reports: shock rankings, store-wide shock days, shock waves and stock-outs.

Throughout this module, ``labelled`` is the output of ``prior_window_shocks``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    grouping_id,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from shelfwave.columns import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_SORT_COLUMNS
from shelfwave.frames import top_n_per_group
from shelfwave.operators.cleaning import aggregate_daily_demand
from shelfwave.operators.shocks import is_shock
from shelfwave.operators.slicing import repartition_by_series
from shelfwave.sources.folders import materialize


def _excess_demand() -> Column:
    return col("demand") - col("prior_mean")


def _has_direction(direction: str) -> Column:
    return col("direction").eqNullSafe(direction)


def top_shocks_per_store(labelled: DataFrame, n: int = 10) -> DataFrame:
    """Return each store's top ``n`` shocks by absolute difference between demand and baseline."""
    shocks_df = labelled.where(is_shock()).withColumns(
        {"excess": _excess_demand(), "size": F.round(F.abs(_excess_demand()), 6)}
    )
    order_by = [desc("size"), "item_id", *SERIES_SORT_COLUMNS]
    return top_n_per_group(
        shocks_df, ["store_id"], order_by, n, rank="shock_rank"
    ).select(
        "store_id",
        "shock_rank",
        "item_id",
        *SERIES_SORT_COLUMNS,
        "prior_mean",
        "excess",
        "direction",
    )


def store_wide_shock_days(
    labelled: DataFrame, min_items: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Return the store-days with a shock, flagged as store-wide if enough items share a direction."""
    item_days_df = (
        labelled.where(col("abs_z_score").isNotNull())
        .groupBy(*SERIES_DAY_KEYS)
        .agg(
            bool_or(_has_direction("spike")).alias("spiked"),
            bool_or(_has_direction("drop")).alias("dropped"),
        )
    )
    store_days_df = item_days_df.groupBy("store_id", "date").agg(
        count("*").alias("n_items"),
        count_if("spiked").alias("n_spike_items"),
        count_if("dropped").alias("n_drop_items"),
    )
    n_same_direction = greatest("n_spike_items", "n_drop_items")
    return (
        store_days_df.where(n_same_direction > 0)
        .withColumn("shock_share", n_same_direction / col("n_items"))
        .withColumn(
            "is_store_wide",
            (n_same_direction >= min_items) & (col("shock_share") >= min_share),
        )
    )


def item_shock_waves(labelled: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Sessionize shocks into waves by item and direction, across all stores.

    Consecutive shocks in a wave are at most ``max_gap_days`` apart. The window runs over
    distinct dates, so its size is bounded by the number of days, however many stores sell an item.
    """
    wave_keys = ["item_id", "direction"]
    store_days_df = (
        labelled.where(is_shock())
        .groupBy(*wave_keys, "date", "store_id")
        .agg(count("*").alias("n_shocks"), F.sum(_excess_demand()).alias("excess"))
    )
    store_days_df = materialize(store_days_df)
    window = Window.partitionBy(*wave_keys).orderBy("date")
    is_same_wave = datediff("date", lag("date").over(window)) <= max_gap_days
    waves_df = (
        store_days_df.select(*wave_keys, "date")
        .distinct()
        .withColumn("start_date", when(is_same_wave, None).otherwise(col("date")))
        .withColumn("start_date", F.max("start_date").over(window))
    )
    return (
        store_days_df.join(waves_df, [*wave_keys, "date"])
        .groupBy(*wave_keys, "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.sum("n_shocks").alias("n_shocks"),
            count_distinct("store_id").alias("n_stores"),
            F.min(struct("date", "store_id"))["store_id"].alias("first_store"),
            F.sum("excess").alias("excess"),
        )
    )


def shock_impact_rollup(labelled: DataFrame) -> DataFrame:
    """Aggregate demand, shock counts and gained or lost units by store and month, with subtotals."""
    measures = {
        "n_rows": count("*"),
        "total_demand": F.sum("demand"),
        "n_spikes": count_if(_has_direction("spike")),
        "n_drops": count_if(_has_direction("drop")),
        "gained_demand": F.sum(
            when(_has_direction("spike"), _excess_demand()).otherwise(0.0)
        ),
        "lost_demand": F.sum(
            when(_has_direction("drop"), -_excess_demand()).otherwise(0.0)
        ),
    }
    # Pre-aggregate by series and month so the cube does not expand every reading into four rows.
    monthly_df = labelled.groupBy(
        *SERIES_KEYS, trunc("date", "month").alias("month_start")
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    shocked_item_id = when(col("n_spikes") + col("n_drops") > 0, col("item_id"))
    grains = lit(["store_month", "store", "month", "total"])
    totals_df = monthly_df.cube("store_id", "month_start").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        count_distinct(shocked_item_id).alias("n_shocked_items"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return totals_df.select(
        "grain",
        "store_id",
        "month_start",
        "n_rows",
        "total_demand",
        "n_spikes",
        "n_drops",
        "n_shocked_items",
        "gained_demand",
        "lost_demand",
    )


def zero_demand_runs(
    silver: DataFrame, min_days: int = 3, usual_days: int = 28
) -> DataFrame:
    """Find likely stock-outs (runs of consecutive zero-demand days) and estimate the lost demand.

    A missing day ends a run. The estimate uses the mean demand of the ``usual_days`` days
    before the run.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("day_no")
    trailing_mean = avg("demand").over(window.rangeBetween(-usual_days, -1))
    zero_days_df = (
        aggregate_daily_demand(repartition_by_series(silver))
        .withColumn("day_no", unix_date("date"))
        .withColumn("usual_demand", trailing_mean)
        .where(col("demand") == 0)
        .withColumn("run", col("day_no") - row_number().over(window))
    )
    runs_df = zero_days_df.groupBy(*SERIES_KEYS, "run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").cast("int").alias("n_days"),
        min_by("usual_demand", "date").alias("usual_demand"),
    )
    return (
        runs_df.where(col("n_days") >= min_days)
        .withColumn("lost_demand", col("n_days") * col("usual_demand"))
        .drop("run")
    )
