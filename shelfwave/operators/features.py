"""Lag, rolling and calendar features of clean readings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    desc,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shelfwave.columns import (
    FEATURES,
    READING_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_SORT_COLUMNS,
    TARGET,
)
from shelfwave.frames import top_n_per_group
from shelfwave.functions.dates import calendar_features, explode_date_range
from shelfwave.functions.scores import mean_and_stddev, shock_flag, shock_score
from shelfwave.operators.cleaning import aggregate_daily_demand
from shelfwave.operators.slicing import repartition_by_series, with_sliding_columns
from shelfwave.sources.folders import materialize

# Feature lookback in rows, so a row's features depend only on the last eight readings.
DAYS_PER_WEEK = 7
GOLD_COLUMNS = [*READING_COLUMNS, *FEATURES, TARGET, "is_shock_label"]


def _build_feature_columns(window: WindowSpec) -> dict[str, Column]:
    mean, stddev = mean_and_stddev("demand", window.rowsBetween(1 - DAYS_PER_WEEK, 0))
    return {
        "lag_1": lag("demand", 1).over(window),
        "lag_7": lag("demand", DAYS_PER_WEEK).over(window),
        "rolling_mean_7": mean,
        "rolling_std_7": stddev,
        TARGET: lead("demand").over(window),
    }


def _build_gold_rows(readings: DataFrame, **extra_cols) -> DataFrame:
    """Compute the gold columns plus ``extra_cols``, each given as a function of the series window."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return _build_feature_columns(window) | {
            name: build(window) for name, build in extra_cols.items()
        }

    label = shock_flag(shock_score("demand", "rolling_mean_7", "rolling_std_7"))
    return (
        with_sliding_columns(
            readings,
            SERIES_KEYS,
            SERIES_SORT_COLUMNS,
            build_columns,
            before=DAYS_PER_WEEK,
            after=1,
        )
        .withColumns({**calendar_features("date"), "is_shock_label": label})
        .select(*GOLD_COLUMNS, *extra_cols)
    )


def compute_demand_features(silver: DataFrame) -> DataFrame:
    """Build the gold rows: every reading with its seven features, target and shock label.

    Offsets count rows, not days; missing days are not filled. The label compares a row with a
    window that includes it, and no value among seven lies more than 6/sqrt(7) = 2.27 sample
    standard deviations from their mean (Shiffler, 1988). At the threshold of 3 the label is
    therefore always 0: use ``prior_window_shocks`` to detect shocks.
    """
    return _build_gold_rows(silver.select(*READING_COLUMNS))


def compute_features_with_target_date(silver: DataFrame) -> DataFrame:
    """Build the gold rows with ``target_date``, the date of the row that supplies the target."""
    return _build_gold_rows(
        silver.select(*READING_COLUMNS), target_date=lead("date").over
    )


def compute_feature_changes(history: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Return the gold rows affected by adding ``new_readings`` to ``history``, with a ``change_kind``.

    A new reading is ``inserted``. The row before it and the seven after it are ``updated``.
    """

    def change_kind(window: WindowSpec) -> Column:
        has_new_row_in_window = F.max("is_new").over(
            window.rowsBetween(-DAYS_PER_WEEK, 1)
        )
        return when(col("is_new"), "inserted").when(has_new_row_in_window, "updated")

    readings = _union_with_new_flag(history, new_readings)
    return _build_gold_rows(readings, change_kind=change_kind).dropna(
        subset="change_kind"
    )


def find_days_with_new_features(
    history: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return the series-days with a scorable row that is new or has a new row in its seven-row lookback."""

    def has_new_row_in_window(window: WindowSpec) -> Column:
        return F.max("is_new").over(window.rowsBetween(-DAYS_PER_WEEK, 0))

    gold = _build_gold_rows(
        _union_with_new_flag(history, new_readings), sees_new_row=has_new_row_in_window
    )
    return (
        filter_scorable_rows(gold)
        .where("sees_new_row")
        .select(*SERIES_DAY_KEYS)
        .distinct()
    )


def compute_feature_changes_after_delete(
    history: DataFrame, deleted_readings: DataFrame
) -> DataFrame:
    """Return the gold rows affected by removing ``deleted_readings``, with a ``change_kind``.

    ``history`` holds the remaining readings. A removed reading is ``deleted`` and keeps its
    previous values. The row before it and the seven after it are ``updated``.
    """
    pre_delete_df = materialize(compute_feature_changes(history, deleted_readings))
    is_updated = col("change_kind") == "updated"
    updated_df = compute_demand_features(history).join(
        pre_delete_df.where(is_updated).select(*READING_COLUMNS, "change_kind"),
        READING_COLUMNS,
    )
    return (
        pre_delete_df.where(~is_updated)
        .withColumn("change_kind", lit("deleted"))
        .unionByName(updated_df)
    )


def _union_with_new_flag(history: DataFrame, new_readings: DataFrame) -> DataFrame:
    return history.select(*READING_COLUMNS, lit(False).alias("is_new")).unionByName(
        new_readings.select(*READING_COLUMNS, lit(True).alias("is_new"))
    )


def filter_scorable_rows(gold: DataFrame) -> DataFrame:
    """Keep the rows with no null features, which excludes the first seven of each series."""
    return gold.dropna(subset=FEATURES)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest eight readings of each series."""
    newest_first = [desc(name) for name in SERIES_SORT_COLUMNS]
    return top_n_per_group(
        readings.select(*READING_COLUMNS), SERIES_KEYS, newest_first, DAYS_PER_WEEK + 1
    ).drop("rank")


def compute_latest_features(readings: DataFrame) -> DataFrame:
    """Return each series' latest reading with its features and their input readings in ``recent``."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy(*SERIES_SORT_COLUMNS)
    recent = collect_list(struct(*SERIES_SORT_COLUMNS)).over(
        window.rowsBetween(-DAYS_PER_WEEK, 0)
    )
    return (
        get_latest_readings(readings)
        .withColumns(
            {
                **_build_feature_columns(window),
                **calendar_features("date"),
                "recent": recent,
            }
        )
        .where(isnull(TARGET))
        .select(*READING_COLUMNS, *FEATURES, "recent")
    )


def calendar_day_features(silver: DataFrame) -> DataFrame:
    """Compute lags and rolling statistics by calendar day, for every day in a series' date range.

    A day's demand is the mean of its readings. A missing day gets a row with null demand and
    ``n_values`` 0; nothing is imputed.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    fill_end_date = coalesce(date_sub(lead("date").over(window), 1), col("date"))
    is_observed = col("day") == col("date")
    dense_daily_df = (
        aggregate_daily_demand(repartition_by_series(silver))
        .withColumn("until", fill_end_date)
        .withColumn("day", explode_date_range(col("date"), col("until")))
        .select(
            col("day").alias("date"),
            *SERIES_KEYS,
            when(is_observed, col("demand")).alias("demand"),
            when(is_observed, col("n_values")).otherwise(0).alias("n_values"),
        )
    )
    return dense_daily_df.withColumns(_build_feature_columns(window))
