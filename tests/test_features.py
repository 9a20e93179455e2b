import datetime as dt

import pytest
from pyspark.sql.functions import col, desc, lit

from shelfwave.columns import READING_COLUMNS, TARGET
from shelfwave.operators.cleaning import (
    clean_readings,
    get_rejected_rows,
    filter_valid_rows,
    wide_to_long,
)
from shelfwave.operators.features import calendar_day_features, compute_demand_features
from shelfwave.operators.point_in_time import features_as_known
from shelfwave.operators.shocks import compute_baseline_z_scores, prior_window_shocks
from tests.awkward_data import timestamp_at
from tests.compare import assert_same_rows
from tests.rows import DEFAULT_START_DATE, column, make_readings_df, make_series

SPIKE_VALUES = [10, 12, 11, 13, 12, 11, 10, 100, 12]


def test_cleaning_deduplicates_repeated_bronze_loads(awkward):
    bronze_df = awkward.bronze()
    assert_same_rows(
        clean_readings(bronze_df.union(bronze_df)), clean_readings(bronze_df)
    )


def test_every_row_is_either_valid_or_rejected(awkward):
    bronze_df = awkward.bronze()
    assert (
        filter_valid_rows(bronze_df).count() + get_rejected_rows(bronze_df).count()
        == bronze_df.count()
    )


def test_wide_to_long_derives_dates_from_column_names_not_positions(spark):
    wide_df = spark.createDataFrame(
        [("S1", "I1", "food", "3", None, "n/a", "1")],
        "store_id string, item_id string, dept_id string, d_10 string, d_3 string, d_4 string,"
        " d_2 string",
    )
    assert_same_rows(
        wide_to_long(wide_df, DEFAULT_START_DATE),
        make_series([None, 1, *[None] * 7, 3]),
    )


def test_features_for_series_with_spike(spark):
    gold_rows = (
        compute_demand_features(make_readings_df(spark, make_series(SPIKE_VALUES)))
        .orderBy("date")
        .collect()
    )
    assert [row.lag_1 for row in gold_rows] == [None, *SPIKE_VALUES[:-1]]
    assert [row.lag_7 for row in gold_rows] == [None] * 7 + SPIKE_VALUES[:2]
    assert [row.target_next_day for row in gold_rows] == [*SPIKE_VALUES[1:], None]
    assert (gold_rows[0].rolling_mean_7, gold_rows[0].rolling_std_7) == (10, None)
    assert (gold_rows[1].rolling_mean_7, gold_rows[1].rolling_std_7) == pytest.approx(
        (11, 1.414214)
    )
    assert (gold_rows[7].rolling_mean_7, gold_rows[7].rolling_std_7) == pytest.approx(
        (24.142857, 33.463555)
    )


def test_spike_is_detected_only_when_window_excludes_current_row(spark):
    silver_df = make_readings_df(spark, make_series(SPIKE_VALUES))
    assert column(compute_demand_features(silver_df), "is_shock_label") == [0] * 9
    assert column(prior_window_shocks(silver_df), "direction", "date") == [None] * 7 + [
        "spike",
        None,
    ]


def test_z_score_is_exactly_zero_for_large_constant_values(spark):
    gold_df = compute_demand_features(
        make_readings_df(spark, make_series([54_856_723.1] * 10))
    )
    assert (
        column(compute_baseline_z_scores(gold_df), "abs_z_score", "date")
        == [None] + [0.0] * 9
    )


def test_lags_are_row_based_except_in_calendar_day_features(spark):
    silver_df = make_readings_df(spark, make_series([1, None, 3, 4]))
    assert column(compute_demand_features(silver_df), "lag_1", "date") == [None, 1, 3]
    assert column(calendar_day_features(silver_df), "lag_1", "date") == [
        None,
        1,
        None,
        3,
    ]


def test_features_are_independent_of_input_order_and_partitioning(awkward):
    shuffled_df = awkward.silver().repartition(5).sortWithinPartitions(desc("demand"))
    assert_same_rows(compute_demand_features(shuffled_df), awkward.gold())


def test_only_target_column_uses_future_data(awkward):
    before_cutoff = col("date") < dt.date(2016, 6, 1)
    historical_features_df = compute_demand_features(
        awkward.silver().where(before_cutoff)
    )
    assert_same_rows(
        historical_features_df.drop(TARGET),
        awkward.gold().where(before_cutoff).drop(TARGET),
    )


def test_later_loads_do_not_change_point_in_time_features(awkward):
    as_of_df = features_as_known(
        awkward.bronze().where(col("ingested_at") <= timestamp_at(230))
    )
    recomputed_df = features_as_known(awkward.bronze()).where(
        col("known_at") <= timestamp_at(230)
    )
    assert_same_rows(as_of_df, recomputed_df)


def test_point_in_time_features_match_gold_without_late_data(awkward):
    common_columns = [
        *READING_COLUMNS,
        "lag_1",
        "lag_7",
        "rolling_mean_7",
        "rolling_std_7",
    ]
    single_load_df = awkward.bronze().withColumn("ingested_at", lit(timestamp_at(400)))
    assert_same_rows(
        features_as_known(single_load_df).select(common_columns),
        awkward.gold().select(common_columns),
    )
