"""Skewed groups are always split across tasks and give the same results as unsplit groups."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, timestamp_seconds, when

from shelfwave.columns import SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.operators import point_in_time, recovery, slicing
from shelfwave.operators.level_shifts import cusum_level_shifts
from shelfwave.operators.selection import find_kth_smallest
from shelfwave.queries.catalog import QUERIES, get_equivalent_sql
from tests.awkward_data import HOT_SERIES_KEY
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.rows import DEFAULT_START_DATE, make_readings_df, make_series


@pytest.fixture
def cuts(monkeypatch) -> list[int]:
    """Record the planned slice count each time skewed groups are detected."""
    slice_counts, original_cls = [], slicing.Oversized

    def spy_oversized(contains, n_slices):
        slice_counts.append(n_slices)
        return original_cls(contains, n_slices)

    monkeypatch.setattr(slicing, "Oversized", spy_oversized)
    return slice_counts


@pytest.fixture
def groups(spark):
    rng = random.Random(3)
    sizes = {"large": 90, None: 40, "small": 3}
    rows = [
        (key, position, rng.randrange(50))
        for key, n in sizes.items()
        for position in range(n)
    ]
    return spark.createDataFrame(rows, "key string, place int, value int")


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("gold_features", 100),
        ("prior_window_shocks", 300),
        ("robust_shock_scores", 300),
        ("weekday_adjusted_shocks", 60),
        ("features_as_known", 100),
        ("shock_recovery_time", 100),
        ("clipped_series_baseline", 200),
        ("cusum_level_shifts", 200),
        ("fit_series_smoothing", 300),
        ("shock_score_auc", 20),
    ],
)
def test_queries_match_sql_on_sliced_series(
    spark, awkward_dir, set_slice_rows, cuts, name, rows
):
    set_slice_rows(rows)
    assert_same_table(
        QUERIES[name](spark, awkward_dir),
        run_sql(get_equivalent_sql(name), awkward_dir),
    )
    assert max(cuts) > 2


def test_only_hot_series_is_split_into_balanced_slices(awkward, set_slice_rows, cuts):
    set_slice_rows(450)
    silver = awkward.silver()
    skewed_groups = slicing.find_skewed_groups(silver, SERIES_KEYS, SERIES_SORT_COLUMNS)
    sliced_df = skewed_groups.cut(
        silver.where(skewed_groups.contains), [*SERIES_KEYS, *SERIES_SORT_COLUMNS]
    )
    slice_sizes = sliced_df.groupBy(*SERIES_KEYS, slicing.SLICE).count().collect()
    assert {(row.store_id, row.item_id) for row in slice_sizes} == {HOT_SERIES_KEY}
    assert max(row["count"] for row in slice_sizes) <= 500


@pytest.mark.parametrize("rows", [4, 25])
def test_window_frames_can_exceed_slice_size(groups, set_slice_rows, cuts, rows):
    def build_columns(window):
        return {"frame": collect_list("value").over(window.rowsBetween(-6, 2))}

    set_slice_rows(rows)
    sliced_df = slicing.with_sliding_columns(
        groups, ["key"], ["place"], build_columns, before=6, after=2
    )
    expected_df = groups.withColumns(
        build_columns(Window.partitionBy("key").orderBy("place"))
    )
    assert_same_rows(sliced_df, expected_df)
    assert cuts


@pytest.mark.parametrize(
    ("keys", "order"), [(["key"], ["place"]), ([], ["key", "place"])]
)
def test_running_totals_continue_across_slices(
    groups, set_slice_rows, cuts, keys, order
):
    set_slice_rows(15)
    sliced_df = slicing.with_running_totals(
        groups, keys, order, {"total": col("value")}
    )
    running_total = F.sum("value").over(Window.partitionBy(*keys).orderBy(*order))
    assert_same_rows(sliced_df, groups.withColumn("total", running_total))
    assert cuts


def test_all_groups_are_sliced_when_too_many_are_skewed(
    groups, set_slice_rows, monkeypatch
):
    set_slice_rows(15)
    monkeypatch.setattr(slicing, "_MAX_LISTED_GROUPS", 1)
    skewed_groups = slicing.find_skewed_groups(groups, ["key"], ["place"])
    assert (groups.where(skewed_groups.contains).count(), skewed_groups.n_slices) == (
        133,
        9,
    )


def test_cusum_baseline_carries_across_slices_without_shifts(
    spark, set_slice_rows, cuts
):
    silver = make_readings_df(spark, make_series([0, 20] * 14 + [10] * 200 + [45] * 4))
    set_slice_rows(45)
    (shift,) = cusum_level_shifts(silver).collect()
    assert (shift.direction, shift.baseline_mean) == ("rise", pytest.approx(10))
    assert shift.baseline_std == pytest.approx(10.183502)
    assert cuts == [6]


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    """Patch a function to record the row count of its input DataFrame on each call."""
    counts = []
    original_function = getattr(module, function_name)

    def spy(df, *args):
        counts.append(df.count())
        return original_function(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return counts


def test_recovery_search_scales_linearly_with_hot_series_size(
    spark, set_slice_rows, monkeypatch
):
    set_slice_rows(300)
    search_row_counts = spy_on_row_counts(monkeypatch, recovery, "_search")
    rng, totals = random.Random(2), []
    for n_days in (150, 300):
        days = [DEFAULT_START_DATE + dt.timedelta(i // 20) for i in range(20 * n_days)]
        silver = make_readings_df(
            spark, [(day, "S", "I", rng.expovariate(0.05)) for day in days]
        )
        recovery.shock_recovery_time(silver)
        totals.append(sum(search_row_counts) - sum(totals))
    assert 1.7 < totals[1] / totals[0] < 2.3


def test_quick_recoveries_skip_search(spark, monkeypatch):
    search_row_counts = spy_on_row_counts(monkeypatch, recovery, "_search")
    silver = make_readings_df(spark, make_series([5] * 7 + [50, 5, 5]))
    assert [
        row.recovery_days for row in recovery.shock_recovery_time(silver).collect()
    ] == [1]
    assert search_row_counts == [0]


def test_lookback_search_is_limited_to_rows_near_late_arrival(spark, monkeypatch):
    search_row_counts = spy_on_row_counts(monkeypatch, point_in_time, "_search_back")
    is_late = (col("item_id") == "late") & (col("demand") == 100)
    bronze = make_readings_df(
        spark, make_series(range(300)), make_series(range(300), item="late")
    ).withColumns(
        {
            "ingested_at": timestamp_seconds(
                when(is_late, 999).otherwise(col("demand"))
            ),
            **{name: col(name).cast("string") for name in SERIES_SORT_COLUMNS},
        }
    )
    affected_df = point_in_time.features_as_known(bronze).where("lag_7 = demand - 8")
    assert sorted(row.demand for row in affected_df.collect()) == list(range(101, 108))
    assert search_row_counts == [15]


def test_kth_smallest_is_exact(spark):
    rng = random.Random(5)
    values = [rng.random() for _ in range(30_000)] + [0.5] * 15_000
    df = spark.createDataFrame([(value,) for value in values], "x double")
    for k in (1, 9_000, 22_000, 40_501, 45_000):
        assert find_kth_smallest(df, "x", k, len(values)) == sorted(values)[k - 1]
