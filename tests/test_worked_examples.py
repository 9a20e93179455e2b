"""Test the registered queries against small examples with hand-computed expected results."""

import datetime as dt
import math

import pytest

from shelfwave.queries.catalog import QUERIES
from tests.awkward_data import make_request_body, write_data_folder
from tests.compare import assert_same_rows

MONDAY = dt.date(2016, 1, 4)
# Seven values with mean 10 and sample standard deviation 1.
BASELINE_VALUES = [9, 11, 9, 11, 9, 11, 10]
MODEL_NAME = "next_day_demand"


def day(offset: int) -> dt.date:
    return MONDAY + dt.timedelta(offset)


def timestamp_at(days: float) -> dt.datetime:
    return dt.datetime.combine(MONDAY, dt.time(), dt.UTC) + dt.timedelta(days)


def make_bronze_row(
    day_offset, demand, store="S", item="I", loaded=None, file="f"
) -> tuple:
    return (
        str(day(day_offset)),
        store,
        item,
        str(demand),
        timestamp_at(loaded or day_offset + 1),
        file,
    )


def make_bronze_series(values, store="S", item="I", first=0, step=1) -> list[tuple]:
    return [
        make_bronze_row(first + step * i, v, store, item)
        for i, v in enumerate(values)
        if v is not None
    ]


def predicted(
    day_offset, item="I", y_hat=None, score=None, version="1", scored=0
) -> tuple:
    return (
        day(day_offset),
        "S",
        item,
        y_hat,
        score,
        0,
        "m",
        version,
        timestamp_at(scored) if scored else None,
    )


def make_stump(run_id: str, low: float, high: float) -> list[tuple]:
    """Build a decision stump that predicts ``low`` if rolling_mean_7 <= 15, else ``high``."""
    nodes = [
        (1, "rolling_mean_7", 15.0, 0.0),
        (2, "leaf", 0.0, low),
        (3, "leaf", 0.0, high),
    ]
    return [(run_id, 0, *node) for node in nodes]


TWO_VERSION_TABLES = {
    "model_registry": [
        (MODEL_NAME, 1, "a", "Champion", timestamp_at(0)),
        (MODEL_NAME, 2, "b", None, timestamp_at(1)),
    ],
    "forest_nodes": make_stump("a", 10, 20) + make_stump("b", 13, 20),
}


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name: str, **tables):
        return QUERIES[name](
            spark, write_data_folder(tmp_path_factory.mktemp("example"), tables)
        )

    return run_query


def test_robust_shock_scores(run):
    # Values 1 to 28 have median 14.5. Their absolute deviations are 0.5 to 13.5, twice each, so the MAD is 7.
    rows = make_bronze_series([*range(1, 29), 50]) + make_bronze_series(
        [4] * 27 + [99, 4], item="flat"
    )
    assert_same_rows(
        run("robust_shock_scores", demand_raw=rows),
        [
            (day(28), "S", "I", 50.0, 14.5, 7.0, 35.5 / 10.378201, 1),
            (day(28), "S", "flat", 4.0, 4.0, 0.0, 0.0, 0),
        ],
    )


def test_weekday_adjusted_shocks(run):
    mondays = make_bronze_series([*BASELINE_VALUES, None, 6], step=7)
    below_threshold = make_bronze_series([*BASELINE_VALUES, 13], first=1, step=7)
    assert_same_rows(
        run("weekday_adjusted_shocks", demand_raw=mondays + below_threshold),
        [(day(56), "S", "I", 6.0, 2, 10.0, 1.0, -4 / 1.000001)],
    )


def test_store_wide_shock_days(run):
    last_values_by_store = {
        "half": [20, 20, 20, 0, 10, 10],
        "few": [0, 0],
        "calm": [10],
    }
    rows = [
        reading
        for store, values in last_values_by_store.items()
        for item, value in enumerate(values)
        for reading in make_bronze_series([*BASELINE_VALUES, value], store, str(item))
    ]
    assert_same_rows(
        run(
            "store_wide_shock_days",
            demand_raw=[*rows, make_bronze_row(7, 99, "half", "too new to judge")],
        ),
        [("half", day(7), 6, 3, 1, 0.5, True), ("few", day(7), 2, 0, 2, 1.0, False)],
    )


def test_item_shock_waves(run):
    shocks = [("b", 0, 20), ("B", 0, 30), ("c", 2, 15), ("d", 5, 20), ("e", 1, 2)]
    rows = [
        r
        for store, first_day, value in shocks
        for r in make_bronze_series([*BASELINE_VALUES, value], store, first=first_day)
    ]
    assert_same_rows(
        run("item_shock_waves", demand_raw=rows),
        [
            ("I", "spike", day(7), day(9), 3, 3, "B", 35.0),
            ("I", "spike", day(12), day(12), 1, 1, "d", 10.0),
            ("I", "drop", day(8), day(8), 1, 1, "e", -8.0),
        ],
    )


def test_zero_demand_runs(run):
    # Day 3 has two values, 6 and 10 (mean 8), so the four days before the second run average 2.
    rows = [
        *make_bronze_series([0, 0, 0, 6, 0, 0, 0, 0, None, 0, 0]),
        make_bronze_row(3, 10),
    ]
    assert_same_rows(
        run("zero_demand_runs", demand_raw=rows),
        [
            ("S", "I", day(0), day(2), 3, None, None),
            ("S", "I", day(4), day(7), 4, 2.0, 8.0),
        ],
    )


def test_shock_recovery_time(run):
    # 13 is just within three standard deviations of the pre-shock baseline, and is also a drop
    # from the preceding 30s. A reading on the shock date never counts as a recovery.
    slow_recovery = make_bronze_series([*BASELINE_VALUES, *[30] * 20, None, 13])
    no_recovery = [
        *make_bronze_series([*BASELINE_VALUES, 0], item="never"),
        make_bronze_row(7, 9, item="never"),
    ]
    assert_same_rows(
        run("shock_recovery_time", demand_raw=slow_recovery + no_recovery),
        [
            (day(7), "S", "I", 30.0, "spike", day(28), 21),
            (day(28), "S", "I", 13.0, "drop", None, None),
            (day(7), "S", "never", 0.0, "drop", None, None),
        ],
    )


def test_shock_impact_rollup(run):
    january = dt.date(2016, 1, 1)
    february = dt.date(2016, 2, 1)
    rows = make_bronze_series([*BASELINE_VALUES, 25], "A") + make_bronze_series(
        [*BASELINE_VALUES, 4], "B", first=21
    )
    assert_same_rows(
        run("shock_impact_rollup", demand_raw=rows),
        [
            ("store_month", "A", january, 8, 95.0, 1, 0, 1, 15.0, 0.0),
            ("store_month", "B", january, 7, 70.0, 0, 0, 0, 0.0, 0.0),
            ("store_month", "B", february, 1, 4.0, 0, 1, 1, 0.0, 6.0),
            ("store", "A", None, 8, 95.0, 1, 0, 1, 15.0, 0.0),
            ("store", "B", None, 8, 74.0, 0, 1, 1, 0.0, 6.0),
            ("month", None, january, 15, 165.0, 1, 0, 1, 15.0, 0.0),
            ("month", None, february, 1, 4.0, 0, 1, 1, 0.0, 6.0),
            ("total", None, None, 16, 169.0, 1, 1, 1, 15.0, 6.0),
        ],
    )


@pytest.fixture
def scored_days() -> dict:
    """Return input tables with two shocks scored 5 and 2, and three non-shocks scored 3, 2 and 0.2."""
    cases = [
        (30, 5.0),
        (30, 2.0),
        (10, 3.0),
        (10, 2.0),
        (10, 0.2),
        (30, math.nan),
        (30, None),
    ]
    predictions = [
        predicted(7, str(item), score=score) for item, (_, score) in enumerate(cases)
    ]
    rows = [
        r
        for item, (last_value, _) in enumerate(cases)
        for r in make_bronze_series([*BASELINE_VALUES, last_value], item=str(item))
    ]
    return {
        "demand_raw": rows,
        "prediction_log": [*predictions, predicted(7, "unlabelled", score=9.0)],
    }


def test_shock_threshold_sweep(run, scored_days):
    threshold_metrics = [(4, 2, 0.5, 1.0)] * 4 + [(2, 1, 0.5, 0.5)] * 2
    threshold_metrics += [(1, 1, 1.0, 0.5)] * 4 + [(0, 0, None, 0.0)] * 2
    expected = [
        ("m", "1", step / 2, 5, 2, *metrics)
        for step, metrics in enumerate(threshold_metrics, start=1)
    ]
    assert_same_rows(run("shock_threshold_sweep", **scored_days), expected)


def test_shock_score_auc(run, scored_days):
    # Of the six shock/non-shock pairs, the shocks rank higher in 3 and 1.5 (a tie counts as 0.5).
    # With their scores as thresholds, precision is 1 and 2/4.
    assert_same_rows(
        run("shock_score_auc", **scored_days), [("m", "1", 2, 3, 0.75, 0.75)]
    )


def test_forecast_error_by_week(run):
    rows = [make_bronze_row(1, 4), make_bronze_row(1, 6), make_bronze_row(7, 10)]
    predictions = [
        predicted(0, y_hat=99.0, scored=1),
        predicted(0, y_hat=8.0, scored=2),
    ]
    predictions += [
        predicted(2, y_hat=1.0),
        predicted(3, y_hat=math.inf),
        predicted(6, y_hat=6.0),
    ]
    predictions.append(predicted(7, y_hat=1.0))
    assert_same_rows(
        run("forecast_error_by_week", demand_raw=rows, prediction_log=predictions),
        [
            ("m", "1", day(0), 3, 2, 3.5, math.sqrt(12.5), -0.5),
            ("m", "1", day(7), 1, 0, None, None, None),
        ],
    )


def test_feature_drift(run):
    # With one training row in bin 2 and one request in bin 3, the smoothed shares are 1.5/5.5 and 0.5/5.5.
    body = make_request_body(
        lag_1=4, lag_7=3.9999999, rolling_mean_7=3.99, rolling_std_7=0
    )
    requests = [
        (1, timestamp_at(0), body),
        (1, timestamp_at(0), body),
        (2, timestamp_at(0), None),
    ]
    drift_df = run(
        "feature_drift",
        demand_raw=make_bronze_series([2] * 9, first=-30),
        predict_requests=requests,
    )
    assert drift_df.count() == 36
    psi = 2 * (2 / 11) * math.log(3)
    assert_same_rows(
        drift_df.where("n_train + n_requests > 0"),
        [
            *((lag, 2, 1, 0, 3 / 11, 1 / 11, psi) for lag in ("lag_1", "lag_7")),
            *((lag, 3, 0, 1, 1 / 11, 3 / 11, psi) for lag in ("lag_1", "lag_7")),
            ("rolling_mean_7", 2, 1, 1, 3 / 11, 3 / 11, 0.0),
            ("rolling_std_7", 0, 1, 1, 3 / 11, 3 / 11, 0.0),
        ],
    )


def test_fit_series_smoothing(run):
    # After 0 and 10 the level is 10 * alpha, so alpha = 0.3 predicts the third value exactly.
    rows = (
        make_bronze_series([0, 10, None, 3])
        + make_bronze_series([7, 7], item="flat")
        + make_bronze_series([1], item="single")
    )
    assert_same_rows(
        run("fit_series_smoothing", demand_raw=rows),
        [("S", "I", 3, 0.3, math.sqrt(50), 3.0), ("S", "flat", 2, 0.1, 0.0, 7.0)],
    )


def test_clipped_series_baseline(run):
    # A single outlier among n values has a z-score of (n - 1) / sqrt(n): 3.02 for n = 11, 2.85 for n = 10.
    rows = (
        make_bronze_series([5] * 10 + [8, 1000])
        + make_bronze_series([0] * 9 + [10], item="ten")
        + make_bronze_series([2], item="one")
    )
    assert_same_rows(
        run("clipped_series_baseline", demand_raw=rows),
        [
            ("S", "I", 12, 10, 2, 5.0, 0.0),
            ("S", "ten", 10, 10, 0, 1.0, math.sqrt(10)),
            ("S", "one", 1, 1, 0, 2.0, None),
        ],
    )


def test_late_arrival_profile(run):
    rows = [
        *make_bronze_series([1] * 97),
        make_bronze_row(0, 2, loaded=300),
        make_bronze_row(100, "n/a", loaded=900),
    ]
    rows += [
        make_bronze_row(97, 1, loaded=96.99),
        make_bronze_row(98, 1, loaded=102),
        make_bronze_row(99, 1, loaded=149),
    ]
    assert_same_rows(
        run("late_arrival_profile", demand_raw=rows), [("S", 100, 2, 1.5, 4, 50)]
    )


def test_store_feed_coverage(run):
    rows = [
        *make_bronze_series([1, None, None, 0]),
        make_bronze_row(0, 2),
        make_bronze_row(2, 5, item="brief"),
        make_bronze_row(6, 1, item="later"),
    ]
    expected = [
        (0, 1, 1, 1.0),
        (1, 1, 0, 0.0),
        (2, 2, 1, 0.5),
        (3, 1, 1, 1.0),
        (6, 1, 1, 1.0),
    ]
    assert_same_rows(
        run("store_feed_coverage", demand_raw=rows),
        [("S", day(offset), *metrics) for offset, *metrics in expected],
    )


def test_source_file_audit(run):
    rows = [
        make_bronze_row(0, 5, loaded=3, file="b"),
        make_bronze_row(0, "5.00", loaded=3, file="a"),
    ]
    rows += [
        make_bronze_row(2, 6, loaded=3, file="b"),
        make_bronze_row(2, 6, loaded=4, file="b"),
        make_bronze_row(9, -1, file="c"),
    ]
    assert_same_rows(
        run("source_file_audit", demand_raw=rows),
        [
            ("a", 1, 1, 0, 1, 0, day(0), day(0)),
            ("b", 2, 3, 0, 1, 2, day(0), day(2)),
            ("c", 1, 1, 1, 0, 0, None, None),
        ],
    )


def test_conflicting_day_values(run):
    rows = [
        make_bronze_row(0, 5),
        make_bronze_row(0, "5.00", loaded=2),
        make_bronze_row(0, 7, loaded=4),
        make_bronze_row(0, -1, loaded=9),
    ]
    assert_same_rows(
        run(
            "conflicting_day_values",
            demand_raw=[*rows, make_bronze_row(1, 3), make_bronze_row(1, "+3")],
        ),
        [(day(0), "S", "I", 2, 3, 5.0, 7.0, timestamp_at(1), timestamp_at(4))],
    )


def test_compact_prediction_log(run):
    predictions = [
        predicted(0, y_hat=9.0),
        predicted(0, y_hat=1.0, scored=2),
        predicted(0, scored=2),
    ]
    predictions += [
        predicted(0, y_hat=y_hat, version=None) for y_hat in (math.inf, math.nan)
    ]
    compacted_df = run("compact_prediction_log", prediction_log=predictions)
    assert_same_rows(compacted_df, [(*predictions[1], 3), (*predictions[4], 2)])


def test_compare_registered_versions(run):
    # Both validation rows have demand 10 and a rolling standard deviation of 0. Their targets are 10 and 14.
    assert_same_rows(
        run(
            "compare_registered_versions",
            demand_raw=make_bronze_series([10] * 9 + [14]),
            **TWO_VERSION_TABLES,
        ),
        [(1, "a", True, 2, 2.0, 2.8284, 0, 0), (2, "b", False, 2, 2.0, 2.2361, 2, 2)],
    )


def test_series_forecast_skill(run):
    rows = make_bronze_series([10] * 7 + [17, 13]) + make_bronze_series(
        [30] * 9, item="flat"
    )
    assert_same_rows(
        run("series_forecast_skill", demand_raw=rows, **TWO_VERSION_TABLES),
        [("S", "I", 1, 3.0, 4.0, 2.0, 0.75), ("S", "flat", 1, 10.0, 0.0, 0.0, None)],
    )


def test_recursive_week_forecast(run):
    # The rolling mean stays above 15 until the 80 drops out of the window after two forecast steps.
    rows = make_bronze_series([5, 5, 80, 5, 5, 5, 5, 5]) + make_bronze_series(
        [1] * 7, item="too short"
    )
    assert_same_rows(
        run("recursive_week_forecast", demand_raw=rows, **TWO_VERSION_TABLES),
        [
            ("S", "I", horizon, day(7 + horizon), 20.0 if horizon <= 2 else 10.0)
            for horizon in range(1, 8)
        ],
    )


def test_training_run_history(run):
    mae_by_run = {"a": 2.0, "b": 2.0, "c": 3.0, "d": -math.inf}
    runs = [
        (run_id, timestamp_at(0), None, {"mae": mae})
        for run_id, mae in mae_by_run.items()
    ]
    registry = [
        ("x", 1, "a", "Champion", timestamp_at(1)),
        ("x", 1, "a", None, timestamp_at(2)),
    ]
    registry += [
        ("y", 1, "a", None, timestamp_at(1)),
        ("y", 2, "c", "champion", timestamp_at(2)),
    ]
    runs.append(("e", timestamp_at(0), None, None))
    history_df = run(
        "training_run_history", training_runs=runs, model_registry=registry
    )
    assert_same_rows(
        history_df.select("run_id", "mae_rank", "n_versions", "was_champion"),
        [("a", 1, 2, True), ("b", 1, 0, False), ("c", 3, 1, False)]
        + [("d", None, 0, False), ("e", None, 0, False)],
    )


def test_realised_request_scores(run):
    body = make_request_body(rolling_mean_7=16, rolling_std_7=2)
    requests = [
        (1, timestamp_at(0), body),
        (2, timestamp_at(0), body),
        (3, timestamp_at(0), "{}"),
    ]
    actuals = [
        (1, timestamp_at(1), 99.0),
        (1, timestamp_at(2), 6.0),
        (1, timestamp_at(2), 8.0),
        (1, timestamp_at(3), -1.0),
    ]
    actuals += [
        (2, timestamp_at(1), math.nan),
        (3, timestamp_at(1), 5.0),
        (4, timestamp_at(1), 5.0),
    ]
    assert_same_rows(
        run(
            "realised_request_scores",
            predict_requests=requests,
            request_actuals=actuals,
            **TWO_VERSION_TABLES,
        ),
        [(1, 20.0, 8.0, 8 / 2.000001, 1), (2, 20.0, None, 4 / 2.000001, 0)],
    )
