"""Validate queries with no SQL equivalent against brute-force results or their error bounds."""

import numpy as np
import pandas as pd
import pytest

from shelfwave.columns import SERIES_KEYS
from shelfwave.models.clustering import cluster_profiles, weekly_profiles
from shelfwave.models.trend import fit_trend
from shelfwave.queries import demand_reports, forecasts, series_models
from shelfwave.queries.layers import READINGS_SQL
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_readings_df, make_series


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def silver(data_dir) -> pd.DataFrame:
    return run_sql(READINGS_SQL, data_dir).to_pandas(date_as_object=False)


def assert_quantile(
    values: pd.Series, estimate: float, share: float, rank_error: float
):
    matches_estimate = np.isclose(values, estimate, rtol=1e-7, atol=0)
    assert matches_estimate.any()
    assert ((values < estimate) & ~matches_estimate).mean() <= share + rank_error
    assert ((values < estimate) | matches_estimate).mean() >= share - rank_error


def test_demand_quantiles(spark, data_dir, silver):
    store_rows = demand_reports.approx_demand_quantiles(spark, data_dir).collect()
    assert {row.store_id: row.n_rows for row in store_rows} == dict(
        silver.store_id.value_counts()
    )
    for row in store_rows:
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_quantile(
                silver.demand[silver.store_id == row.store_id],
                estimate,
                quantile,
                0.002,
            )


def test_alert_thresholds(spark, data_dir):
    scores_by_store = (
        run_sql(forecasts.BATCH_SCORE_CHAMPION_SQL, data_dir)
        .to_pandas()
        .groupby("store_id")
    )
    store_rows = forecasts.approx_alert_thresholds(spark, data_dir).collect()
    assert len(store_rows) == scores_by_store.ngroups
    for row in store_rows:
        store_pdf = scores_by_store.get_group(row.store_id)
        assert (row.n_scored, row.n_alerts) == (
            len(store_pdf),
            store_pdf.is_shock_pred.sum(),
        )
        assert_quantile(store_pdf.shock_score, row.threshold, 0.99, 0.001)


def test_active_series(spark, data_dir, silver):
    active_pdf = silver[silver.demand > 0]
    period_formats = ["%Y-%m", "%Y", "all"]
    periods_pdf = pd.concat(
        active_pdf.assign(period=active_pdf.date.dt.strftime(fmt))
        for fmt in period_formats
    )
    items_by_period = (
        periods_pdf.drop_duplicates(["period", *SERIES_KEYS]).groupby("period").item_id
    )
    estimates_pdf = (
        demand_reports.approx_active_series(spark, data_dir)
        .toPandas()
        .set_index("period")
    )
    assert dict(estimates_pdf.n_series) == pytest.approx(
        dict(items_by_period.size()), rel=0.05, abs=2
    )
    assert dict(estimates_pdf.n_items) == pytest.approx(
        dict(items_by_period.nunique()), rel=0.05, abs=2
    )


def test_trend_matches_ordinary_least_squares(spark, data_dir, silver):
    expected = []
    for series_key, series_pdf in silver.groupby(SERIES_KEYS):
        if (
            series_pdf.date.nunique() >= 28
            and series_pdf.date.dt.weekday.nunique() == 7
        ):
            day = (series_pdf.date - series_pdf.date.min()).dt.days.to_numpy()
            phase = 2 * np.pi * day / 7
            design_matrix = np.column_stack(
                [np.ones(len(day)), day, np.sin(phase), np.cos(phase)]
            )
            coefs = np.linalg.lstsq(design_matrix, series_pdf.demand)[0]
            rmse = np.sqrt(np.mean((design_matrix @ coefs - series_pdf.demand) ** 2))
            expected.append(
                (
                    *series_key,
                    len(series_pdf),
                    coefs[0],
                    coefs[1],
                    np.hypot(*coefs[2:]),
                    rmse,
                )
            )
    assert_same_rows(series_models.fit_series_trend(spark, data_dir), expected)


def test_trend_fits_noiseless_series_and_skips_series_with_insufficient_data(spark):
    noiseless_values = [
        1e6 + 500 * day + 300 * np.cos(2 * np.pi * day / 7) for day in range(400)
    ]
    missing_weekday_values = [day if day % 7 else None for day in range(100)]
    silver_df = make_readings_df(
        spark,
        make_series(noiseless_values),
        make_series(range(27), "short"),
        make_series(missing_weekday_values, "closed"),
    )
    assert_same_rows(fit_trend(silver_df), [("S1", "I1", 400, 1e6, 500.0, 300.0, 0.0)])


def test_weekly_clusters(spark, data_dir, silver):
    clusters_pdf = (
        series_models.cluster_weekly_profiles(spark, data_dir)
        .toPandas()
        .set_index(SERIES_KEYS)
    )
    demand_by_weekday = silver.groupby(
        [*SERIES_KEYS, (silver.date.dt.weekday + 1) % 7]
    ).demand
    means = demand_by_weekday.mean().unstack()
    counts = demand_by_weekday.size().unstack(fill_value=0)
    means = means[(counts.min(axis=1) >= 8) & (means.sum(axis=1) > 0)]
    assert sorted(clusters_pdf.index) == sorted(means.index)

    profiles = np.stack(clusters_pdf.profile)
    cluster_ids = clusters_pdf.cluster_no.to_numpy()
    assert profiles == pytest.approx(
        means.div(means.mean(axis=1), axis=0).loc[clusters_pdf.index].values
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        distances[range(len(clusters_pdf)), cluster_ids]
    )
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_shapes", [1, 2])
def test_cluster_count_does_not_exceed_distinct_profiles(spark, n_shapes):
    weekly_patterns = [[1, 1, 1, 1, 1, 1, 8], [8, 1, 1, 1, 1, 1, 1]][:n_shapes]
    demand_series = [
        make_series(np.tile(pattern, 8) * scale, f"{pattern} x {scale}")
        for pattern in weekly_patterns
        for scale in (1, 4, 16)
    ]
    clusters_pdf = cluster_profiles(
        weekly_profiles(make_readings_df(spark, *demand_series, make_series([0] * 60)))
    ).toPandas()
    assert list(clusters_pdf.cluster_no.value_counts()) == [3] * n_shapes
    assert clusters_pdf.distance.max() == 0
