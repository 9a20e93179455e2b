"""Queries that fit lightweight per-series models."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.models import clustering, smoothing, trend
from shelfwave.operators import clipping, level_shifts
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import READINGS_SQL

NUMBERED_READINGS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date, demand) AS row_no
    FROM ({READINGS_SQL})"""


def clipped_series_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline mean and standard deviation by iterative sigma clipping."""
    return clipping.clipped_series_baseline(QueryInputs(spark, data_dir).silver())


CLIPPED_SERIES_BASELINE_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT store_id, item_id, count(*) AS n_rows, 0 AS n_rounds, list(demand) AS kept
        FROM ({READINGS_SQL}) GROUP BY store_id, item_id
        UNION ALL
        SELECT store_id, item_id, n_rows, n_rounds + 1, remaining
        FROM (SELECT *, [x FOR x IN kept IF abs(x - mean) / (deviation + 1e-6) < 3] AS remaining
              FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
                    FROM passes WHERE len(kept) > 1))
        WHERE len(remaining) < len(kept))
    SELECT store_id, item_id, n_rows, len(kept) AS n_kept, n_rounds,
           list_avg(kept) AS baseline_mean, list_stddev_samp(kept) AS baseline_std
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY store_id, item_id)"""


def cusum_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use CUSUM to detect sustained demand level shifts that single-day shock scores miss."""
    return level_shifts.cusum_level_shifts(QueryInputs(spark, data_dir).silver())


CUSUM_LEVEL_SHIFTS_SQL = f"""
    WITH RECURSIVE readings AS MATERIALIZED (
        SELECT *, avg(demand) OVER prior AS prior_mean, stddev_samp(demand) OVER prior AS prior_std
        FROM ({NUMBERED_READINGS_SQL})
        WINDOW prior AS (PARTITION BY store_id, item_id ORDER BY row_no
                         ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
    walk AS (
        SELECT store_id, item_id, 0::BIGINT AS row_no, date, demand, 0::DOUBLE AS mean,
               0::DOUBLE AS deviation, 0::DOUBLE AS up, 0::DOUBLE AS down, true AS restarts
        FROM readings WHERE row_no = 1
        UNION ALL
        SELECT next.store_id, next.item_id, next.row_no, next.date, next.demand,
               if(restarts, prior_mean, mean) AS m, if(restarts, prior_std, deviation) AS s,
               greatest(0, if(restarts, 0, up)
                           + greatest(-3, least(3, (next.demand - m) / (s + 1e-6))) - 0.5) AS u,
               greatest(0, if(restarts, 0, down)
                           - greatest(-3, least(3, (next.demand - m) / (s + 1e-6))) - 0.5) AS d,
               round(greatest(u, d), 6) > 8
        FROM walk JOIN readings next ON next.store_id = walk.store_id
         AND next.item_id = walk.item_id AND next.row_no = walk.row_no + if(restarts, 29, 1))
    SELECT store_id, item_id,
           row_number() OVER (PARTITION BY store_id, item_id ORDER BY row_no)::INT AS shift_no,
           date, demand, if(up > down, 'rise', 'fall') AS direction,
           mean AS baseline_mean, deviation AS baseline_std
    FROM walk WHERE restarts AND row_no > 0"""


def fit_series_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential smoothing model to each series and return its forecast."""
    return smoothing.fit_smoothing(QueryInputs(spark, data_dir).silver())


FIT_SERIES_SMOOTHING_SQL = f"""
    WITH RECURSIVE readings AS MATERIALIZED ({NUMBERED_READINGS_SQL}),
    walk AS (
        SELECT store_id, item_id, row_no, unnest(range(1, 10)) / 10 AS alpha, demand AS level,
               0::DOUBLE AS squares
        FROM readings WHERE row_no = 1
        UNION ALL
        SELECT next.store_id, next.item_id, next.row_no, alpha, level + alpha * (demand - level),
               squares + (demand - level) * (demand - level)
        FROM walk JOIN readings next ON next.store_id = walk.store_id
         AND next.item_id = walk.item_id AND next.row_no = walk.row_no + 1)
    SELECT store_id, item_id, row_no AS n_rows, alpha, sqrt(squares / (row_no - 1)) AS rmse,
           level AS y_hat
    FROM walk WHERE row_no > 1
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id
                               ORDER BY row_no DESC, round(rmse, 6), alpha) = 1"""


def fit_series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into level, linear trend and weekly seasonality."""
    return trend.fit_trend(QueryInputs(spark, data_dir).silver(by_series=True))


def cluster_weekly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into four clusters by weekly demand profile, independent of volume."""
    return clustering.cluster_profiles(
        clustering.weekly_profiles(QueryInputs(spark, data_dir).silver())
    )
