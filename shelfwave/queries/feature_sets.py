"""Feature set variants: calendar-day features, point-in-time features and the training split."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.models import training
from shelfwave.operators import features, point_in_time
from shelfwave.queries.audits import ACTIVE_DAYS_SQL
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import GOLD_FEATURES_SQL, VALID_ROWS_SQL, features_sql


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics by calendar day instead of by row, including gaps."""
    return features.calendar_day_features(
        QueryInputs(spark, data_dir).silver(by_series=True)
    )


CALENDAR_DAY_FEATURES_SQL = f"""
    WITH days AS ({ACTIVE_DAYS_SQL})
    SELECT days.*, lag_1, lag_7, rolling_mean_7, rolling_std_7, target_next_day
    FROM days JOIN ({features_sql("FROM days")}) USING (date, store_id, item_id)"""


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features using only the data available when each row was ingested."""
    return point_in_time.features_as_known(QueryInputs(spark, data_dir).bronze())


FEATURES_AS_KNOWN_SQL = f"""
    WITH readings AS (
        SELECT date, store_id, item_id, demand, min(ingested_at) AS known_at
        FROM ({VALID_ROWS_SQL}) GROUP BY ALL),
    views AS (
        SELECT own.*, max_by(other.demand, (other.date, other.demand), 8) AS seen
        FROM readings own JOIN readings other USING (store_id, item_id)
        WHERE other.known_at <= own.known_at
          AND (other.date, other.demand) <= (own.date, own.demand)
        GROUP BY ALL)
    SELECT * EXCLUDE (seen), seen[2] AS lag_1, seen[8] AS lag_7,
           list_avg(seen[:7]) AS rolling_mean_7, list_stddev_samp(seen[:7]) AS rolling_std_7
    FROM views"""


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gold rows eligible for training into train and validation sets by date."""
    return training.train_valid_split(QueryInputs(spark, data_dir).gold())


TRAIN_VALID_SPLIT_SQL = f"""
    SELECT * EXCLUDE (is_shock_label),
           CASE WHEN date <= '2015-12-31' THEN 'train' ELSE 'valid' END AS split
    FROM ({GOLD_FEATURES_SQL})
    WHERE lag_7 IS NOT NULL AND target_next_day IS NOT NULL
      AND date BETWEEN '2014-01-01' AND '2016-06-30'"""
