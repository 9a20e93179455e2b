"""Queries that score the gold table with stored models and evaluate the forecasts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwave.columns import FEATURES, PREDICTION_COLUMNS, READING_COLUMNS, TARGET
from shelfwave.models.serving import ServingModel
from shelfwave.models.training import train_valid_split, validation_rows
from shelfwave.operators import features, model_checks, prediction_review, scoring
from shelfwave.plans.daily import deploy_custom_model
from shelfwave.plans.scoring import score
from shelfwave.queries.feature_sets import TRAIN_VALID_SPLIT_SQL
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import GOLD_FEATURES_SQL
from shelfwave.queries.model_history import MODEL_VERSIONS_SQL
from shelfwave.sources import specs

_STORED_MODELS = [specs.MODEL_REGISTRY, specs.FOREST_NODES]

SERVING_VERSION_SQL = f"""
    SELECT model_name, version::VARCHAR AS model_version, run_id FROM ({MODEL_VERSIONS_SQL})
    WHERE model_name = 'next_day_demand' AND version = coalesce(champion, highest)"""
SCORABLE_ROWS_SQL = f"FROM ({GOLD_FEATURES_SQL}) WHERE lag_7 IS NOT NULL"
VALIDATION_ROWS_SQL = f"FROM ({TRAIN_VALID_SPLIT_SQL}) WHERE split = 'valid'"


def tree_paths_sql(source_sql: str, versions_sql: str) -> str:
    """Build the CTEs ``inputs`` (rows cross joined with versions) and ``paths`` (nodes visited)."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS input_no FROM ({source_sql}), ({versions_sql})),
    paths AS (
        SELECT input_no, [{", ".join(FEATURES)}] AS x, root.*,
               NULL::VARCHAR AS credited, 0::DOUBLE AS credit
        FROM inputs JOIN forest_nodes root ON root.run_id = inputs.run_id AND node_no = 1
        UNION ALL
        SELECT input_no, x, child.*, parent.feature, child.node_value - parent.node_value
        FROM paths parent JOIN forest_nodes child
          ON child.run_id = parent.run_id AND child.tree_no = parent.tree_no
         AND child.node_no = 2 * parent.node_no
             + (x[list_position({FEATURES}, parent.feature)] > parent.threshold)::INT)"""


def forecast_sql(source_sql: str, versions_sql: str = SERVING_VERSION_SQL) -> str:
    return f"""{tree_paths_sql(source_sql, versions_sql)}
    FROM inputs JOIN (SELECT input_no, avg(node_value) AS y_hat FROM paths
                      WHERE feature = 'leaf' GROUP BY input_no) USING (input_no)"""


def shock_columns_sql(value: str, expected: str) -> str:
    return f"""abs({value} - {expected}) / (rolling_std_7 + 1e-6) AS shock_score,
           (shock_score >= 3)::INT AS is_shock_pred"""


def batch_score_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every gold row with complete features, flag shocks and append the predictions."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold(reading=_STORED_MODELS)
    return score(warehouse).rows.select(*PREDICTION_COLUMNS)


BATCH_SCORE_CHAMPION_SQL = f"""
    SELECT date, store_id, item_id, y_hat, {shock_columns_sql("demand", "y_hat")},
           model_name, model_version
    FROM ({forecast_sql(SCORABLE_ROWS_SQL)})"""


def score_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the gold rows that the serving version has not scored yet."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold(
        reading=_STORED_MODELS, extending=[specs.PREDICTIONS]
    )
    return score(warehouse, only_new=True).rows.select(*PREDICTION_COLUMNS)


SCORE_INCREMENTAL_SQL = f"""
    FROM ({BATCH_SCORE_CHAMPION_SQL})
    ANTI JOIN prediction_log USING (date, store_id, item_id, model_name, model_version)"""


class WeightedSum:
    """Example custom model. Custom models only need to implement ``predict``."""

    weights = (0.3, 0.2, 0.5, -0.1, 0.05, 0.01, 0.02)

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return (features.to_numpy(float) * self.weights).sum(axis=1)


def score_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the gold table with a custom Python model instead of a registered forest."""
    model = ServingModel(WeightedSum())
    return scoring.score_gold(QueryInputs(spark, data_dir).gold(), model).select(
        *PREDICTION_COLUMNS
    )


WEIGHTED_SUM_SQL = """
    0.3 * lag_1 + 0.2 * lag_7 + 0.5 * rolling_mean_7 - 0.1 * rolling_std_7 + 0.05 * dow
    + 0.01 * weekofyear + 0.02 * month"""

SCORE_CUSTOM_MODEL_SQL = f"""
    SELECT date, store_id, item_id, {WEIGHTED_SUM_SQL} AS y_hat,
           {shock_columns_sql("demand", "y_hat")},
           'custom' AS model_name, 'unknown' AS model_version
    FROM ({SCORABLE_ROWS_SQL})"""


def register_and_score_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a custom model and score with it by name; an incremental rerun adds no rows."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold(
        extending=[specs.TRAINING_RUNS, specs.MODEL_REGISTRY, specs.PREDICTIONS]
    )
    run, initial_scoring = deploy_custom_model(warehouse, WeightedSum())
    appended_df = initial_scoring.rows.union(score(warehouse, only_new=True).rows)
    run_df = (
        warehouse.table(specs.TRAINING_RUNS).read().where(col("run_id") == run.run_id)
    )
    with_metrics_df = appended_df.withColumn(
        "metrics", run_df.select("metrics").scalar()
    )
    return with_metrics_df.select(*PREDICTION_COLUMNS, "metrics.*")


REGISTER_AND_SCORE_CUSTOM_MODEL_SQL = f"""
    WITH scored AS (
        SELECT date, store_id, item_id, {WEIGHTED_SUM_SQL} AS y_hat,
               {shock_columns_sql("demand", "y_hat")}, 'next_day_demand' AS model_name,
               (SELECT coalesce(max(version), 0) + 1 FROM model_registry
                WHERE model_registry.model_name = 'next_day_demand')::VARCHAR AS model_version
        FROM ({SCORABLE_ROWS_SQL})),
    errors AS (SELECT {WEIGHTED_SUM_SQL} - target_next_day AS error FROM ({VALIDATION_ROWS_SQL}))
    SELECT *, (SELECT round(avg(abs(error)), 4) FROM errors) AS mae,
           (SELECT round(sqrt(avg(error * error)), 4) FROM errors) AS rmse
    FROM scored
    ANTI JOIN prediction_log USING (date, store_id, item_id, model_name, model_version)"""


def aligned_shock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag shocks by comparing each forecast with its target, the next row's demand."""
    inputs = QueryInputs(spark, data_dir)
    gold_df = features.compute_features_with_target_date(inputs.silver())
    return scoring.score_gold(gold_df, inputs.serving_model(), actual=TARGET).select(
        *READING_COLUMNS, "target_date", TARGET, "y_hat", "shock_score", "is_shock_pred"
    )


ROWS_WITH_TARGET_DATE_SQL = f"""
    SELECT *, lead(date) OVER (PARTITION BY store_id, item_id ORDER BY date, demand) AS target_date
    FROM ({SCORABLE_ROWS_SQL}) QUALIFY target_date IS NOT NULL"""

ALIGNED_SHOCK_SCORES_SQL = f"""
    SELECT date, store_id, item_id, demand, target_date, target_next_day, y_hat,
           {shock_columns_sql("target_next_day", "y_hat")}
    FROM ({forecast_sql(ROWS_WITH_TARGET_DATE_SQL)})"""


def compare_registered_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all registered versions on one validation set to check if the Champion is best."""
    inputs = QueryInputs(spark, data_dir)
    validation_df = validation_rows(train_valid_split(inputs.gold()))
    return model_checks.compare_versions(
        validation_df, inputs.read("model_registry"), inputs.read("forest_nodes")
    )


REGISTERED_VERSIONS_SQL = f"""
    SELECT version, run_id, version = coalesce(champion, highest) AS is_serving
    FROM ({MODEL_VERSIONS_SQL}) WHERE model_name = 'next_day_demand'"""

COMPARE_REGISTERED_VERSIONS_SQL = f"""
    WITH scored AS (
        SELECT *, y_hat - target_next_day AS error, {shock_columns_sql("demand", "y_hat")}
        FROM ({forecast_sql(VALIDATION_ROWS_SQL, REGISTERED_VERSIONS_SQL)})),
    compared AS (
        SELECT version, error, is_shock_pred, max(is_shock_pred) FILTER (is_serving)
                   OVER (PARTITION BY date, store_id, item_id, demand) AS serving_flag
        FROM scored)
    SELECT version, run_id, is_serving, count(error) AS n_valid,
           round(avg(abs(error)), 4) AS mae, round(sqrt(avg(error * error)), 4) AS rmse,
           count(*) FILTER (is_shock_pred = 1) AS n_alerts,
           count(*) FILTER (is_shock_pred <> serving_flag) AS n_changed_flags
    FROM ({REGISTERED_VERSIONS_SQL}) LEFT JOIN compared USING (version) GROUP BY ALL"""


def series_forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model's MAE with naive and rolling-mean baselines for each series."""
    inputs = QueryInputs(spark, data_dir)
    validation_df = validation_rows(train_valid_split(inputs.gold()))
    return model_checks.series_forecast_skill(validation_df, inputs.serving_model())


SERIES_FORECAST_SKILL_SQL = f"""
    SELECT store_id, item_id, count(*) AS n_valid,
           avg(abs(y_hat - target_next_day)) AS model_mae,
           avg(abs(demand - target_next_day)) AS naive_mae,
           avg(abs(rolling_mean_7 - target_next_day)) AS rolling_mae,
           model_mae / nullif(naive_mae, 0) AS relative_mae
    FROM ({forecast_sql(VALIDATION_ROWS_SQL)}) GROUP BY store_id, item_id"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent forecasts with 90% prediction intervals calibrated on validation residuals."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.forecast_intervals(inputs.gold(), inputs.serving_model())


FORECAST_INTERVALS_SQL = f"""
    WITH forecasts AS ({forecast_sql(SCORABLE_ROWS_SQL)}),
    calibration AS (
        SELECT list_sort(list(abs(target_next_day - y_hat) / (rolling_std_7 + 1)))
                   [least(count(*), (9 * (count(*) + 1) + 9) // 10)] AS q
        FROM forecasts
        WHERE date BETWEEN '2016-01-01' AND '2016-06-30' AND target_next_day IS NOT NULL)
    SELECT date, store_id, item_id, demand, target_next_day, y_hat,
           if(q IS NULL, NULL, greatest(0, y_hat - q * (rolling_std_7 + 1))) AS y_low,
           y_hat + q * (rolling_std_7 + 1) AS y_high
    FROM forecasts, calibration WHERE date > '2016-06-30'"""


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each alert's forecast into a base value and per-feature contributions."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.explain_alerts(inputs.gold(), inputs.serving_model())


EXPLAIN_FORECASTS_SQL = f"""{tree_paths_sql(SCORABLE_ROWS_SQL, SERVING_VERSION_SQL)},
    forecasts AS (
        SELECT input_no, count(*) FILTER (node_no = 1) AS n_trees,
               avg(node_value) FILTER (node_no = 1) AS base_value,
               avg(node_value) FILTER (feature = 'leaf') AS y_hat
        FROM paths GROUP BY input_no),
    alerts AS (
        SELECT *, unnest({FEATURES}) AS credited FROM inputs JOIN forecasts USING (input_no)
        WHERE abs(demand - y_hat) / (rolling_std_7 + 1e-6) >= 3)
    SELECT date, store_id, item_id, demand, credited AS feature,
           coalesce(sum(credit / n_trees), 0) AS contribution, base_value, y_hat
    FROM alerts LEFT JOIN paths USING (input_no, credited) GROUP BY ALL"""


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days per series, feeding each prediction into the next day's features."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.recursive_forecast(inputs.silver(), inputs.serving_model())


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shock score threshold that gives a 1% alert rate for each store."""
    inputs = QueryInputs(spark, data_dir)
    scored_df = scoring.score_gold(inputs.gold(), inputs.serving_model())
    return prediction_review.approx_alert_thresholds(scored_df)
