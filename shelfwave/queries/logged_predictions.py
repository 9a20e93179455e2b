"""Queries that evaluate logged predictions against actuals."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.operators import prediction_review
from shelfwave.plans import scoring
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import GOLD_FEATURES_SQL
from shelfwave.queries.shock_reports import DAILY_DEMAND_SQL, PRIOR_WINDOW_SHOCKS_SQL
from shelfwave.sources import specs


def compact_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction log, keeping the latest row per model version, series and day."""
    warehouse = QueryInputs(spark, data_dir).warehouse(reading=[specs.PREDICTIONS])
    scoring.rebuild_compact_predictions(warehouse)
    return warehouse.table(specs.COMPACT_PREDICTIONS).read()


COMPACT_PREDICTION_LOG_SQL = """
    SELECT *, count(*) OVER same AS n_logged FROM prediction_log
    WINDOW same AS (PARTITION BY model_name, model_version, store_id, item_id, date)
    QUALIFY row_number() OVER (same ORDER BY scored_at DESC NULLS LAST, y_hat DESC NULLS LAST,
                               shock_score DESC NULLS LAST, is_shock_pred DESC NULLS LAST) = 1"""


def shock_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall per version against the gold label, which is always 0."""
    inputs = QueryInputs(spark, data_dir)
    return prediction_review.shock_hit_rate(
        inputs.predictions(), inputs.gold(by_series=True)
    )


SHOCK_HIT_RATE_SQL = f"""
    SELECT model_name, model_version, count(*) AS total_scored,
           sum(is_shock_pred)::BIGINT AS predicted_shocks,
           sum(is_shock_label)::BIGINT AS actual_shocks,
           count(*) FILTER (is_shock_pred = 1 AND is_shock_label = 1) AS true_positives,
           true_positives / nullif(predicted_shocks, 0) AS precision_shock,
           true_positives / nullif(actual_shocks, 0) AS recall_shock
    FROM prediction_log LEFT JOIN ({GOLD_FEATURES_SQL}) USING (date, store_id, item_id)
    GROUP BY model_name, model_version
    ORDER BY model_version DESC NULLS LAST, model_name NULLS FIRST"""


def predictions_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to same-day labels; classify as hit, miss, false_alarm, quiet or unknown."""
    inputs = QueryInputs(spark, data_dir)
    return prediction_review.predictions_with_labels(
        inputs.predictions(), inputs.labelled()
    )


PREDICTIONS_WITH_LABELS_SQL = f"""
    SELECT model_name, model_version, date, store_id, item_id, shock_score, is_shock_pred,
           is_shock_label,
           CASE is_shock_pred || ' ' || is_shock_label
               WHEN '1 1' THEN 'hit' WHEN '1 0' THEN 'false_alarm' WHEN '0 1' THEN 'miss'
               WHEN '0 0' THEN 'quiet' ELSE 'unknown' END AS outcome
    FROM ({COMPACT_PREDICTION_LOG_SQL})
    LEFT JOIN (SELECT date, store_id, item_id, max(is_shock_label) AS is_shock_label
               FROM ({PRIOR_WINDOW_SHOCKS_SQL}) GROUP BY ALL) USING (date, store_id, item_id)"""


def prior_label_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert precision and recall per version and store against the prior-window label.

    Unlike the gold label, the prior-window label can be positive.
    """
    return prediction_review.hit_rate_by_store(predictions_with_labels(spark, data_dir))


PRIOR_LABEL_HIT_RATE_SQL = f"""
    SELECT model_name, model_version, store_id, count(*) AS total_scored,
           count(*) FILTER (outcome = 'unknown') AS n_unknown,
           count(*) FILTER (outcome = 'hit') AS true_positives,
           count(*) FILTER (outcome = 'false_alarm') AS false_positives,
           count(*) FILTER (outcome = 'miss') AS false_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_shock,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_shock
    FROM ({PREDICTIONS_WITH_LABELS_SQL}) GROUP BY model_name, model_version, store_id"""


def shock_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision and recall across a range of shock score thresholds."""
    return prediction_review.threshold_sweep(predictions_with_labels(spark, data_dir))


JUDGED_PREDICTIONS_SQL = f"""
    FROM ({PREDICTIONS_WITH_LABELS_SQL})
    WHERE isfinite(shock_score) AND is_shock_label IS NOT NULL"""

SHOCK_THRESHOLD_SWEEP_SQL = f"""
    SELECT model_name, model_version, threshold, count(*) AS n_scored,
           count(*) FILTER (is_shock_label = 1) AS n_shocks,
           count(*) FILTER (shock_score >= threshold) AS n_alerts,
           count(*) FILTER (shock_score >= threshold AND is_shock_label = 1) AS true_positives,
           true_positives / nullif(n_alerts, 0) AS precision_shock,
           true_positives / nullif(n_shocks, 0) AS recall_shock
    FROM (SELECT *, unnest(range(1, 13)) / 2 AS threshold FROM ({JUDGED_PREDICTIONS_SQL}))
    GROUP BY model_name, model_version, threshold"""


def shock_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision of the shock scores for each model version."""
    return prediction_review.score_auc(predictions_with_labels(spark, data_dir))


SHOCK_SCORE_AUC_SQL = f"""
    WITH ranked AS (
        SELECT *, avg(is_shock_label) OVER (version ORDER BY shock_score DESC) AS share_above,
               sum(1 - is_shock_label) OVER (version ORDER BY shock_score)
                   - sum(1 - is_shock_label) OVER (PARTITION BY model_name, model_version,
                                                   shock_score) / 2 AS normal_beaten
        FROM ({JUDGED_PREDICTIONS_SQL})
        WINDOW version AS (PARTITION BY model_name, model_version))
    SELECT model_name, model_version, count(*) FILTER (is_shock_label = 1) AS n_shocks,
           count(*) FILTER (is_shock_label = 0) AS n_normal,
           avg(normal_beaten) FILTER (is_shock_label = 1) / nullif(n_normal, 0) AS roc_auc,
           avg(share_above) FILTER (is_shock_label = 1) AS average_precision
    FROM ranked GROUP BY model_name, model_version"""


def forecast_error_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly MAE, RMSE and bias against next-day demand for each model version."""
    inputs = QueryInputs(spark, data_dir)
    return prediction_review.forecast_error_by_week(
        inputs.predictions(), inputs.silver()
    )


FORECAST_ERROR_BY_WEEK_SQL = f"""
    SELECT model_name, model_version, date_trunc('week', forecast.date)::DATE AS week_start,
           count(*) AS n_forecasts, count(demand) AS n_matched, avg(abs(y_hat - demand)) AS mae,
           sqrt(avg((y_hat - demand) ** 2)) AS rmse, avg(y_hat - demand) AS bias
    FROM ({COMPACT_PREDICTION_LOG_SQL}) forecast LEFT JOIN ({DAILY_DEMAND_SQL}) actual
      ON actual.store_id = forecast.store_id AND actual.item_id = forecast.item_id
     AND actual.date = forecast.date + 1
    WHERE isfinite(y_hat) GROUP BY ALL"""
