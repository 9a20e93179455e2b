"""Queries that run a streaming job over all available input and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.columns import READING_COLUMNS
from shelfwave.queries import layers
from shelfwave.queries.forecasts import forecast_sql
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.logged_requests import SCORE_REQUESTS_SQL, USABLE_REPORTS_SQL
from shelfwave.queries.shock_reports import SHOCKS_SQL
from shelfwave.sources import specs
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming import demand, ingest, requests


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into bronze as they arrive, with exactly-once semantics."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse()
    ingest.ingest_files(warehouse, inputs.stream("demand_files")).awaitTermination()
    return warehouse.bronze.read().select(*READING_COLUMNS, "source_file")


STREAM_INGEST_FILES_SQL = layers.BRONZE_INGEST_SQL


def _run_demand_stream(inputs: QueryInputs, *updates: demand.BatchUpdate) -> Warehouse:
    warehouse = inputs.warehouse(partitioned=True)
    demand.start_demand_stream(
        warehouse, inputs.stream("demand_raw"), updates
    ).awaitTermination()
    return warehouse


def stream_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update silver from the bronze stream, dropping invalid and duplicate rows."""
    return _run_demand_stream(
        QueryInputs(spark, data_dir), demand.update_silver
    ).silver.read()


STREAM_CLEAN_DEDUP_SQL = layers.SILVER_CLEAN_SQL


def stream_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold from the bronze stream, so that scoring need not wait for the nightly batch."""
    inputs = QueryInputs(spark, data_dir)
    return _run_demand_stream(
        inputs, demand.for_new_readings(demand.update_gold)
    ).gold.read()


STREAM_GOLD_FEATURES_SQL = layers.GOLD_FEATURES_SQL


def stream_shock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit spike and drop alerts as demand arrives, and correct them for late-arriving data."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _run_demand_stream(
        inputs, demand.for_new_readings(demand.update_shock_alerts)
    )
    return warehouse.table(specs.SHOCK_ALERTS).read()


STREAM_SHOCK_ALERTS_SQL = f"SELECT * EXCLUDE (is_shock_label) FROM ({SHOCKS_SQL})"


def stream_store_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each store's demand over sliding seven-day windows."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _run_demand_stream(
        inputs, demand.for_new_readings(demand.update_store_windows)
    )
    return warehouse.table(specs.STORE_WINDOWS).read()


STREAM_STORE_DEMAND_WINDOWS_SQL = f"""
    SELECT store_id, window_start, window_start + 6 AS window_end, count(*) AS n_rows,
           sum(demand) AS total_demand, max(demand) AS max_demand
    FROM (SELECT *, date - unnest(range(7))::INT AS window_start FROM ({layers.READINGS_SQL}))
    GROUP BY store_id, window_start"""


def stream_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the latest features and next-day forecast for each series."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _run_demand_stream(
        inputs, demand.update_latest_forecasts(inputs.serving_model())
    )
    return warehouse.table(specs.LATEST_FORECASTS).read().drop("recent")


LAST_GOLD_ROWS_SQL = f"""
    SELECT * EXCLUDE (target_next_day, is_shock_label) FROM ({layers.GOLD_FEATURES_SQL})
    WHERE target_next_day IS NULL"""

STREAM_LATEST_FORECASTS_SQL = f"""
    SELECT latest.*, if(latest.lag_7 IS NULL, NULL, y_hat) AS y_hat
    FROM ({LAST_GOLD_ROWS_SQL}) latest
    LEFT JOIN ({forecast_sql(LAST_GOLD_ROWS_SQL)}) USING (store_id, item_id)"""


def _run_request_stream(inputs: QueryInputs) -> Warehouse:
    model = inputs.serving_model()
    warehouse = inputs.warehouse(partitioned=True)
    requests.serve_requests(
        warehouse, inputs.stream("predict_requests"), model
    ).awaitTermination()
    return warehouse


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving model once and score requests in real time as they arrive."""
    responses_table = _run_request_stream(QueryInputs(spark, data_dir)).table(
        specs.RESPONSES
    )
    return responses_table.read().drop("response", "session_no")


REQUEST_TIMES_SQL = "SELECT DISTINCT request_id, received_at FROM predict_requests"

STREAM_SCORE_REQUESTS_SQL = f"""
    FROM ({REQUEST_TIMES_SQL}) JOIN ({SCORE_REQUESTS_SQL}) USING (request_id)"""


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for real-time scoring: traffic, rejected requests and alerts."""
    warehouse = _run_request_stream(QueryInputs(spark, data_dir))
    requests.monitor_requests(warehouse).awaitTermination()
    return warehouse.table(specs.HOURLY_REQUESTS).read()


STREAM_REQUEST_MONITOR_SQL = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
           count(*) AS n_requests, count(*) - count(y_hat) AS n_refused,
           count(*) FILTER (is_shock_pred = 1) AS n_alerts,
           avg(y_hat) AS avg_y_hat, max(shock_score) AS max_shock_score
    FROM ({REQUEST_TIMES_SQL}) LEFT JOIN ({SCORE_REQUESTS_SQL}) USING (request_id)
    GROUP BY hour_start"""


def stream_join_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join real-time forecasts to the actuals reported within the following 48 hours."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = _run_request_stream(inputs)
    requests.match_actuals(
        warehouse, inputs.stream("request_actuals")
    ).awaitTermination()
    return warehouse.table(specs.FORECAST_MATCHES).read()


STREAM_JOIN_ACTUALS_SQL = f"""
    SELECT DISTINCT request_id, received_at, observed_at, actual, y_hat,
           abs(actual - y_hat) AS abs_error
    FROM ({STREAM_SCORE_REQUESTS_SQL}) JOIN ({USABLE_REPORTS_SQL}) USING (request_id)
    WHERE observed_at BETWEEN received_at AND received_at + INTERVAL 48 HOUR"""
