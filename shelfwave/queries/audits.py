"""Data quality queries: layer row counts and invalid, duplicate, missing or late records."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.operators import quality, reports
from shelfwave.plans import etl
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import (
    GOLD_FEATURES_SQL,
    READINGS_SQL,
    VALID_ROWS_SQL,
    typed_rows_sql,
)
from shelfwave.sources import specs


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four layers."""
    inputs = QueryInputs(spark, data_dir)
    return reports.layer_row_counts(
        {
            specs.BRONZE.name: inputs.bronze(),
            specs.SILVER.name: inputs.silver(),
            specs.GOLD.name: inputs.gold(),
            specs.PREDICTIONS.name: inputs.predictions(),
        }
    )


LAYER_ROW_COUNTS_SQL = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count FROM demand_raw
    UNION ALL SELECT 'silver', count(*) FROM ({READINGS_SQL})
    UNION ALL SELECT 'gold_features', count(*) FROM ({GOLD_FEATURES_SQL})
    UNION ALL SELECT 'gold_predictions', count(*) FROM prediction_log
    ORDER BY layer"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows with their reason and source, so they can be fixed upstream."""
    warehouse = QueryInputs(spark, data_dir).warehouse(reading=[specs.BRONZE])
    etl.rebuild_quarantine(warehouse)
    return warehouse.table(specs.QUARANTINE).read()


QUARANTINE_BAD_ROWS_SQL = f"""
    SELECT unnest(raw), reason FROM (
        SELECT raw, CASE WHEN store_id IS NULL THEN 'missing_store'
                         WHEN item_id IS NULL THEN 'missing_item'
                         WHEN date IS NULL THEN 'bad_date'
                         WHEN demand IS NULL THEN 'bad_demand'
                         WHEN demand < 0 THEN 'negative_demand' END AS reason
        FROM ({typed_rows_sql("SELECT *, demand_raw AS raw FROM demand_raw")}))
    WHERE reason IS NOT NULL"""


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, new and duplicate rows in each source file."""
    return quality.source_file_audit(QueryInputs(spark, data_dir).bronze())


SOURCE_FILE_AUDIT_SQL = f"""
    WITH deliveries AS (
        SELECT *, row_number() OVER (PARTITION BY date, store_id, item_id, demand
                                     ORDER BY ingested_at, source_file) AS delivery_no
        FROM ({VALID_ROWS_SQL})),
    valid AS (
        SELECT source_file, count(*) AS n_valid, count(*) FILTER (delivery_no = 1) AS n_first,
               min(date) AS first_date, max(date) AS last_date
        FROM deliveries GROUP BY source_file),
    files AS (
        SELECT source_file, count(DISTINCT ingested_at) AS n_loads, count(*) AS n_rows
        FROM demand_raw GROUP BY source_file)
    SELECT files.*, n_rows - coalesce(n_valid, 0) AS n_rejected, coalesce(n_first, 0) AS n_new,
           coalesce(n_valid - n_first, 0) AS n_repeated, first_date, last_date
    FROM files LEFT JOIN valid USING (source_file)"""


def conflicting_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series-days that have more than one distinct demand value."""
    return quality.conflicting_day_values(QueryInputs(spark, data_dir).bronze())


CONFLICTING_DAY_VALUES_SQL = f"""
    SELECT date, store_id, item_id, count(DISTINCT demand) AS n_values, count(*) AS n_deliveries,
           min(demand) AS min_demand, max(demand) AS max_demand,
           min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM ({VALID_ROWS_SQL}) GROUP BY ALL HAVING n_values > 1"""


def store_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily coverage of active items, to distinguish outages from demand drops."""
    return quality.store_feed_coverage(
        QueryInputs(spark, data_dir).silver(by_series=True)
    )


ACTIVE_DAYS_SQL = f"""
    WITH readings AS ({READINGS_SQL}),
    active AS (
        SELECT store_id, item_id,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM readings GROUP BY store_id, item_id)
    SELECT date, store_id, item_id, avg(demand) AS demand, count(demand) AS n_values
    FROM active LEFT JOIN readings USING (date, store_id, item_id) GROUP BY ALL"""

STORE_FEED_COVERAGE_SQL = f"""
    SELECT store_id, date, count(*) AS n_active, count(demand) AS n_reported,
           n_reported / n_active AS coverage
    FROM ({ACTIVE_DAYS_SQL}) GROUP BY store_id, date"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each store's ingestion delay in days."""
    return quality.late_arrival_profile(QueryInputs(spark, data_dir).bronze())


LATE_ARRIVAL_PROFILE_SQL = f"""
    SELECT store_id, count(*) AS n_days, count(*) FILTER (delay > 1) AS n_late,
           avg(delay) AS avg_delay,
           list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
           max(delay) AS max_delay
    FROM (SELECT store_id, ((min(ingested_at) AT TIME ZONE 'UTC')::DATE - date)::INT AS delay
          FROM ({VALID_ROWS_SQL}) GROUP BY date, store_id, item_id)
    GROUP BY store_id"""
