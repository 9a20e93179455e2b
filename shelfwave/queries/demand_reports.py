"""Descriptive reports on demand."""

from pyspark.sql import DataFrame, SparkSession

from shelfwave.operators import cleaning, reports
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import READINGS_SQL


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand by day of the week."""
    return reports.demand_by_weekday(QueryInputs(spark, data_dir).silver())


DEMAND_BY_WEEKDAY_SQL = f"""
    SELECT (dayofweek(date) + 1)::INT AS dow, dayname(date) AS day_name,
           avg(demand) AS avg_demand, count(*) AS row_count
    FROM ({READINGS_SQL}) GROUP BY ALL ORDER BY dow"""


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand by series and calendar month."""
    return reports.monthly_seasonality(QueryInputs(spark, data_dir).silver())


MONTHLY_SEASONALITY_SQL = f"""
    SELECT store_id, item_id, month(date)::INT AS month, avg(demand) AS avg_demand_by_month
    FROM ({READINGS_SQL}) GROUP BY ALL ORDER BY ALL"""


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation, mean and count of demand readings for each series."""
    return reports.compute_series_volatility(QueryInputs(spark, data_dir).silver())


SERIES_VOLATILITY_SQL = f"""
    SELECT store_id, item_id, stddev_samp(demand) AS demand_std, avg(demand) AS demand_avg,
           count(*) AS n_days
    FROM ({READINGS_SQL}) GROUP BY store_id, item_id"""


def most_volatile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 series by standard deviation of demand."""
    return reports.most_volatile_series(QueryInputs(spark, data_dir).silver())


MOST_VOLATILE_SERIES_SQL = f"""
    FROM ({SERIES_VOLATILITY_SQL})
    ORDER BY round(demand_std, 6) DESC NULLS LAST, store_id, item_id LIMIT 20"""


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each store's daily item demand."""
    return reports.approx_demand_quantiles(QueryInputs(spark, data_dir).silver())


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct series and items with sales per month, per year and overall."""
    return reports.approx_active_series(
        cleaning.filter_valid_rows(QueryInputs(spark, data_dir).bronze())
    )
