"""Helpers for building small test DataFrames."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = "date date, store_id string, item_id string, demand double"
DEFAULT_START_DATE = dt.date(2014, 1, 1)


def make_series(
    values, item: str = "I1", store: str = "S1", first_day: dt.date = DEFAULT_START_DATE
) -> list:
    """Build one row per day starting at `first_day`, skipping days whose value is None."""
    return [
        (first_day + dt.timedelta(days=day_offset), store, item, float(value))
        for day_offset, value in enumerate(values)
        if value is not None
    ]


def make_readings_df(spark: SparkSession, *row_lists: list) -> DataFrame:
    return spark.createDataFrame(
        [row for rows in row_lists for row in rows], READINGS_SCHEMA
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]
