"""Parse, validate and deduplicate raw readings.

A row is valid if it has both ids, a valid date in yyyy-MM-dd format and a finite, non-negative
demand. Ids are compared exactly, without trimming or case folding.
"""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from shelfwave.columns import (
    READING_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_SORT_COLUMNS,
)
from shelfwave.frames import block_filter_pushdown
from shelfwave.functions.fingerprint import row_hash
from shelfwave.functions.parsing import parse_day, parse_number
from shelfwave.functions.scores import is_finite
from shelfwave.operators.slicing import estimate_group_sizes, repartition_by_row_count

_DAY_COLUMN_PATTERN = re.compile(r"d_(\d+)")


def cast_readings(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast ``date`` and ``demand`` to their types, with null for unparseable values."""
    date = parse_day(col("date"))
    demand = parse_number(col("demand"))
    return block_filter_pushdown(
        bronze.select(
            date.alias("date"), *SERIES_KEYS, demand.alias("demand"), *extra_cols
        )
    )


def rejection_reason(date_col: str = "date", demand_col: str = "demand") -> Column:
    """Return the first validation rule that a typed row fails, or null for a valid row."""
    return (
        when(isnull("store_id"), "missing_store")
        .when(isnull("item_id"), "missing_item")
        .when(isnull(date_col), "bad_date")
        .when(isnull(demand_col), "bad_demand")
        .when(col(demand_col) < 0, "negative_demand")
    )


def filter_valid_rows(bronze: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the valid rows with typed columns, including duplicates."""
    # Redundant with the validation rules, but only this form can be pushed down for data skipping.
    non_null_df = bronze.where(
        " AND ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)
    )
    valid_df = cast_readings(non_null_df, *extra_cols).where(
        rejection_reason().isNull()
    )
    # No nulls remain. The coalesce only marks the columns as non-nullable in the schema,
    # which saves table writers a null-check pass.
    placeholders = {
        "date": dt.date(1970, 1, 1),
        "store_id": "",
        "item_id": "",
        "demand": 0.0,
    }
    return valid_df.withColumns(
        {name: coalesce(name, lit(placeholders[name])) for name in READING_COLUMNS}
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and a rejection ``reason``."""
    typed_df = bronze.withColumns(
        {
            "typed date": parse_day(col("date")),
            "typed demand": parse_number(col("demand")),
        }
    )
    checked_df = typed_df.withColumn(
        "reason", rejection_reason("typed date", "typed demand")
    )
    return block_filter_pushdown(checked_df.drop("typed date", "typed demand")).dropna(
        subset="reason"
    )


def clean_readings(
    bronze: DataFrame, by_series: bool = False, for_windows: bool = True
) -> DataFrame:
    """Build the silver rows: valid, deduplicated readings with a row hash.

    5 and 5.00 are duplicates; two different values for the same day are both kept. Each task
    deduplicates locally before the shuffle, and hashes are computed after it.

    Use ``by_series`` for a full history. After two scans to estimate sizes, rows are
    repartitioned by series into partitions of bounded size that downstream windows reuse, unless
    a series is skewed. With ``for_windows=False``, only the first scan runs, reading just the ids.
    """
    valid_df = filter_valid_rows(bronze)
    if by_series:
        n_rows, skewed_groups = estimate_group_sizes(
            bronze.dropna(subset=SERIES_KEYS), SERIES_KEYS
        )
        if not skewed_groups:
            if for_windows:
                # Downstream windows use the same estimate, so the partition counts will match.
                n_rows, _ = estimate_group_sizes(
                    valid_df.distinct(), SERIES_KEYS, SERIES_SORT_COLUMNS
                )
            valid_df = repartition_by_row_count(valid_df, SERIES_KEYS, n_rows)
    return with_row_hash(valid_df.distinct())


def with_row_hash(readings: DataFrame) -> DataFrame:
    return readings.withColumn("row_hash", row_hash())


def get_latest_per_day(deliveries: DataFrame) -> DataFrame:
    """Return the latest record per series and day by ``delivered_at``, breaking ties by highest demand."""
    latest = F.max(struct("delivered_at", "demand")).alias("latest")
    latest_df = deliveries.groupBy(*SERIES_DAY_KEYS).agg(latest)
    return latest_df.select(*SERIES_DAY_KEYS, "latest.demand", "latest.delivered_at")


def aggregate_daily_demand(silver: DataFrame) -> DataFrame:
    """Aggregate to one row per series and day, with mean ``demand`` and reading count ``n_values``.

    Each series is then bounded by its number of days, so windows over it need no skew handling.
    """
    return silver.groupBy(*SERIES_DAY_KEYS).agg(
        avg("demand").alias("demand"), count("*").alias("n_values")
    )


def wide_to_long(wide_df: DataFrame, first_day: dt.date) -> DataFrame:
    """Unpivot the day columns ``d_1``, ``d_2``, ... into one row per non-null numeric value.

    ``d_1`` corresponds to ``first_day``. Rows are not validated or deduplicated.
    """
    dates_by_column = {
        name: first_day + dt.timedelta(days=int(match[1]) - 1)
        for name in wide_df.columns
        if (match := _DAY_COLUMN_PATTERN.fullmatch(name))
    }
    if not dates_by_column:
        raise ValueError("The sheet has no day columns d_1, d_2, ...")
    # One array keeps the plan small with years of day columns; unpivot adds a projection per column.
    demand_array = array(*(col(name).try_cast("double") for name in dates_by_column))
    return (
        wide_df.select(
            *SERIES_KEYS, posexplode(demand_array).alias("position", "demand")
        )
        .where(col("demand").isNotNull())
        .withColumn("date", get(lit(list(dates_by_column.values())), col("position")))
        .select(*READING_COLUMNS)
    )


def get_backfill_readings(backfill_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the distinct valid readings in the typed ``backfill_df`` for series-days missing from silver."""
    valid_df = backfill_df.where(rejection_reason().isNull() & is_finite("demand"))
    readings = (
        valid_df.withColumn("demand", F.abs("demand"))
        .select(*READING_COLUMNS)
        .distinct()
    )
    return with_row_hash(
        readings.join(
            silver.select(*SERIES_DAY_KEYS).distinct(), SERIES_DAY_KEYS, "anti"
        )
    )
