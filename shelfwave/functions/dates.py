"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    explode,
    floor,
    get,
    lit,
    month,
    sequence,
    unix_seconds,
    weekofyear,
)

_DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
_SECONDS_PER_DAY = 24 * 60 * 60


def calendar_features(date: Column | str) -> dict[str, Column]:
    """Return the day of week (1 is Sunday), ISO week and month, keyed by column name."""
    return {
        "dow": dayofweek(date),
        "weekofyear": weekofyear(date),
        "month": month(date),
    }


def day_name(dow: Column) -> Column:
    """Return the English name for a day of week from 1 (Sunday) to 7."""
    return get(lit(_DAY_NAMES), dow - 1)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(instant) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(start_date, end_date))
