"""Incremental updates to the tables downstream of the bronze stream.

A single query cleans each micro-batch once and passes the readings to any number of updates::

    start_demand_stream(warehouse, bronze, [for_new_readings(update_gold, update_shock_alerts)])

Each update produces the same result whether or not the readings are already in silver.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_sub, inline, lit
from pyspark.sql.streaming import StreamingQuery

from shelfwave.columns import READING_COLUMNS, SERIES_KEYS, SERIES_SORT_COLUMNS
from shelfwave.frames import prefilter_by_key_hash
from shelfwave.functions.dates import explode_date_range
from shelfwave.models.serving import ServingModel
from shelfwave.operators.cleaning import clean_readings, with_row_hash
from shelfwave.operators.features import (
    compute_feature_changes,
    compute_latest_features,
    get_latest_readings,
)
from shelfwave.operators.reports import WINDOW_DAYS, compute_store_demand_windows
from shelfwave.operators.shocks import is_shock, prior_window_shocks
from shelfwave.operators.slicing import repartition_by_row_count, get_rows_per_task
from shelfwave.plans.history import history_around, note_series_starts
from shelfwave.sources import specs
from shelfwave.sources.folders import SMALL_FILE_OPTIONS, materialize
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming.batches import start_foreach_batch

BatchUpdate = Callable[[Warehouse, DataFrame], None]


def start_demand_stream(
    warehouse: Warehouse,
    bronze: DataFrame,
    updates: Sequence[BatchUpdate],
    name: str = "demand",
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``updates``, in order, to the cleaned, deduplicated readings of each micro-batch.

    The checkpoint is stored under ``name``. To backfill a table, run its update alone under a new
    name, which reads bronze from the beginning.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        readings = _stage_readings(
            clean_readings(batch_df, by_series=True).select(*READING_COLUMNS)
        )
        for update in updates:
            update(warehouse, readings)

    return start_foreach_batch(
        bronze.select(*READING_COLUMNS), warehouse, name, process_batch, every
    )


def for_new_readings(*updates: BatchUpdate) -> BatchUpdate:
    """Return an update that runs ``updates`` on readings not yet in silver, then appends them.

    Redelivered rows cost only one lookup. Readings count as new until silver is written, so an
    interrupted batch is reprocessed on retry.
    """

    def apply_updates(warehouse: Warehouse, readings: DataFrame) -> None:
        new_df = _filter_new_readings(warehouse, readings)
        if new_df.isEmpty():
            return
        for update in updates:
            update(warehouse, new_df)
        _append_to_silver(warehouse, new_df)

    return apply_updates


def update_silver(warehouse: Warehouse, readings: DataFrame) -> None:
    """Append the readings that are not yet in silver."""
    _append_to_silver(warehouse, _filter_new_readings(warehouse, readings))


def _stage_readings(readings: DataFrame) -> DataFrame:
    """Materialize ``readings`` for reuse, in small files so a backlog spreads over many tasks.

    Sorting by series improves compression, both in these files and in downstream shuffles.
    """
    return materialize(
        readings.sortWithinPartitions(*SERIES_KEYS, *SERIES_SORT_COLUMNS),
        **SMALL_FILE_OPTIONS
    )


def _filter_new_readings(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    new_df = warehouse.silver.missing(readings, READING_COLUMNS)
    return readings if new_df is readings else _stage_readings(new_df)


def _append_to_silver(warehouse: Warehouse, new_df: DataFrame) -> None:
    note_series_starts(warehouse, new_df)
    is_backlog = new_df.count() > get_rows_per_task(warehouse.spark)
    warehouse.silver.append(new_df, in_bulk=is_backlog, complete=with_row_hash)


def update_gold(warehouse: Warehouse, readings: DataFrame) -> None:
    """Recompute and upsert features for the readings and the neighbouring rows they affect."""
    changes_df = compute_feature_changes(history_around(warehouse, readings), readings)
    # An upsert into an empty table evaluates the changes only once, so skip materializing them.
    warehouse.gold.upsert(
        materialize(changes_df) if warehouse.gold.has_files() else changes_df,
        READING_COLUMNS,
    )


def update_shock_alerts(warehouse: Warehouse, readings: DataFrame) -> None:
    """Recompute shock alerts for the readings and for rows whose baseline includes them.

    A late reading changes the baseline of subsequent rows, so alerts can be inserted, updated or
    deleted.
    """
    incoming_df = readings.withColumn("follows_change", lit(True))
    history_df = history_around(warehouse, readings).unionByName(incoming_df)
    alerts_df = prior_window_shocks(history_df).where(
        col("follows_change") & is_shock()
    )
    table = warehouse.table(specs.SHOCK_ALERTS)
    table.upsert(
        alerts_df, READING_COLUMNS, replacing=history_df.where("follows_change")
    )


def update_store_windows(warehouse: Warehouse, readings: DataFrame) -> None:
    """Re-aggregate the sliding windows that contain the readings, using only the days they cover."""
    window_keys = ["store_id", "window_start"]
    store_day_keys = ["store_id", "date"]
    offset_days = WINDOW_DAYS - 1
    window_starts = explode_date_range(
        date_sub("date", offset_days), col("date")
    ).alias("window_start")
    store_days_df = readings.select(*store_day_keys).distinct()
    affected_df = materialize(
        store_days_df.select("store_id", window_starts).distinct()
    )

    window_dates = explode_date_range(
        col("window_start"), date_add("window_start", offset_days)
    ).alias("date")
    days_df = affected_df.select("store_id", window_dates).distinct()
    existing_df = prefilter_by_key_hash(
        warehouse.silver.read_overlapping(days_df), days_df, store_day_keys
    ).select(*READING_COLUMNS)
    combined_df = repartition_by_row_count(
        existing_df.unionByName(readings),
        READING_COLUMNS,
        existing_df.count() + readings.count(),
    )
    windows_df = compute_store_demand_windows(combined_df.distinct())
    table = warehouse.table(specs.STORE_WINDOWS)
    table.upsert(
        windows_df.join(affected_df, window_keys, "left_semi"),
        window_keys,
        replacing=affected_df,
    )


def update_latest_forecasts(model: ServingModel) -> BatchUpdate:
    """Return an update that maintains each series' latest features and ``model`` forecast.

    Each row stores the last eight readings of its series, so there is no need to read silver.
    """

    def update(warehouse: Warehouse, readings: DataFrame) -> None:
        incoming_df = materialize(get_latest_readings(readings))

        def merge_forecasts(existing_df: DataFrame) -> DataFrame:
            history_df = existing_df.join(incoming_df, SERIES_KEYS, "left_semi").select(
                *SERIES_KEYS, inline("recent")
            )
            features_df = compute_latest_features(
                incoming_df.unionByName(history_df).distinct()
            )
            return existing_df.join(incoming_df, SERIES_KEYS, "left_anti").unionByName(
                features_df.withColumn("y_hat", model.forecast())
            )

        warehouse.table(specs.LATEST_FORECASTS).merge(incoming_df, merge_forecasts)

    return update
