"""Schemas and partitioning specs for the warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, trunc

from shelfwave.columns import (
    FEATURES,
    MODEL_COLUMNS,
    NODE_COLUMNS,
    PREDICTION_COLUMNS,
    LINEAGE_COLUMNS,
    READING_COLUMNS,
    RESPONSE_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    TARGET,
)
from shelfwave.functions.dates import utc_day

# Maps each stored column name to its (data type, description).
COLUMNS = {
    "date": ("date", "Calendar day of the demand"),
    "store_id": ("string", "Store that sold the item"),
    "item_id": ("string", "Item that was sold"),
    "demand": ("double", "Units or weight sold"),
    "ingested_at": ("timestamp", "When the row was loaded"),
    "source_file": ("string", "File that delivered the row"),
    "row_hash": ("string", "SHA-256 fingerprint of store, item, day and demand"),
    "reason": ("string", "First cleaning rule that the row breaks"),
    "delivered_at": ("timestamp", "When the value was delivered"),
    "lag_1": ("double", "Demand one row earlier in the series"),
    "lag_7": ("double", "Demand seven rows earlier in the series"),
    "rolling_mean_7": ("double", "Mean of this row and up to six before it"),
    "rolling_std_7": ("double", "Sample deviation of this row and up to six before it"),
    "dow": ("int", "Weekday, from 1 for Sunday"),
    "weekofyear": ("int", "ISO week number"),
    "month": ("int", "Month, from 1 for January"),
    "target_next_day": (
        "double",
        "Demand one row later, which models learn to forecast",
    ),
    "is_shock_label": ("int", "1 if the row is three deviations from its rolling mean"),
    "prior_mean": ("double", "Mean of the seven preceding rows"),
    "prior_std": ("double", "Sample deviation of the seven preceding rows"),
    "abs_z_score": ("double", "Distance from the prior mean, in prior deviations"),
    "direction": ("string", "spike or drop"),
    "window_start": ("date", "First day of the window"),
    "window_end": ("date", "Last day of the window"),
    "n_rows": ("bigint", "Readings in the window"),
    "total_demand": ("double", "Sum of the readings in the window"),
    "max_demand": ("double", "Greatest reading in the window"),
    "recent": (
        "array<struct<date: date, demand: double>>",
        "Last eight readings of the series",
    ),
    "y_hat": ("double", "Forecast of the demand of the next day"),
    "shock_score": ("double", "Size of the surprise, in rolling deviations"),
    "is_shock_pred": ("int", "1 if the score raises an alert"),
    "model_name": ("string", "Name under which the model is registered"),
    "model_version": ("string", "Version that made the forecast"),
    "scored_at": ("timestamp", "When the scoring run started"),
    "n_logged": ("bigint", "How often the prediction was logged"),
    "day_kind": ("string", "missing, stock_out, shock or normal"),
    "repaired_demand": (
        "double",
        "Demand of a normal day, or an estimate from the nearest ones",
    ),
    "adjustment": ("double", "Repaired demand less the demand that was reported"),
    "n_scored": ("bigint", "Rows of the day that were scored again"),
    "old_score": ("double", "Greatest shock score of the day before it was restated"),
    "new_score": ("double", "Greatest shock score of the day after it was restated"),
    "alert_change": ("string", "raised, withdrawn, kept or none"),
    "restatement_id": (
        "string",
        "Identifies the new readings that caused a restatement",
    ),
    "session_no": ("int", "Counts the starts of real-time scoring, from 1"),
    "loaded_at": ("timestamp", "When the session loaded its model"),
    "request_id": ("bigint", "Identifies a forecast request"),
    "received_at": ("timestamp", "When the request came in"),
    "body": ("string", "The request as it was sent"),
    "errors": ("string", "Fields that are missing or wrong, separated by commas"),
    "response": ("string", "The answer as a JSON object"),
    "observed_at": ("timestamp", "When the actual demand was reported"),
    "actual": ("double", "Demand reported for the request"),
    "abs_error": ("double", "Distance between forecast and actual demand"),
    "hour_start": ("timestamp", "Start of the hour in which the requests came in"),
    "n_requests": ("bigint", "Requests in the hour"),
    "n_refused": ("bigint", "Requests that were refused"),
    "n_alerts": ("bigint", "Requests that raised an alert"),
    "avg_y_hat": ("double", "Mean forecast of the accepted requests"),
    "max_shock_score": ("double", "Greatest score of the accepted requests"),
    "run_id": ("string", "Identifies a training run"),
    "start_time": ("timestamp", "When training started"),
    "params": (
        "struct<model_type: string, features: string, n_estimators: int, max_depth: int,"
        " random_state: int>",
        "Settings of the run",
    ),
    "metrics": ("struct<mae: double, rmse: double>", "Errors on the validation rows"),
    "version": ("int", "Counts from 1 within a model name"),
    "alias": (
        "string",
        "Role given to the version; the newest row with an alias holds it",
    ),
    "promoted_at": ("timestamp", "When the version was registered or given its alias"),
    "tree_no": ("bigint", "Tree within the forest, from 0"),
    "node_no": ("bigint", "The root is 1; node n has the children 2n and 2n+1"),
    "feature": ("string", "Feature tested at the node, or leaf"),
    "threshold": ("double", "Values up to this go to child 2n"),
    "node_value": ("double", "Mean training label at the node"),
}


@dataclass(frozen=True)
class Partitioning:
    """A partition column that is derived on write and hidden on read."""

    column: str
    value: Callable[[], Column]
    kind: str = "date"


@dataclass(frozen=True)
class TableSpec:
    name: str
    comment: str
    columns: Sequence[str]
    required: Sequence[str] = ()
    partitioning: Partitioning | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def column_types(self) -> dict[str, str]:
        return {name: self.types.get(name) or COLUMNS[name][0] for name in self.columns}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.column_types.items())


def _partition_by_month(date_column: str) -> Partitioning:
    return Partitioning("partition_month", lambda: trunc(date_column, "month"))


def _partition_by_day(timestamp_column: str) -> Partitioning:
    return Partitioning("partition_day", lambda: utc_day(timestamp_column))


def _partition_by_series_hash(n_buckets: int) -> Partitioning:
    return Partitioning(
        "partition_bucket", lambda: pmod(F.hash(*SERIES_KEYS), n_buckets), "int"
    )


BRONZE = TableSpec(
    "bronze",
    "Every CSV record ever loaded, as unchecked text",
    [*READING_COLUMNS, *LINEAGE_COLUMNS],
    types={"date": "string", "demand": "string"},
    defaults={"ingested_at": "current_timestamp()"},
)
SILVER = TableSpec(
    "silver",
    "Valid, typed readings, each once",
    [*READING_COLUMNS, "row_hash"],
    required=READING_COLUMNS,
    partitioning=_partition_by_month("date"),
)
GOLD = TableSpec(
    "gold_features",
    "Clean readings with their model features, target and shock label",
    [*READING_COLUMNS, *FEATURES, TARGET, "is_shock_label"],
    required=SERIES_DAY_KEYS,
    partitioning=_partition_by_month("date"),
)
PREDICTIONS = TableSpec(
    "gold_predictions",
    "Forecasts and shock alerts of every scoring run",
    [*PREDICTION_COLUMNS, "scored_at"],
    required=SERIES_DAY_KEYS,
    partitioning=_partition_by_month("date"),
)
LAYERS = [BRONZE, SILVER, GOLD, PREDICTIONS]

QUARANTINE = TableSpec(
    "quarantine",
    "Bronze rows that cleaning drops",
    [*BRONZE.columns, "reason"],
    types=BRONZE.types,
)
WITHDRAWN_ROWS = TableSpec(
    "withdrawn_rows",
    "Bronze rows of loads that were taken back",
    BRONZE.columns,
    types=BRONZE.types,
)
SERIES_STARTS = TableSpec(
    "series_starts",
    "Days of which the earliest is no later than a series' first",
    SERIES_DAY_KEYS,
)
REPAIRED_HISTORY = TableSpec(
    "repaired_history",
    "Ordinary demand of every day, with estimates for shocks, stock-outs and gaps",
    [*READING_COLUMNS, "day_kind", "repaired_demand", "adjustment"],
    partitioning=_partition_by_month("date"),
)
ALERT_CHANGES = TableSpec(
    "alert_changes",
    "What scoring a day again did to its alert",
    [
        *SERIES_DAY_KEYS,
        "n_scored",
        "old_score",
        "new_score",
        "alert_change",
        "restatement_id",
    ],
)
LATEST_DEMAND = TableSpec(
    "latest_demand",
    "The most recently delivered value of each series and day",
    [*READING_COLUMNS, "delivered_at"],
    required=READING_COLUMNS,
    partitioning=_partition_by_month("date"),
)
COMPACT_PREDICTIONS = TableSpec(
    "compact_predictions",
    "The latest prediction of each model version for each series and day",
    [*PREDICTIONS.columns, "n_logged"],
    required=SERIES_DAY_KEYS,
    partitioning=_partition_by_month("date"),
)

SHOCK_ALERTS = TableSpec(
    "shock_alerts",
    "Readings that are spikes or drops against the seven before them",
    [*READING_COLUMNS, "prior_mean", "prior_std", "abs_z_score", "direction"],
    partitioning=_partition_by_month("date"),
)
STORE_WINDOWS = TableSpec(
    "store_windows",
    "Demand of each store over sliding seven-day windows",
    ["store_id", "window_start", "window_end", "n_rows", "total_demand", "max_demand"],
    partitioning=_partition_by_month("window_start"),
)
LATEST_FORECASTS = TableSpec(
    "latest_forecasts",
    "Current features and next-day forecast of each series",
    [*READING_COLUMNS, *FEATURES, "y_hat", "recent"],
    partitioning=_partition_by_series_hash(32),
)

RESPONSES = TableSpec(
    "responses",
    "Answers to forecast requests",
    ["request_id", "received_at", *RESPONSE_COLUMNS, "response", "session_no"],
    partitioning=_partition_by_day("received_at"),
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    "Forecast requests that were refused",
    ["request_id", "received_at", "body", "errors"],
    partitioning=_partition_by_day("received_at"),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    "Lines of request files that were refused or unreadable",
    [*REJECTED_REQUESTS.columns, "source_file"],
)
MODEL_LOADS = TableSpec(
    "model_loads",
    "The model that each session of real-time scoring loaded",
    ["session_no", *MODEL_COLUMNS, "loaded_at"],
)
HOURLY_REQUESTS = TableSpec(
    "hourly_requests",
    "Traffic, refusals and alerts of real-time scoring by the hour",
    [
        "hour_start",
        "n_requests",
        "n_refused",
        "n_alerts",
        "avg_y_hat",
        "max_shock_score",
    ],
)
REPORTED_ACTUALS = TableSpec(
    "reported_actuals",
    "Usable reports of the demand that followed a request",
    ["request_id", "observed_at", "actual"],
    partitioning=_partition_by_day("observed_at"),
)
FORECAST_MATCHES = TableSpec(
    "forecast_matches",
    "Answered requests beside the demand reported for them",
    ["request_id", "received_at", "observed_at", "actual", "y_hat", "abs_error"],
    partitioning=_partition_by_day("received_at"),
)

TRAINING_RUNS = TableSpec(
    "training_runs",
    "Settings and validation errors of every training run",
    ["run_id", "start_time", "params", "metrics"],
)
MODEL_REGISTRY = TableSpec(
    "model_registry",
    "Append-only log of model versions and alias moves",
    ["model_name", "version", "run_id", "alias", "promoted_at"],
)
FOREST_NODES = TableSpec(
    "forest_nodes", "The forest of each run, by node", ["run_id", *NODE_COLUMNS]
)
STORE_FOREST_NODES = TableSpec(
    "store_forest_nodes",
    "The forest of each store, by node",
    ["store_id", *NODE_COLUMNS],
)
