"""Streaming jobs for real-time scoring, hourly monitoring and joining forecasts to actuals."""

import datetime as dt
import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, explode, lit, make_interval
from pyspark.sql.streaming import StreamingQuery

from shelfwave.frames import prefilter_by_key_hash
from shelfwave.models.serving import ServingModel
from shelfwave.operators.requests import (
    aggregate_hourly_traffic,
    join_responses_to_actuals,
    filter_valid_actuals,
)
from shelfwave.plans.scoring import process_requests
from shelfwave.sources import specs
from shelfwave.sources.folders import materialize
from shelfwave.sources.tables import Table
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming.batches import start_foreach_batch

_ACTUALS_COLUMNS = ["request_id", "observed_at", "actual"]


def serve_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    model: ServingModel,
    every: str | None = None,
    loaded_at: dt.datetime | None = None,
) -> StreamingQuery:
    """Score or reject each request exactly once, even with late or duplicate delivery.

    Each call starts a new session, which uses the same model until it stops and tags responses
    with its session number. ``model_loads`` records the model and ``loaded_at`` (default: now).
    """
    model_loads_table = warehouse.table(specs.MODEL_LOADS)
    model_loads_table.append(
        model_loads_table.read().agg(
            (coalesce(F.max("session_no"), lit(0)) + 1).alias("session_no"),
            lit(model.name).alias("model_name"),
            lit(model.version).alias("model_version"),
            lit(loaded_at or dt.datetime.now(dt.UTC)).alias("loaded_at"),
        )
    )
    session_no = get_latest_session(warehouse).session_no

    def process_batch(batch_df: DataFrame, _: int) -> None:
        process_requests(warehouse, batch_df, model, session_no)

    return start_foreach_batch(requests_df, warehouse, "requests", process_batch, every)


def get_latest_session(warehouse: Warehouse) -> Row | None:
    """Return the model and load time of the latest ``serve_requests`` session, if any.

    This model may differ from the version that currently has the Champion alias.
    """
    return warehouse.table(specs.MODEL_LOADS).read().orderBy(desc("session_no")).first()


def monitor_requests(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Maintain hourly request metrics from the tables written by ``serve_requests``.

    Those tables are already deduplicated, so the streaming state is only one row per hour.
    """
    hourly_df = aggregate_hourly_traffic(
        warehouse.table(specs.RESPONSES).read_stream(),
        warehouse.table(specs.REJECTED_REQUESTS).read_stream(),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(specs.HOURLY_REQUESTS).upsert(
            materialize(batch_df), ["hour_start"]
        )

    return start_foreach_batch(
        hourly_df,
        warehouse,
        "request_monitor",
        process_batch,
        every,
        output_mode="update",
    )


def match_actuals(
    warehouse: Warehouse,
    actuals_df: DataFrame,
    within_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Join the responses from ``serve_requests`` to a stream of actual demand.

    Either side can arrive first, with unbounded delay. Both are persisted, and each micro-batch
    looks for matches in the daily partitions around its event times.
    """
    responses_table = warehouse.table(specs.RESPONSES)
    actuals_table = warehouse.table(specs.REPORTED_ACTUALS)
    responses_df = responses_table.read_stream().select("request_id", "received_at")
    events_df = responses_df.unionByName(
        filter_valid_actuals(actuals_df), allowMissingColumns=True
    )

    within_days = math.ceil(within_hours / 24)
    event_time = coalesce("received_at", "observed_at")
    lookup_times = [
        event_time + make_interval(hours=lit(24 * n))
        for n in range(-within_days, within_days + 1)
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        actuals_table.insert_missing(
            incoming_df.select(*_ACTUALS_COLUMNS).dropna(), _ACTUALS_COLUMNS
        )

        def read_candidates(table: Table, time_column: str) -> DataFrame:
            lookup_times_df = incoming_df.select(
                explode(array(*lookup_times)).alias(time_column)
            )
            return prefilter_by_key_hash(
                table.read_overlapping(lookup_times_df), incoming_df, ["request_id"]
            )

        join_inputs = read_candidates(responses_table, "received_at"), read_candidates(
            actuals_table, "observed_at"
        )
        matches_df = materialize(join_responses_to_actuals(*join_inputs, within_hours))
        warehouse.table(specs.FORECAST_MATCHES).insert_missing(
            matches_df, _ACTUALS_COLUMNS
        )

    return start_foreach_batch(
        events_df, warehouse, "forecast_matches", process_batch, every
    )
