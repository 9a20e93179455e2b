"""Streaming output is independent of arrival order, micro-batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfwave.columns import READING_COLUMNS
from shelfwave.queries import streams
from shelfwave.sources import specs
from shelfwave.sources.datasets import DataFolder
from shelfwave.streaming import demand, ingest, requests
from tests.awkward_data import (
    SCHEMAS,
    make_edge_case_tables,
    day,
    timestamp_at,
    make_request_body,
    write_rows,
)
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_while_writing
from tests.rows import column

TABLES = make_edge_case_tables()
SILVER_DOWNSTREAM_UPDATES = [
    demand.update_store_windows,
    demand.update_shock_alerts,
    demand.update_gold,
]


class StreamingSourceFolder(DataFolder):
    """A streaming source directory that tests populate one file at a time."""

    def deliver(self, table: str, rows: list[tuple]) -> None:
        folder = Path(self.path(table))
        folder.mkdir(exist_ok=True)
        # The file source ignores hidden files, so streams never read a partially written one.
        write_rows(folder / ".incoming", SCHEMAS[table], rows)
        (folder / ".incoming").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def inbox(spark, tmp_path) -> StreamingSourceFolder:
    return StreamingSourceFolder(spark, str(tmp_path))


def process_all_available(*queries) -> None:
    for query in queries:
        # The first call may return based on a directory listing that predates the latest file.
        query.processAllAvailable()
        query.processAllAvailable()


def test_files_are_ingested_exactly_once(inbox, warehouse, awkward_dir):
    def run_stream():
        ingest.ingest_files(warehouse, inbox.stream("demand_files")).awaitTermination()

    files = TABLES["demand_files"]
    inbox.deliver("demand_files", files[:4])
    run_stream()
    inbox.deliver("demand_files", files[3:])
    with crash_while_writing(specs.BRONZE, after_rows=5):
        run_stream()
    run_stream()
    ingested_df = warehouse.bronze.read().where(col("ingested_at").isNotNull())
    expected = run_sql(streams.STREAM_INGEST_FILES_SQL, awkward_dir)
    assert_same_rows(ingested_df.select(*READING_COLUMNS, "source_file"), expected)
    assert "promo flag" in ingested_df.columns


def test_downstream_tables_match_sql_after_late_data_and_crash(
    inbox, warehouse, awkward, awkward_dir
):
    updates = [
        demand.update_latest_forecasts(awkward.serving_model()),
        demand.for_new_readings(*SILVER_DOWNSTREAM_UPDATES),
    ]

    def run_stream():
        demand.start_demand_stream(
            warehouse, inbox.stream("demand_raw"), updates
        ).awaitTermination()

    # Send historical rows, then recent rows with some duplicates, then late rows from any date.
    late_rows = TABLES["demand_raw"][:25]
    rows = TABLES["demand_raw"][25:]
    historical_rows = [row for row in rows if (row[0] or "") < str(day(240))]
    inbox.deliver("demand_raw", historical_rows)
    run_stream()
    inbox.deliver(
        "demand_raw",
        [row for row in rows if row not in historical_rows] + historical_rows[:3],
    )
    with crash_while_writing(specs.STORE_WINDOWS, after_rows=5):
        run_stream()
    inbox.deliver("demand_raw", late_rows)
    run_stream()

    for spec, sql in [
        (specs.SILVER, streams.STREAM_CLEAN_DEDUP_SQL),
        (specs.GOLD, streams.STREAM_GOLD_FEATURES_SQL),
        (specs.SHOCK_ALERTS, streams.STREAM_SHOCK_ALERTS_SQL),
        (specs.STORE_WINDOWS, streams.STREAM_STORE_DEMAND_WINDOWS_SQL),
        (specs.LATEST_FORECASTS, streams.STREAM_LATEST_FORECASTS_SQL),
    ]:
        assert_same_rows(
            warehouse.table(spec).read().drop("recent"), run_sql(sql, awkward_dir)
        )


def test_all_updates_handle_min_and_max_dates(inbox, warehouse, awkward):
    updates = [demand.update_silver, *SILVER_DOWNSTREAM_UPDATES]
    updates.append(demand.update_latest_forecasts(awkward.serving_model()))
    for value in ("1", "2"):
        boundary_rows = [
            (date, "S", "I", value, timestamp_at(0), "f")
            for date in ("0001-01-01", "9999-12-31")
        ]
        inbox.deliver("demand_raw", boundary_rows)
        demand.start_demand_stream(
            warehouse, inbox.stream("demand_raw"), updates
        ).awaitTermination()

    windows_df = warehouse.table(specs.STORE_WINDOWS).read().orderBy("window_start")
    assert windows_df.select(
        col("window_start").cast("string"), "total_demand"
    ).collect() == [
        *((f"0000-12-{n}", 3.0) for n in range(26, 32)),
        ("0001-01-01", 3.0),
        *((f"9999-12-{n}", 3.0) for n in range(25, 32)),
    ]
    assert column(warehouse.gold.read(), "lag_1", "date", "demand") == [None, 1, 2, 1]
    assert column(warehouse.table(specs.LATEST_FORECASTS).read(), "rolling_mean_7") == [
        1.5
    ]


def test_late_row_retracts_alert_in_running_stream(inbox, warehouse):
    def write_readings(demand_by_day: dict[int, int]):
        rows = [
            (str(day(n)), "S", "I", str(v), timestamp_at(99), "f")
            for n, v in demand_by_day.items()
        ]
        inbox.deliver("demand_raw", rows)

    def get_alert_dates():
        process_all_available(query)
        return column(warehouse.table(specs.SHOCK_ALERTS).read(), "date")

    write_readings({n: 10 + n % 3 for n in (0, 1, 2, 4, 5, 6, 7)} | {70: 30})
    updates = [demand.update_silver, demand.update_shock_alerts]
    query = demand.start_demand_stream(
        warehouse, inbox.stream("demand_raw"), updates, every="1 second"
    )
    try:
        assert get_alert_dates() == [day(70)]
        write_readings({3: 40})
        assert get_alert_dates() == []
    finally:
        query.stop()


def test_requests_are_scored_counted_and_joined_exactly_once(
    inbox, warehouse, awkward, awkward_dir
):
    model = awkward.serving_model()

    def run_streams():
        requests_df = inbox.stream("predict_requests")
        actuals_df = inbox.stream("request_actuals")
        requests.serve_requests(warehouse, requests_df, model).awaitTermination()
        requests.monitor_requests(warehouse).awaitTermination()
        requests.match_actuals(warehouse, actuals_df).awaitTermination()

    inbox.deliver("predict_requests", TABLES["predict_requests"][:100])
    inbox.deliver("request_actuals", TABLES["request_actuals"][:250])
    run_streams()
    inbox.deliver("predict_requests", TABLES["predict_requests"][80:])
    inbox.deliver("request_actuals", TABLES["request_actuals"][230:])
    for table in (specs.RESPONSES, specs.HOURLY_REQUESTS, specs.FORECAST_MATCHES):
        with crash_while_writing(table, after_rows=4):
            run_streams()
    run_streams()

    for spec, sql in [
        (specs.RESPONSES, streams.STREAM_SCORE_REQUESTS_SQL),
        (specs.HOURLY_REQUESTS, streams.STREAM_REQUEST_MONITOR_SQL),
        (specs.FORECAST_MATCHES, streams.STREAM_JOIN_ACTUALS_SQL),
    ]:
        stored_df = warehouse.table(spec).read().drop("response", "session_no")
        assert_same_rows(stored_df, run_sql(sql, awkward_dir))


def test_request_streams_run_concurrently_from_empty_sources(inbox, warehouse, awkward):
    inbox.deliver("predict_requests", [])
    inbox.deliver("request_actuals", [])
    requests_df = inbox.stream("predict_requests")
    actuals_df = inbox.stream("request_actuals")
    queries = [
        requests.serve_requests(
            warehouse, requests_df, awkward.serving_model(), every="1 second"
        ),
        requests.monitor_requests(warehouse, every="1 second"),
        requests.match_actuals(warehouse, actuals_df, every="1 second"),
    ]
    try:
        process_all_available(*queries)
        inbox.deliver("request_actuals", [(1, timestamp_at(2), 5.0)])
        inbox.deliver(
            "predict_requests",
            [(1, timestamp_at(0), make_request_body()), (2, timestamp_at(0), None)],
        )
        process_all_available(*queries)
    finally:
        for query in queries:
            query.stop()

    (hourly_stats,) = warehouse.table(specs.HOURLY_REQUESTS).read().collect()
    assert (hourly_stats.n_requests, hourly_stats.n_refused) == (2, 1)
    assert column(warehouse.table(specs.FORECAST_MATCHES).read(), "actual") == [5.0]
