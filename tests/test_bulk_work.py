"""Check that full-history jobs minimise shuffled rows and columns and keep partition sizes bounded."""

import datetime as dt
import re
from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit, spark_partition_id

from shelfwave import frames
from shelfwave.columns import (
    READING_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_SORT_COLUMNS,
)
from shelfwave.models.trend import fit_trend
from shelfwave.operators import slicing
from shelfwave.operators.shocks import robust_shock_scores
from shelfwave.queries.catalog import QUERIES, get_equivalent_sql
from shelfwave.sources.folders import SMALL_FILE_OPTIONS, materialize
from shelfwave.sources.tables import Table
from shelfwave.streaming import demand
from tests.compare import assert_same_rows, assert_same_table, run_sql
from tests.rows import make_readings_df, make_series


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(slicing.TASK_ROWS_SETTING, "500")
    yield
    spark.conf.unset(slicing.TASK_ROWS_SETTING)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def writes(monkeypatch, plan_of) -> dict[str, list[str]]:
    """Capture the query plan of every insert, keyed by table name."""
    plans = defaultdict(list)
    original_insert = Table._insert

    def insert_spy(table, df, overwrite=None):
        plans[table.spec.name].append(plan_of(df))
        return original_insert(table, df, overwrite)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    return plans


@pytest.fixture
def check_in_small_tasks(spark, awkward_dir, small_tasks, monkeypatch):
    """Return a function that checks a query's results and partitioning.

    The query must match its equivalent SQL and repartition on the given keys with an explicit
    partition count, as row-count-based sizing does.
    """
    dataframe_cls = type(spark.range(0))
    repartition_keys = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, num_partitions_or_col, *keys):
        if isinstance(num_partitions_or_col, int):
            repartition_keys.append(list(keys))
        return original_repartition(df, num_partitions_or_col, *keys)

    def check_query(query_name: str, keys: list[str] = SERIES_KEYS) -> None:
        expected = run_sql(get_equivalent_sql(query_name), awkward_dir)
        assert_same_table(QUERIES[query_name](spark, awkward_dir), expected)
        assert keys in repartition_keys

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return check_query


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each Exchange node in a formatted query plan."""
    return re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)


def test_filtering_robust_scores_does_not_repeat_window_sort(spark, plan_of):
    shocks_df = robust_shock_scores(
        make_readings_df(spark, make_series([4, 6] * 14 + [50]))
    ).where("is_shock = 1")
    assert plan_of(shocks_df).count("sort_array") == 1
    assert [row.demand for row in shocks_df.collect()] == [50]


def test_partition_size_stays_bounded_as_row_count_grows(spark, small_tasks):
    for n_rows in (1_200, 12_000):
        repartitioned_df = slicing.repartition_by_row_count(
            spark.range(n_rows), ["id"], n_rows
        )
        partition_sizes = (
            repartitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        assert max(row["count"] for row in partition_sizes) <= 500


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_anti_join_keeps_rows_with_hash_collisions(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    # Spark's hash functions skip nulls, so the last two rows collide.
    df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 2), (None, 3), (3, None)], "a int, b int"
    )
    unmatched_df = frames.anti_join_by_keys(df, df.where("a IN (1, 3)"), ["a", "b"])
    assert_same_rows(unmatched_df, [(2, 2), (None, 3), (3, None)])


def test_upsert_rewrites_month_partitions_without_shuffle(spark, warehouse, writes):
    warehouse.silver.append(make_readings_df(spark, make_series(range(40))))
    warehouse.silver.upsert(make_readings_df(spark, make_series([7])), SERIES_DAY_KEYS)
    assert get_shuffle_columns(writes["silver"][-1]) == []
    assert_same_rows(
        warehouse.silver.read().select(*READING_COLUMNS),
        make_series([7, *range(1, 40)]),
    )


def test_store_feed_coverage_uses_bounded_partitions(check_in_small_tasks):
    check_in_small_tasks("store_feed_coverage")


def test_first_batch_is_written_to_gold_without_rematerializing(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        demand, "materialize", lambda _: pytest.fail("rows were staged")
    )
    demand.for_new_readings(demand.update_gold)(
        warehouse, make_readings_df(spark, make_series(range(9)))
    )
    assert (warehouse.silver.read().count(), warehouse.gold.read().count()) == (9, 9)


def test_calendar_features_use_bounded_partitions(check_in_small_tasks):
    check_in_small_tasks("calendar_day_features")


def test_stream_computes_row_hash_after_shuffle(spark, warehouse, writes):
    demand.update_silver(
        warehouse, materialize(make_readings_df(spark, make_series(range(40))))
    )
    (shuffle_columns,) = get_shuffle_columns(*writes["silver"])
    assert "row_hash" not in shuffle_columns
    assert warehouse.silver.read().where(length("row_hash") == 64).count() == 40


def test_store_demand_windows_use_bounded_partitions(check_in_small_tasks):
    check_in_small_tasks("stream_store_demand_windows", READING_COLUMNS)


def test_trend_fit_and_cleaning_share_one_repartition(
    spark, awkward, small_tasks, plan_of
):
    trends_df = QUERIES["fit_series_trend"](spark, awkward.folder)
    plan = plan_of(trends_df)
    assert len(get_shuffle_columns(plan)) == plan.count("REPARTITION_BY_NUM") == 1
    assert_same_rows(trends_df, fit_trend(awkward.silver()))


def test_store_wide_shock_days_use_bounded_partitions(check_in_small_tasks):
    check_in_small_tasks("store_wide_shock_days")


def test_backlog_is_written_to_silver_without_extra_shuffle(
    spark, warehouse, writes, small_tasks
):
    backlog_df = make_readings_df(
        spark, *(make_series([5] * 29 + [90], f"I{i}") for i in range(20))
    )
    demand.for_new_readings(demand.update_shock_alerts)(warehouse, backlog_df)
    assert get_shuffle_columns(*writes["silver"]) == []
    assert warehouse.silver.read().count() == 600


def test_replace_preserves_month_partitioning_without_shuffle(spark, warehouse, writes):
    warehouse.silver.replace(
        make_readings_df(spark, make_series(range(40))).withColumn("row_hash", lit(""))
    )
    assert get_shuffle_columns(*writes["silver"]) == []
    assert (
        warehouse.silver.read_overlapping(
            make_readings_df(spark, make_series([1]))
        ).count()
        == 31
    )


def test_shock_hit_rate_uses_bounded_partitions(check_in_small_tasks):
    check_in_small_tasks("shock_hit_rate", SERIES_DAY_KEYS)


def get_staged_file_stats(warehouse, bronze) -> list[tuple]:
    """Run the demand stream and return (compression codec, Arrow table) for each staged batch file."""
    staged_files = []

    def capture_staged_files(_, batch_df):
        for file in (
            pq.ParquetFile(urlparse(url).path) for url in batch_df.inputFiles()
        ):
            staged_files.append(
                (file.metadata.row_group(0).column(0).compression, file.read())
            )

    demand.start_demand_stream(
        warehouse, bronze, [capture_staged_files]
    ).awaitTermination()
    return staged_files


def test_stream_stages_full_batch_in_small_zstd_files(awkward, warehouse, monkeypatch):
    monkeypatch.setitem(SMALL_FILE_OPTIONS, "maxRecordsPerFile", 200)
    files = get_staged_file_stats(warehouse, awkward.stream("demand_raw"))
    assert all(codec == "ZSTD" and len(table) <= 200 for codec, table in files)
    assert sum(len(table) for _, table in files) == awkward.silver().count()


def test_stream_stages_batch_sorted_by_series(awkward, warehouse):
    sort_keys = [(name, "ascending") for name in [*SERIES_KEYS, *SERIES_SORT_COLUMNS]]
    files = get_staged_file_stats(warehouse, awkward.stream("demand_raw"))
    assert files and all(table == table.sort_by(sort_keys) for _, table in files)


def test_bloom_filter_prunes_rows_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(frames, "_SCREEN_WORDS", 32)
    candidates_df = frames.prefilter_by_bloom_filter(
        spark.range(10_000), spark.range(200), ["id"]
    )
    assert candidates_df.where("id < 200").count() == 200
    assert 200 < candidates_df.count() < 2_000


def test_missing_rows_are_detected_with_saturated_bloom_filter(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(frames, "_SCREEN_WORDS", 1)
    warehouse.silver.append(make_readings_df(spark, make_series(range(50))))
    incoming_df = make_readings_df(
        spark, make_series(range(20)), make_series(range(50), "other")
    )
    assert_same_rows(
        warehouse.silver.missing(incoming_df, READING_COLUMNS),
        make_series(range(50), "other"),
    )
