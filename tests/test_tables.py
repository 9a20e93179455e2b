import datetime as dt
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, input_file_name, lit, month, raise_error, when

from shelfwave import frames
from shelfwave.columns import READING_COLUMNS, SERIES_DAY_KEYS
from shelfwave.queries.layers import create_layer_tables
from shelfwave.sources import specs
from shelfwave.sources.folders import materialize, get_scratch_folder, scratch_scope
from shelfwave.sources.tables import MissingValuesError
from shelfwave.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.crashes import crash_while_writing
from tests.rows import make_readings_df, make_series

JANUARY_ROWS = make_series([1, 2, 3])
MARCH_ROWS = make_series([4, 5], first_day=dt.date(2014, 3, 1))


@pytest.fixture(params=[True, False], ids=["partitioned", "flat"])
def silver(spark, request):
    table = Warehouse.in_scratch(spark, partitioned=request.param).silver
    assert table.append(make_readings_df(spark, JANUARY_ROWS, MARCH_ROWS)) == 5
    return table


def read_stored_readings(table):
    return table.read().select(*READING_COLUMNS)


def test_create_layer_tables_preserves_existing_rows_and_schemas(
    spark, awkward, awkward_dir
):
    column_info = (
        create_layer_tables(spark, awkward_dir).orderBy("layer", "column_no").collect()
    )
    assert [tuple(row)[1:5] for row in column_info if row.layer == "silver"] == [
        ("date", 1, "date", True),
        ("store_id", 2, "string", True),
        ("item_id", 3, "string", True),
        ("demand", 4, "double", True),
        ("row_hash", 5, "string", False),
    ]
    assert (len(column_info), sum(row.is_required for row in column_info)) == (33, 10)
    assert {row.layer: row.row_count for row in column_info} == {
        "bronze": awkward.bronze().count(),
        "silver": 0,
        "gold_features": 0,
        "gold_predictions": awkward.predictions().count(),
    }


def test_bronze_ingested_at_defaults_to_load_time(spark, warehouse):
    spark.sql(f"INSERT INTO {warehouse.bronze.name} (demand) VALUES ('1')")
    warehouse.bronze.append(spark.range(1).select(lit("2").alias("demand")))
    assert warehouse.bronze.read().where("ingested_at IS NOT NULL").count() == 2


def test_rejected_batch_leaves_table_unchanged(spark, silver):
    batch_df = make_readings_df(spark, make_series([9]), [(None, "", None, 1.0)])
    write_fns = [
        silver.append,
        silver.replace,
        lambda df: silver.upsert(df, READING_COLUMNS),
    ]
    for write_fn in write_fns:
        with pytest.raises(MissingValuesError) as exc_info:
            write_fn(batch_df)
        assert exc_info.value.n_null == {
            "date": 1,
            "store_id": 0,
            "item_id": 1,
            "demand": 0,
        }
    assert_same_rows(read_stored_readings(silver), JANUARY_ROWS + MARCH_ROWS)


def test_replace_overwrites_rows_and_schema_and_preserves_comments(spark, silver):
    assert (
        silver.replace(make_readings_df(spark, MARCH_ROWS).withColumn("note", lit("x")))
        == 2
    )
    assert_same_rows(silver.read(), [(*row, "x") for row in MARCH_ROWS])
    assert spark.catalog.getTable(silver.name).description == specs.SILVER.comment
    assert spark.table(silver.name).schema["date"].metadata["comment"]


@pytest.mark.parametrize(
    "last_column", ["row_hash", "note"], ids=["same schema", "new schema"]
)
def test_failed_replace_preserves_existing_rows(spark, silver, last_column):
    failing_col = when(col("demand") < 30, "x").otherwise(
        raise_error("simulated failure")
    )
    with pytest.raises(Exception, match="simulated failure"):
        silver.replace(
            make_readings_df(spark, make_series(range(60))).withColumn(
                last_column, failing_col
            )
        )
    assert_same_rows(read_stored_readings(silver), JANUARY_ROWS + MARCH_ROWS)


def test_recovery_completes_interrupted_schema_change(spark, silver):
    with crash_while_writing(specs.SILVER, after_rows=1):
        silver.replace(make_readings_df(spark, MARCH_ROWS).withColumn("note", lit("x")))
    silver.finish_interrupted_writes()
    assert_same_rows(silver.read(), [(*row, "x") for row in MARCH_ROWS])


def test_replace_with_empty_dataframe_truncates_table(spark, silver):
    assert silver.replace(make_readings_df(spark, JANUARY_ROWS).where(lit(False))) == 0
    assert silver.read().count() == 0


def test_upsert_inserts_updates_and_deletes(spark, silver):
    updates = make_series([None, 20, None, 40])
    silver.upsert(
        make_readings_df(spark, updates),
        SERIES_DAY_KEYS,
        replacing=make_readings_df(spark, updates, MARCH_ROWS),
    )
    assert_same_rows(read_stored_readings(silver), make_series([1, 20, 3, 40]))


def test_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    def get_march_files():
        march_df = warehouse.silver.read().where(month("date") == 3)
        return set(march_df.select(input_file_name()).collect())

    warehouse.silver.append(make_readings_df(spark, JANUARY_ROWS, MARCH_ROWS))
    files_before = get_march_files()
    warehouse.silver.upsert(make_readings_df(spark, make_series([7])), SERIES_DAY_KEYS)
    assert get_march_files() == files_before


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_insert_missing_skips_existing_rows(
    spark, silver, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    assert (
        silver.insert_missing(
            make_readings_df(spark, make_series([1, 2, 3, 4])), READING_COLUMNS
        )
        == 1
    )
    assert_same_rows(
        read_stored_readings(silver), make_series([1, 2, 3, 4]) + MARCH_ROWS
    )


def test_retried_tasks_write_and_count_rows_exactly_once(spark, silver):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")

    new_rows = make_series(range(40), item="I2")
    new_df = make_readings_df(spark, new_rows)
    assert silver.append(new_df.mapInArrow(fail_first_attempt, new_df.schema)) == 40
    assert_same_rows(read_stored_readings(silver), JANUARY_ROWS + MARCH_ROWS + new_rows)


def test_retrying_interrupted_upsert_restores_unmatched_rows(spark, silver):
    with crash_while_writing(specs.SILVER, after_rows=1):
        silver.upsert(make_readings_df(spark, make_series([7])), SERIES_DAY_KEYS)
    assert read_stored_readings(silver).count() < 5
    silver.upsert(make_readings_df(spark, make_series([7])), SERIES_DAY_KEYS)
    assert_same_rows(read_stored_readings(silver), make_series([7, 2, 3]) + MARCH_ROWS)


def test_append_once_is_idempotent_and_keeps_duplicates_within_batch(spark, silver):
    batch = make_series([8], item="I2") * 3
    with crash_while_writing(specs.SILVER, after_rows=1):
        silver.append_once(make_readings_df(spark, batch), "load-1")
    for _ in range(2):
        silver.append_once(make_readings_df(spark, batch), "load-1")
    assert_same_rows(read_stored_readings(silver), JANUARY_ROWS + MARCH_ROWS + batch)


def test_tables_are_recovered_from_storage_without_catalog_entries(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    original = Warehouse(spark, root, "before_restart")
    original.silver.append(make_readings_df(spark, JANUARY_ROWS, MARCH_ROWS))
    promo_df = spark.range(1).select(lit("1").alias("promo flag"))
    original.bronze.widen(promo_df)
    original.bronze.append(promo_df)

    reopened = Warehouse(spark, root, "after_restart", partitioned=False)
    assert_same_rows(read_stored_readings(reopened.silver), JANUARY_ROWS + MARCH_ROWS)
    assert reopened.silver.read().columns == original.silver.read().columns
    assert reopened.bronze.read().collect() == original.bronze.read().collect()


def test_unregistered_partitions_are_recovered_on_reopen(spark, warehouse):
    warehouse.silver.append(make_readings_df(spark, JANUARY_ROWS))
    spark.sql(
        f"ALTER TABLE {warehouse.silver.name} DROP PARTITION (partition_month='2014-01-01')"
    )
    reopened = Warehouse(spark, warehouse.root.path, warehouse.schema)
    assert (
        reopened.silver.insert_missing(
            make_readings_df(spark, JANUARY_ROWS), READING_COLUMNS
        )
        == 0
    )


def test_table_location_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "silver").mkdir()
    (tmp_path / "silver/prices.txt").write_text("1")
    spark.range(1).write.parquet(str(tmp_path / "bronze"))
    warehouse = Warehouse(spark, str(tmp_path), "in_a_used_folder")
    for spec in (specs.SILVER, specs.BRONZE):
        with pytest.raises(FileExistsError):
            warehouse.table(spec)


def test_truncated_table_can_be_reopened(spark, warehouse):
    warehouse.silver.append(make_readings_df(spark, JANUARY_ROWS))
    warehouse.silver.replace(warehouse.silver.read().limit(0))
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.schema}_again")
    assert reopened.silver.append(make_readings_df(spark, MARCH_ROWS)) == 2
    assert_same_rows(read_stored_readings(reopened.silver), MARCH_ROWS)


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    outer_df = materialize(spark.range(2))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.parent.exists()
    assert outer_df.count() == 2


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
