import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from shelfwave.columns import READING_COLUMNS
from shelfwave.sources import csv_files
from shelfwave.sources.datasets import SCHEMAS
from shelfwave.streaming.ingest import ingest_files
from tests.awkward_data import timestamp_at
from tests.compare import assert_same_rows
from tests.rows import DEFAULT_START_DATE, column, make_readings_df, make_series


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "monday/a.csv").write_text(
        "date,store_id,item_id,demand\n2014-01-01,S1,I1, 5\n"
    )
    (tmp_path / "monday/b.CSV").write_text(
        'Demand,Item_ID,Store_ID,Date,Note\n6,I2,S2,x,"a,b"\n'
    )
    (tmp_path / "readme.txt").write_text("not,demand\n1,2\n")
    return tmp_path


def test_each_landing_file_is_parsed_with_its_own_header(spark, landing):
    records_df = csv_files.parse_file_records(
        csv_files.read_landing_folder(spark, str(landing))
    )
    assert records_df.columns == [*READING_COLUMNS, "note", "source_file"]
    assert_same_rows(
        records_df,
        [
            ("2014-01-01", "S1", "I1", " 5", None, f"file:{landing}/monday/a.csv"),
            ("x", "S2", "I2", "6", "a,b", f"file:{landing}/monday/b.CSV"),
        ],
    )


def test_large_file_is_split_across_partitions(spark):
    content = "demand\r\n" + "".join(f"{n}\r\n" for n in range(800_000))
    files_df = spark.createDataFrame(
        [("a.csv", timestamp_at(0), content)], SCHEMAS["demand_files"]
    )
    parsed_df = csv_files.parse_file_deliveries(files_df).withColumn(
        "task", spark_partition_id()
    )
    totals = parsed_df.agg(
        F.sum(col("demand").cast("long")), count_distinct("task")
    ).first()
    assert totals == (sum(range(800_000)), 2)


def test_bulk_load_reads_strings_and_rejects_mismatched_headers(spark, landing):
    (record,) = csv_files.read_bulk_records(
        spark, str(landing / "monday/b.CSV")
    ).collect()
    assert (record.demand, record.note, record.source_file[-5:]) == (
        "6",
        "a,b",
        "b.CSV",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_bulk_records(spark, str(landing / "monday")).collect()


def test_export_round_trip_is_lossless(spark, tmp_path):
    ids = [
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b",
        "\n",
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
        "null",
        "\0",
    ]
    ids += ["\ufeff倉庫", "\t", "x" * 100_000]
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e23]
    rows = [
        (DEFAULT_START_DATE, identifier, identifier, value)
        for identifier in ids
        for value in values
    ]
    csv_files.write_export(make_readings_df(spark, rows), str(tmp_path / "export"))
    assert sorted(
        csv_files.read_export(spark, str(tmp_path / "export")).collect()
    ) == sorted(rows)


def test_export_does_not_overwrite(spark, landing):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        csv_files.write_export(make_readings_df(spark, make_series([1])), str(landing))
