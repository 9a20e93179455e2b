"""CSV I/O for demand data: landing files with schema drift, bulk loads and lossless exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
)

from shelfwave.columns import LINEAGE_COLUMNS, READING_COLUMNS, SERIES_KEYS
from shelfwave.frames import quoted
from shelfwave.functions.parsing import split_csv_line
from shelfwave.sources.catalog_tables import MAX_BATCH_BYTES
from shelfwave.sources.folders import materialize

_BLOCK_CHARS = 1_000_000
_RECORDS_PER_EXPORT_FILE = 5_000_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BOM_PATTERN = r"\A\x{FEFF}"
_FIRST_LINE_PATTERN = rf"{_BOM_PATTERN}?(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_LINE_BLOCK_PATTERN = rf"(?s).{{1,{_BLOCK_CHARS}}}+[^\n]*+\n?"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file under ``path`` as one row of ``file_path, arrived_at, content``."""
    return _load_whole_files(spark.read, path)


def stream_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream CSV files as they arrive, with the same schema as ``read_landing_folder``."""
    return _load_whole_files(
        spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES), path
    )


def _load_whole_files(reader, path: str) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True)
    )
    return files_df.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("arrived_at"),
        col("content").cast("string"),
    )


def _parse_header() -> Column:
    return split_csv_line(lower(regexp_extract("content", _FIRST_LINE_PATTERN, 1)))


def find_added_columns(files_df: DataFrame) -> DataFrame:
    """Return header columns outside the bronze schema, each with the earliest file that has it."""
    return _find_added_columns(files_df.withColumn("header", _parse_header()))


def _find_added_columns(with_header_df: DataFrame) -> DataFrame:
    columns_df = with_header_df.select(
        "arrived_at", "file_path", explode("header").alias("column_name")
    )
    return (
        columns_df.where(
            ~col("column_name").isin("", *READING_COLUMNS, *LINEAGE_COLUMNS)
        )
        .groupBy("column_name")
        .agg(F.min(struct("arrived_at", "file_path"))["file_path"].alias("first_file"))
    )


def parse_file_records(files_df: DataFrame) -> DataFrame:
    """Parse landing files into one row of unvalidated strings per record, with ``source_file``.

    Fields are resolved by name against each file's own header, ignoring case and order, whereas
    Spark's CSV reader maps all files to one header by position. Every extra header name becomes
    an extra column. Empty and missing fields are null and empty lines are skipped. Multiline
    records are not supported, so an unbalanced quote corrupts at most one record.

    The files are read once, eagerly, so that the schema and the records are consistent.
    """
    blocks_df = materialize(_split_into_blocks(files_df))
    added_columns = sorted(
        row[0] for row in _find_added_columns(blocks_df).select("column_name").collect()
    )
    return _records(blocks_df, [*READING_COLUMNS, *added_columns])


def parse_file_deliveries(files_df: DataFrame) -> DataFrame:
    """Like ``parse_file_records``, but omit extra columns and add the file's ``delivered_at``."""
    return _records(
        _split_into_blocks(files_df),
        READING_COLUMNS,
        col("arrived_at").alias("delivered_at"),
    )


def _split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Split files into line-aligned blocks with their ``header``, repartitioned for parsing."""
    body = regexp_replace("content", _FIRST_LINE_PATTERN, "")
    exploded_blocks = posexplode_outer(
        regexp_extract_all(body, lit(_LINE_BLOCK_PATTERN), 0)
    )
    with_header_df = files_df.withColumn("header", _parse_header())
    blocks_df = with_header_df.select(
        "file_path", "arrived_at", "header", exploded_blocks.alias("block_no", "block")
    )
    return blocks_df.repartition("file_path", "block_no")


def _records(
    blocks_df: DataFrame, column_names: list[str], *extra_columns: Column
) -> DataFrame:
    positions = transform(
        lit(column_names), lambda name: array_position("header", name) - 1
    )
    lines_df = blocks_df.withColumn(
        "positions", positions.cast("array<int>")
    ).withColumn("line", explode(array_remove(split("block", r"\r?\n"), "")))
    field_columns = [
        nullif(get("fields", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(column_names)
    ]
    return lines_df.withColumn("fields", split_csv_line(col("line"))).select(
        *field_columns, col("file_path").alias("source_file"), *extra_columns
    )


def read_bulk_records(spark: SparkSession, path: str) -> DataFrame:
    """Like ``parse_file_records``, but for files of any size that share the same header.

    Spark splits each file across tasks. A header mismatch fails the read.
    """
    records_df = spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)
    column_names = [
        name for name in records_df.columns if name.lower() not in LINEAGE_COLUMNS
    ]
    return records_df.select(
        *(col(quoted(name)).alias(name.lower()) for name in column_names),
        col("_metadata.file_path").alias("source_file"),
    )


def write_export(readings_df: DataFrame, path: str) -> None:
    """Write cleaned readings as CSV files to ``path``, which must not already exist."""
    writer = readings_df.select(*READING_COLUMNS).write.option(
        "maxRecordsPerFile", _RECORDS_PER_EXPORT_FILE
    )
    writer.csv(path, lineSep="\n", **_CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_export``, preserving IDs that contain quotes or line breaks."""
    schema = "date date, store_id string, item_id string, demand double"
    readings_df = spark.read.csv(
        path, schema, multiLine=True, lineSep="\n", mode="FAILFAST", **_CSV_OPTIONS
    )
    # The reader parses empty IDs as null. Restore them, as cleaned readings never have null IDs.
    return readings_df.fillna("", subset=SERIES_KEYS)
