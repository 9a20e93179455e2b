"""Queries that create the tables, ingest CSV files and build the bronze, silver and gold layers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwave.columns import LINEAGE_COLUMNS, READING_COLUMNS
from shelfwave.operators import cleaning, quality
from shelfwave.plans import etl
from shelfwave.queries.inputs import QueryInputs
from shelfwave.sources import csv_files, specs
from shelfwave.sources.folders import new_scratch_folder
from shelfwave.sources.tables import MissingValuesError

SHEET_FIRST_DAY = dt.date(2013, 9, 8)

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def typed_rows_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date >= '0001'
             THEN try_cast(date AS DATE) END AS date,
        CASE WHEN regexp_full_match(demand, '{DECIMAL_PATTERN}')
                  AND isfinite(try_cast(demand AS DOUBLE))
             THEN try_cast(demand AS DOUBLE) END AS demand)
    FROM ({source_sql})"""


def valid_rows_sql(source_sql: str) -> str:
    return f"""
    SELECT * REPLACE (abs(demand) AS demand) FROM ({typed_rows_sql(source_sql)})
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL AND demand >= 0"""


def clean_sql(source_sql: str) -> str:
    return rf"""
    SELECT *, sha256(concat_ws('||', store_id, item_id, date,
        CASE WHEN demand = 0 OR (demand >= 1e-3 AND demand < 1e7) THEN demand::VARCHAR
             ELSE regexp_replace(
                 [text FOR text IN [printf('%.' || n || 'e', demand) FOR n IN range(1, 17)]
                  IF text::DOUBLE = demand][1], 'e\+?(-?)0*', 'E\1') END)) AS row_hash
    FROM (SELECT DISTINCT date, store_id, item_id, demand FROM ({valid_rows_sql(source_sql)}))"""


def features_sql(readings_sql: str) -> str:
    return f"""
    SELECT date, store_id, item_id, demand,
           lag(demand, 1) OVER series AS lag_1,
           lag(demand, 7) OVER series AS lag_7,
           avg(demand) OVER (series ROWS 6 PRECEDING) AS rolling_mean_7,
           stddev_samp(demand) OVER (series ROWS 6 PRECEDING) AS rolling_std_7,
           (dayofweek(date) + 1)::INT AS dow,
           weekofyear(date)::INT AS weekofyear,
           month(date)::INT AS month,
           lead(demand) OVER series AS target_next_day,
           coalesce(abs(demand - rolling_mean_7) / (rolling_std_7 + 1e-6) >= 3, false)::INT
               AS is_shock_label
    FROM ({readings_sql})
    WINDOW series AS (PARTITION BY store_id, item_id ORDER BY date, demand)"""


VALID_ROWS_SQL = valid_rows_sql("FROM demand_raw")
READINGS_SQL = (
    f"SELECT DISTINCT date, store_id, item_id, demand FROM ({VALID_ROWS_SQL})"
)


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four layer tables, load two, rerun the setup and return the stored schemas."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse()
    warehouse.create_layers()
    warehouse.bronze.append(inputs.bronze())
    warehouse.predictions.append(inputs.predictions())
    warehouse.create_layers()
    return warehouse.describe_layers()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed CSV records to an empty bronze table as unvalidated strings."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse()
    etl.ingest(warehouse, inputs.landed_records())
    return warehouse.bronze.read().select(*READING_COLUMNS, "source_file")


CSV_LINES_SQL = r"""
    WITH texts AS (
        SELECT file_path, arrived_at,
               [line FOR line IN regexp_split_to_array(ltrim(content, chr(65279)), '\r?\n')
                IF line <> ''] AS lines
        FROM demand_files),
    lines AS (
        SELECT file_path, arrived_at,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM texts),
    split AS (
        SELECT *, [CASE WHEN field LIKE '"%' THEN
                       replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                       || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                   ELSE field END
                   FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
                  ] AS fields
        FROM lines)
    SELECT line.*, [lower(name) FOR name IN head.fields] AS header
    FROM split line JOIN split head ON head.file_path = line.file_path AND head.line_no = 1"""

FILE_RECORDS_SQL = f"""
    SELECT nullif(fields[list_position(header, 'date')], '') AS date,
           nullif(fields[list_position(header, 'store_id')], '') AS store_id,
           nullif(fields[list_position(header, 'item_id')], '') AS item_id,
           nullif(fields[list_position(header, 'demand')], '') AS demand,
           arrived_at AS ingested_at, file_path AS source_file
    FROM ({CSV_LINES_SQL}) WHERE line_no > 1"""

BRONZE_INGEST_SQL = f"SELECT * EXCLUDE (ingested_at) FROM ({FILE_RECORDS_SQL})"


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files with evolving schemas to bronze and report null counts per column."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse(extending=[specs.BRONZE])
    etl.ingest(warehouse, inputs.landed_records())
    null_counts_df = quality.count_column_nulls(
        warehouse.bronze.read().drop(*LINEAGE_COLUMNS)
    )
    return null_counts_df.join(
        csv_files.find_added_columns(inputs.read("demand_files")), "column_name", "left"
    )


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
    WITH lines AS ({CSV_LINES_SQL}),
    original AS (
        UNPIVOT (SELECT count(COLUMNS(['date', 'store_id', 'item_id', 'demand'])) FROM demand_raw)
        ON COLUMNS(*) INTO NAME column_name VALUE n_before),
    added AS (
        SELECT name AS column_name, first(file_path ORDER BY arrived_at, file_path) AS first_file
        FROM lines, unnest(header) AS names(name)
        WHERE line_no = 1 AND name <> '' AND name NOT IN (SELECT column_name FROM original)
          AND name NOT IN ('ingested_at', 'source_file')
        GROUP BY name),
    filled AS (
        SELECT column_name, first_file, coalesce(n_before, 0) + (
            SELECT count(nullif(fields[list_position(header, column_name)], ''))
            FROM lines WHERE line_no > 1) AS n_filled
        FROM (FROM original UNION ALL BY NAME FROM added))
    SELECT column_name, n_filled,
           (SELECT count(*) FROM demand_raw) + (SELECT count(*) FROM lines WHERE line_no > 1)
               - n_filled AS n_null,
           first_file
    FROM filled"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze: cast types, drop invalid rows, deduplicate and add a row hash."""
    warehouse = QueryInputs(spark, data_dir).warehouse(reading=[specs.BRONZE])
    etl.rebuild_silver(warehouse)
    return warehouse.silver.read()


SILVER_CLEAN_SQL = clean_sql("FROM demand_raw")


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from silver: lag, rolling and calendar features, target and label."""
    warehouse = QueryInputs(spark, data_dir).warehouse(reading=[specs.BRONZE])
    etl.rebuild_silver(warehouse)
    etl.rebuild_gold(warehouse)
    return warehouse.gold.read()


GOLD_FEATURES_SQL = features_sql(READINGS_SQL)


def nightly_csv_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: append the landed files to bronze, then rebuild silver and gold."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse(extending=[specs.BRONZE])
    etl.nightly(warehouse, inputs.landed_records())
    return warehouse.gold.read()


NIGHTLY_CSV_TO_GOLD_SQL = features_sql(
    clean_sql(f"FROM demand_raw UNION ALL {FILE_RECORDS_SQL}")
)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try writing a cast-only batch and a cleaned batch to silver; report NOT NULL violations."""
    inputs = QueryInputs(spark, data_dir)
    silver_table = inputs.warehouse().silver

    def try_write(batch_name: str, batch_df: DataFrame) -> list[tuple]:
        try:
            n_rows, null_counts, is_written = silver_table.replace(batch_df), {}, True
        except MissingValuesError as exc:
            n_rows, null_counts, is_written = exc.n_rows, exc.n_null, False
        required = silver_table.spec.required
        return [
            (batch_name, column, n_rows, null_counts.get(column, 0), is_written)
            for column in required
        ]

    report = try_write("typed", cleaning.cast_readings(inputs.bronze())) + try_write(
        "clean", inputs.silver()
    )
    return spark.createDataFrame(
        report,
        "batch string, column_name string, n_rows bigint, n_null bigint, is_written boolean",
    )


NOT_NULL_VIOLATIONS_SQL = f"""
    WITH counts AS (
        SELECT 'typed' AS batch, count(*) AS n_rows,
               count(COLUMNS(['date', 'store_id', 'item_id', 'demand']))
        FROM ({typed_rows_sql("FROM demand_raw")})
        UNION ALL
        SELECT 'clean', count(*), count(COLUMNS(*)) FROM ({READINGS_SQL}))
    SELECT batch, column_name, n_rows, n_rows - n_filled AS n_null,
           min(n_filled) OVER (PARTITION BY batch) = n_rows AS is_written
    FROM (UNPIVOT counts ON date, store_id, item_id, demand INTO NAME column_name VALUE n_filled)"""


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned readings to CSV and read them back in a lossless round trip."""
    path = new_scratch_folder(spark, "export").path
    csv_files.write_export(QueryInputs(spark, data_dir).silver(), path)
    return csv_files.read_export(spark, path)


EXPORT_CLEAN_CSV_SQL = READINGS_SQL


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide demand table from one column per day to one row per series and day."""
    return cleaning.wide_to_long(
        QueryInputs(spark, data_dir).read("demand_wide"), SHEET_FIRST_DAY
    )


WIDE_TO_LONG_SQL = f"""
    SELECT DATE '{SHEET_FIRST_DAY}' + (substr(day, 3)::INT - 1) AS date, store_id, item_id, demand
    FROM (UNPIVOT demand_wide ON COLUMNS('^d_[0-9]+$') INTO NAME day VALUE demand)"""
