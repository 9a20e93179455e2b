"""Streaming ingestion of CSV files into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfwave.sources.csv_files import parse_file_records
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming.batches import start_foreach_batch


def ingest_files(
    warehouse: Warehouse, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each file path exactly once, evolving the bronze schema when new columns appear.

    Bronze retains duplicate records, so a replayed batch cannot be detected from its rows. Each
    batch is appended with a unique write ID instead.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        records_df = parse_file_records(batch_df).withColumn(
            "ingested_at", current_timestamp()
        )
        warehouse.bronze.widen(records_df)
        warehouse.bronze.append_once(records_df, f"{query_id}-{batch_id}")

    return start_foreach_batch(
        files_df.dropDuplicates(["file_path"]),
        warehouse,
        "ingest",
        process_batch,
        every,
    )
