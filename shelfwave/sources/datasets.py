"""Read Parquet extracts named ``<table>.parquet``, each a single file or a directory of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwave.sources import specs
from shelfwave.sources.catalog_tables import MAX_BATCH_BYTES

SCHEMAS = {
    "demand_raw": specs.BRONZE.schema,
    "demand_files": "file_path string, arrived_at timestamp, content string",
    "prediction_log": specs.PREDICTIONS.schema,
    "predict_requests": "request_id bigint, received_at timestamp, body string",
    "request_actuals": specs.REPORTED_ACTUALS.schema,
    "training_runs": specs.TRAINING_RUNS.schema,
    "model_registry": specs.MODEL_REGISTRY.schema,
    "forest_nodes": specs.FOREST_NODES.schema,
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, inferring the schema if none is declared (e.g. wide-format daily data)."""
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def stream(self, table: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream a table's files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)
