"""Read forecast requests from JSON files and write the responses as JSON files.

Request files are JSON Lines with ``request_id``, ``received_at`` and ``body`` (a string or null).
Lines with the same id are treated as duplicates.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from shelfwave.frames import block_filter_pushdown
from shelfwave.models.registry import MODEL_NAME
from shelfwave.operators.requests import score_requests, validate_requests
from shelfwave.plans.scoring import serving_model
from shelfwave.sources import specs
from shelfwave.sources.folders import Folder, materialize, scratch_scope
from shelfwave.sources.warehouse import Warehouse

JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
ANSWERED, REFUSED = 200, 422

_REQUEST_LINE_SCHEMA = "request_id bigint, received_at string, body string"
_RESPONSE_COLUMN_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "n_lines": "bigint",
    "status": "int",
    "errors": "string",
    "y_hat": "double",
    "shock_score": "double",
    "is_shock_pred": "int",
    "model_name": "string",
    "model_version": "string",
}


class Answered(NamedTuple):
    n_scored: int
    n_refused: int


def process_request_files(
    warehouse: Warehouse,
    request_folder: str,
    response_folder: str,
    name: str = MODEL_NAME,
    version: int | None = None,
) -> Answered:
    """Append a prediction or rejection to ``response_folder`` for each request not already there.

    Rejected requests and malformed lines are also stored, deduplicated, in ``rejected_lines``.
    """
    spark = warehouse.spark
    model = serving_model(warehouse, name, version)
    Folder(spark, response_folder).create()
    with scratch_scope():
        lines_df = materialize(_read_request_lines(spark, request_folder))
        is_well_formed = col("request_id").isNotNull()
        pending_df = (
            lines_df.where(is_well_formed)
            .groupBy("request_id")
            .agg(
                count("*").alias("n_lines"),
                F.min(struct("source_file", "received_at", "body")).alias("first"),
            )
            .join(read_responses(spark, response_folder), "request_id", "left_anti")
            .select("request_id", "n_lines", "first.*")
        )
        validated_df = materialize(
            validate_requests(pending_df, "n_lines", "source_file")
        )
        malformed_df = (
            lines_df.where(~is_well_formed).withColumn("errors", lit("line")).distinct()
        )
        _append_rejected_lines(
            warehouse,
            validated_df.where("NOT is_accepted").unionByName(malformed_df, True),
        )

        scored_df = score_requests(validated_df, model).drop("received_at")
        responses_df = validated_df.join(scored_df, "request_id", "left").withColumn(
            "status", when(col("is_accepted"), ANSWERED).otherwise(REFUSED)
        )
        responses_df.select(*_RESPONSE_COLUMN_TYPES).write.options(
            **JSON_TIMESTAMP_OPTIONS
        ).json(response_folder, mode="append")
        counts = dict(validated_df.groupBy("is_accepted").count().collect())
    return Answered(counts.get(True, 0), counts.get(False, 0))


def read_responses(spark: SparkSession, response_folder: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESPONSE_COLUMN_TYPES.items()
    )
    return spark.read.options(**JSON_TIMESTAMP_OPTIONS).json(
        response_folder, schema, mode="FAILFAST"
    )


def _read_request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each non-blank line. Malformed lines get a null id and their raw text as the body."""
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    parsed_df = lines_df.where(col("value").rlike(r"\S")).select(
        "value",
        from_json(
            "value", _REQUEST_LINE_SCHEMA, {"maxStringLen": str(2**31 - 1)}
        ).alias("line"),
        col("_metadata.file_path").alias("source_file"),
    )
    received_at = col("line.received_at").try_cast("timestamp")
    is_well_formed = col("line.request_id").isNotNull() & received_at.isNotNull()
    return block_filter_pushdown(parsed_df).select(
        when(is_well_formed, col("line.request_id")).alias("request_id"),
        received_at.alias("received_at"),
        when(is_well_formed, col("line.body"))
        .otherwise(make_valid_utf8("value"))
        .alias("body"),
        "source_file",
    )


def _append_rejected_lines(warehouse: Warehouse, rejected_df: DataFrame) -> None:
    rejected_table = warehouse.table(specs.REJECTED_LINES)
    rejected_table.append(
        rejected_df.select(*rejected_table.spec.columns).subtract(rejected_table.read())
    )
