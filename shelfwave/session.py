"""Build a SparkSession configured for shelfwave jobs.

The library works with any session. Training sets a checkpoint directory if none is configured.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this timestamp type has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch uses more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Random forest training shuffles large arrays of split statistics.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode with ``local_cores`` or on spark-submit's master."""
    builder = SparkSession.builder.appName("shelfwave").config(map=_DEFAULT_SPARK_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]").config(
                "spark.sql.shuffle.partitions", local_cores
            )
            # Demand data compresses to a few bytes per row, so even small files are worth splitting.
            .config("spark.sql.files.openCostInBytes", "512k")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
