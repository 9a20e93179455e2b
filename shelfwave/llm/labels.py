"""Quality labels: ``doc_id`` and ``quality``, which is 1 for good text and 0 for bad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled id, dropping nulls, invalid values and ids with both labels."""
    return (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where(col("lowest") == col("highest"))
        .select("doc_id", col("lowest").cast("int").alias("quality"))
    )
