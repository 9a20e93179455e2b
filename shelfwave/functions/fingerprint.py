"""The row hash that external systems use to identify a clean reading."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, java_method, lit, sha2

_NUMBER_OUTPUT_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string: 5.0, 12.25, 4.0E-4, 1.25E7.

    Before Java 19, casting to string emits extra digits for some values. Jackson, which ships
    with Spark, implements the newer algorithm, so row hashes are stable across Java versions.
    """
    return java_method(lit(_NUMBER_OUTPUT_CLASS), lit("toString"), number, lit(True))


def row_hash() -> Column:
    """Return the hex SHA-256 of ``store_id||item_id||date||demand``, computed on typed columns."""
    parts = [
        "store_id",
        "item_id",
        col("date").cast("string"),
        shortest_text(col("demand")),
    ]
    return sha2(concat_ws("||", *parts), 256)
