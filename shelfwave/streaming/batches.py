"""Helper for running ``foreachBatch`` queries with checkpoints stored in the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwave.sources.folders import scratch_scope
from shelfwave.sources.warehouse import Warehouse


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from ``checkpoint_name`` if it exists."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", (warehouse.root / f"streams/{checkpoint_name}").path
        )
        .trigger(**trigger)
        .start()
    )
