"""Write-ahead log for crash recovery of non-idempotent table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfwave.sources.folders import SMALL_FILE_OPTIONS, Folder, StagedRows


class WriteAheadLog:
    """Retains the rows of a write until they are fully committed to the table.

    Spark commits a Parquet write one file at a time. If the application crashes mid-commit, the
    table is left with a partial write, which the next writer completes from the staged rows.
    """

    def __init__(self, folder: Folder):
        self._pending = folder / "pending"
        self._done = folder / "done"

    @contextmanager
    def writing(self, mode: str, write_id: str, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` for the block to write. The staged data is deleted only on success."""
        staged = StagedRows(
            df, self._pending, f"{mode}.{write_id}", **SMALL_FILE_OPTIONS
        )
        yield staged.rows
        self.mark_done(write_id)
        staged.discard()

    def interrupted(self) -> Iterator[tuple[str, str, DataFrame]]:
        """Yield ``(mode, write_id, df)`` for each write that was fully staged but not committed."""
        for name in self._pending.names():
            mode, write_id = name.rpartition(".")[0].split(".", 1)
            entry = self._pending / name
            if entry.has("_SUCCESS") and not self.is_done(write_id):
                yield mode, write_id, entry.spark.read.parquet(entry.path)

    def is_done(self, write_id: str) -> bool:
        return self._done.has(write_id)

    def mark_done(self, write_id: str) -> None:
        self._done.write_text(write_id, "")
