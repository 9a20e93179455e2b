"""Validated, retry-safe writes to Parquet tables. Assumes a single writer per table."""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, expr

from shelfwave.columns import SERIES_KEYS
from shelfwave.frames import (
    prefilter_by_key_hash,
    quoted,
    prefilter_by_bloom_filter,
    anti_join_by_keys,
)
from shelfwave.sources.catalog_tables import CatalogTable
from shelfwave.sources.folders import Folder
from shelfwave.sources.journal import WriteAheadLog
from shelfwave.sources.specs import TableSpec

logger = logging.getLogger(__name__)


class MissingValuesError(ValueError):
    """Raised when a batch contains nulls in required columns."""

    def __init__(self, table_name: str, n_rows: int, null_counts: dict[str, int]):
        super().__init__(
            f"{table_name} refused {n_rows} rows; nulls in required columns: {null_counts}"
        )
        self.n_rows = n_rows
        self.n_null = null_counts


class Table(CatalogTable):
    """A warehouse table.

    Writes resolve columns by name. Appends, inserts and replaces return the number of rows written.
    """

    def __init__(self, spec: TableSpec, schema_name: str, root: Folder):
        super().__init__(spec, schema_name, root)
        self._journal = WriteAheadLog(root / f"journal/{spec.name}")

    def append(
        self,
        df: DataFrame,
        in_bulk: bool = False,
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> int:
        """Append ``df``, preserving the table's schema and existing rows.

        ``in_bulk`` skips the rebalance shuffle for large inputs, so each task writes its own rows.
        ``complete`` adds columns after the shuffle and sort, keeping them out of both steps.
        """
        self._begin_write(df)
        return self._insert(
            complete(self._sorted(df) if in_bulk else self._gathered(df))
        )

    def append_once(self, df: DataFrame, write_id: str | None = None) -> int:
        """Append ``df`` exactly once, even if the application fails mid-write.

        A later write with the same ``write_id`` is a no-op. Rows must be distinguishable from
        those of other writes, for example by an ingestion timestamp.
        """
        write_id = write_id or uuid.uuid4().hex
        self._begin_write(df)
        if self._journal.is_done(write_id):
            return 0
        with self._journal.writing("append", write_id, self._conform(df)) as staged_df:
            return self._insert(self._sorted(staged_df))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table.

        Rows with the same key must map to the same partition.
        """
        self.finish_interrupted_writes()
        partitions = self._partitions_of(df)
        if partitions == set():
            return df
        existing_keys_df = prefilter_by_bloom_filter(
            self._read_partitions(partitions).select(*keys), df, keys
        )
        return df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> int:
        """Insert the rows whose key is not in the table yet. This is idempotent."""
        self._refuse_missing_values(df)
        return self._insert(self._gathered(self.missing(df, keys)))

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df``, which may read from this table.

        Existing rows are retained until the new ones are fully computed. Spark guarantees this
        for partition overwrites; otherwise the new rows are staged first.
        """
        self._begin_write(df)
        if not self.has_files() or (
            self._partitioning and df.dtypes == self._visible_types
        ):
            return self._switch_to(df)
        with self._journal.writing("replace", uuid.uuid4().hex, df) as staged_df:
            return self._switch_to(staged_df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows that have the same key.

        To also delete rows, pass all keys to remove as ``replacing``, including those in ``df``.
        """
        changes_df = df if replacing is None else replacing

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            if not self.has_files():
                return df
            unchanged_df = anti_join_by_keys(
                existing_df, self._in_stored_partitions(changes_df), keys
            )
            return unchanged_df.unionByName(self._conform(df))

        self.merge(changes_df, apply_upsert)

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df)``."""
        self._begin_write(changes_df)
        partitions = self._partitions_of(changes_df)
        merged_df = merge_fn(self._read_partitions(partitions))
        if partitions == set():
            self._insert(self._sorted(merged_df))
            return
        with self._journal.writing(
            "overwrite", uuid.uuid4().hex, merged_df
        ) as staged_df:
            self._insert(self._sorted(staged_df), overwrite=partitions or set())

    def finish_interrupted_writes(self) -> None:
        """Replay incomplete writes from the write-ahead log. Runs before every write."""
        for mode, write_id, staged_df in self._journal.interrupted():
            logger.warning("Finishing an interrupted %s of %s", mode, self.name)
            self._register_partitions()
            if mode == "append":
                columns = list(map(quoted, staged_df.columns))
                written_df = prefilter_by_key_hash(
                    self.read().select(*columns), staged_df, columns
                )
                self._insert(self._gathered(staged_df.exceptAll(written_df)))
            elif mode == "replace":
                self._switch_to(staged_df)
            else:
                self._insert(self._sorted(staged_df), overwrite=set())
            self._journal.mark_done(write_id)

    def _switch_to(self, df: DataFrame) -> int:
        if df.dtypes != self._visible_types:
            partitioning = self._partitioning
            self.spark.sql(f"DROP TABLE {self.name}")
            self._declare(
                dict(df.dtypes)
                | ({partitioning.column: partitioning.kind} if partitioning else {})
            )
        return self._insert(self._sorted(df), overwrite=self._stored_partitions())

    def _in_stored_partitions(self, df: DataFrame) -> DataFrame:
        if not self._partitioning:
            return df
        partition_value = self._partitioning.value().cast("string")
        return df.where(partition_value.isin(sorted(self._stored_partitions())))

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partitioning.column, self._partitioning.value())

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column, then sort.

        Small partitions get one task and large ones several, which keeps output files well sized.
        """
        if partitioning := self._partitioning:
            df = self._with_partition(df).hint("rebalance", partitioning.column)
        return self._sorted(df)

    def _sorted(self, df: DataFrame) -> DataFrame:
        """Sort each task's rows by partition column, then by series and date.

        The writer requires the partition order; the series order improves compression.
        """
        if not self._partitioning:
            return df
        sort_columns = [name for name in [*SERIES_KEYS, "date"] if name in df.columns]
        return self._with_partition(df).sortWithinPartitions(
            self._partitioning.column, *sort_columns
        )

    def _begin_write(self, df: DataFrame) -> None:
        self._refuse_missing_values(df)
        self.finish_interrupted_writes()

    def _refuse_missing_values(self, df: DataFrame) -> None:
        if not any(df.schema[name].nullable for name in self.spec.required):
            return
        # Filter for nulls first: unlike an aggregate, it is pushed below shuffles and into scans.
        required_df = df.select(*self.spec.required)
        is_null = {name: col(name).isNull() for name in self.spec.required}
        if required_df.where(reduce(or_, is_null.values())).count():
            n_rows, *null_counts = required_df.agg(
                count("*"), *map(count_if, is_null.values())
            ).first()
            raise MissingValuesError(self.name, n_rows, dict(zip(is_null, null_counts)))

    def _conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Reorder and cast ``df`` to the table schema, filling missing columns with defaults."""

        def column_or_default(name: str) -> Column:
            if name in df.columns:
                return col(quoted(name))
            return expr(self.spec.defaults.get(name, "NULL"))

        columns = (
            column_or_default(name).cast(dtype).alias(name)
            for name, dtype in self._visible_types
        )
        return df.select(*columns, *extra_columns)

    def _insert(self, df: DataFrame, overwrite: Collection[str] | None = None) -> int:
        """Append ``df``, or overwrite its partitions plus those listed in ``overwrite``.

        ``df`` must come from ``_sorted``, which adds the partition column.
        """
        partitioning = self._partitioning
        df = (
            self._conform(df, partitioning.column)
            if partitioning
            else self._conform(df)
        )
        metrics = [count("*").alias("n_rows")]
        if partitioning:
            metrics.append(
                collect_set(col(partitioning.column).cast("string")).alias("partitions")
            )
        observation = Observation()
        df.sparkSession.catalog.refreshTable(self.name)
        df.observe(observation, *metrics).write.insertInto(
            self.name, overwrite is not None
        )
        write_stats = observation.get
        for stale_partition in set(overwrite or ()) - set(
            write_stats.get("partitions", ())
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({partitioning.column} = '{stale_partition}') "
                f"SELECT {', '.join('NULL' for _ in df.columns[:-1])} WHERE false"
            )
        logger.info("Wrote %d rows to %s", write_stats["n_rows"], self.name)
        return write_stats["n_rows"]
