"""Create Parquet tables in the session catalog and read them, with optional partition pruning."""

from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, trunc

from shelfwave.frames import quoted
from shelfwave.sources.folders import Folder
from shelfwave.sources.specs import COLUMNS, Partitioning, TableSpec

# Limits the micro-batch size when a stream has a large backlog.
MAX_BATCH_BYTES = 64 * 1024**3
# Parquet tables accept NOT NULL but do not persist it, so it is also stored as a table property.
_REQUIRED_PROPERTY = "shelfwave.required"


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, since DDL does not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """Manages a catalog table's DDL, partitioning and reads. ``Table`` adds write operations."""

    def __init__(self, spec: TableSpec, schema_name: str, root: Folder):
        self.spec = spec
        self.spark = root.spark
        self.name = f"{schema_name}.{spec.name}"
        self._folder = root / spec.name

    def create(self, partitioned: bool) -> None:
        """Create the table if it does not exist.

        Files from an earlier session whose catalog was not persisted are registered with their
        existing schema and partitioning. Raises ``FileExistsError`` if the table location
        contains unrelated data, since overwriting the table would destroy it.
        """
        if self.spark.catalog.tableExists(self.name):
            # A crash can leave files in partitions that are not registered in the catalog.
            self._register_partitions()
        elif self.has_files():
            self._declare(self._types_in_files())
        else:
            column_types = self.spec.column_types
            if partitioned and self.spec.partitioning:
                column_types[self.spec.partitioning.column] = (
                    self.spec.partitioning.kind
                )
            self._declare(column_types)

    def widen(self, df: DataFrame) -> None:
        """Evolve the schema by adding new columns from ``df``. They are null in existing rows."""
        new_columns = {
            name: dtype for name, dtype in df.dtypes if name not in self._stored_types
        }
        if new_columns:
            columns_ddl = ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in new_columns.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")
            self._stored_types |= new_columns

    def read(self) -> DataFrame:
        return self._read_partitions(None)

    def read_overlapping(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""
        return self._read_partitions(self._partitions_of(df))

    def read_between(self, start_date: Column, end_date: Column) -> DataFrame:
        """Read rows with ``date`` in the inclusive range, pruning month partitions outside it."""
        table_df = self._stored()
        partitioning = self._partitioning
        if partitioning:
            month_filter = col(partitioning.column).between(
                trunc(start_date, "month"), end_date
            )
            table_df = table_df.where(month_filter).drop(partitioning.column)
        return table_df.where(col("date").between(start_date, end_date))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.table(self.name).select(*self.spec.columns)

    def describe(self) -> DataFrame:
        """Return one row of catalog metadata per column, each with the table's row count."""
        required_columns = self._required_columns()
        table_df = self._stored()
        column_structs = [
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_no"),
                lit(dtype).alias("data_type"),
                lit(name in required_columns).alias("is_required"),
            )
            for position, (name, dtype) in enumerate(table_df.dtypes, start=1)
        ]
        row_count_df = table_df.agg(count("*").alias("row_count"))
        return row_count_df.select(inline(array(*column_structs)), "row_count")

    def has_files(self) -> bool:
        """Return whether the table location contains any non-hidden files or directories."""
        return self._folder.matches("[!._]*")

    def n_bytes(self) -> int:
        """Return the total size of the table's files in bytes, without reading them."""
        return self._folder.n_bytes()

    def _types_in_files(self) -> dict[str, str]:
        is_parquet = self._folder.matches("*.parquet") or self._folder.matches(
            "*=*/*.parquet"
        )
        if is_parquet:
            column_types = dict(
                self.spark.read.parquet(self._folder.path, mergeSchema=True).dtypes
            )
            if column_types.keys() >= set(self.spec.required or self.spec.columns):
                return column_types
        raise FileExistsError(
            f"{self._folder.path} holds something other than {self.name}"
        )

    def _declare(self, column_types: Mapping[str, str]) -> None:
        spec = self.spec

        def build_column_ddl(name: str) -> str:
            parts = [quoted(name), column_types[name]]
            if name in spec.required:
                parts.append("NOT NULL")
            if name in spec.defaults:
                parts.append(f"DEFAULT {spec.defaults[name]}")
            if name in COLUMNS:
                parts.append(f"COMMENT {quote_sql_string(COLUMNS[name][1])}")
            return " ".join(parts)

        partitioned = spec.partitioning and spec.partitioning.column in column_types
        self._folder.create()
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({", ".join(map(build_column_ddl, column_types))})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd')
            {f"PARTITIONED BY ({spec.partitioning.column})" if partitioned else ""}
            LOCATION {quote_sql_string(self._folder.path)}
            COMMENT {quote_sql_string(spec.comment)}
            TBLPROPERTIES ('{_REQUIRED_PROPERTY}' = {quote_sql_string(",".join(spec.required))})
        """)
        self._stored_types = dict(column_types)
        self._register_partitions()

    def _required_columns(self) -> list[str]:
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name} ('{_REQUIRED_PROPERTY}')"
        )
        return property_df.first().value.split(",")

    def _stored(self) -> DataFrame:
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @cached_property
    def _stored_types(self) -> dict[str, str]:
        return dict(self._stored().dtypes)

    @property
    def _visible_types(self) -> list[tuple[str, str]]:
        partition_column = self._partitioning and self._partitioning.column
        return [
            (name, dtype)
            for name, dtype in self._stored_types.items()
            if name != partition_column
        ]

    @property
    def _partitioning(self) -> Partitioning | None:
        partitioning = self.spec.partitioning
        return (
            partitioning
            if partitioning and partitioning.column in self._stored_types
            else None
        )

    def _register_partitions(self) -> None:
        if self._partitioning and self._folder.matches("*=*"):
            self.spark.catalog.recoverPartitions(self.name)

    def _stored_partitions(self) -> set[str]:
        """Return partition values as strings, as Python's date range is narrower than Spark's."""
        if not self._partitioning:
            return set()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {row.partition.split("=")[1] for row in partition_rows}

    def _partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the existing partitions that ``df`` maps to, or None for an unpartitioned table."""
        if not self._partitioning:
            return None
        existing = self._stored_partitions()
        affected_df = df.select(self._partitioning.value().cast("string")).distinct()
        return (
            existing & {row[0] for row in affected_df.collect()} if existing else set()
        )

    def _read_partitions(self, partitions: Collection[str] | None) -> DataFrame:
        table_df = self._stored()
        partitioning = self._partitioning
        if not partitioning:
            return table_df
        if partitions is not None:
            values = [
                lit(partition).cast(partitioning.kind)
                for partition in sorted(partitions)
            ]
            table_df = table_df.where(col(partitioning.column).isin(values))
        return table_df.drop(partitioning.column)
