"""A catalog schema whose tables, models and streaming checkpoints share a root directory."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwave.frames import quoted
from shelfwave.sources import specs
from shelfwave.sources.catalog_tables import quote_sql_string
from shelfwave.sources.folders import Folder, get_scratch_folder
from shelfwave.sources.tables import Table


class Warehouse:
    """Provides the tables that jobs read and write, creating each on first use.

    With ``partitioned``, new tables are partitioned by month or day, so incremental jobs and
    streams touch only the partitions that changed. Disabling it saves a shuffle on full rebuilds.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "shelfwave",
        partitioned: bool = True,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.schema = schema
        self._partitioned = partitioned
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT 'Daily demand, forecasts and shocks' "
            f"LOCATION {quote_sql_string(self.root.path)}"
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, partitioned: bool = True) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        schema = f"shelfwave_{uuid.uuid4().hex}"
        return cls(
            spark, (get_scratch_folder(spark) / schema).path, schema, partitioned
        )

    def table(self, spec: specs.TableSpec) -> Table:
        if spec.name not in self._tables:
            table = Table(spec, self.schema, self.root)
            table.create(self._partitioned)
            self._tables[spec.name] = table
        return self._tables[spec.name]

    def link(self, spec: specs.TableSpec, parquet_path: str) -> None:
        """Register a read-only view over existing Parquet data in place of a table."""
        self.spark.sql(
            f"CREATE VIEW {self.schema}.{spec.name} AS SELECT * FROM parquet.{quoted(parquet_path)}"
        )

    def create_layers(self) -> None:
        """Create the four layer tables if they do not exist, preserving existing data."""
        for spec in specs.LAYERS:
            self.table(spec).create(self._partitioned)

    def describe_layers(self) -> DataFrame:
        """Return one row per stored column of the four layer tables."""
        description_dfs = [
            self.table(spec).describe().select(lit(spec.name).alias("layer"), "*")
            for spec in specs.LAYERS
        ]
        return reduce(DataFrame.unionByName, description_dfs)

    @property
    def bronze(self) -> Table:
        return self.table(specs.BRONZE)

    @property
    def silver(self) -> Table:
        return self.table(specs.SILVER)

    @property
    def gold(self) -> Table:
        return self.table(specs.GOLD)

    @property
    def predictions(self) -> Table:
        return self.table(specs.PREDICTIONS)
