"""Input datasets and scratch warehouse setup shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwave.models.registry import load_serving_model
from shelfwave.models.serving import ServingModel
from shelfwave.operators.cleaning import clean_readings
from shelfwave.operators.features import compute_demand_features
from shelfwave.operators.requests import validate_requests
from shelfwave.operators.shocks import prior_window_shocks
from shelfwave.sources import specs
from shelfwave.sources.csv_files import parse_file_deliveries, parse_file_records
from shelfwave.sources.datasets import DataFolder
from shelfwave.sources.warehouse import Warehouse

# Maps each warehouse table to the source extract that seeds it.
_TABLE_TO_EXTRACT = {
    specs.BRONZE.name: "demand_raw",
    specs.PREDICTIONS.name: "prediction_log",
    specs.TRAINING_RUNS.name: "training_runs",
    specs.MODEL_REGISTRY.name: "model_registry",
    specs.FOREST_NODES.name: "forest_nodes",
}


class QueryInputs(DataFolder):
    """A data folder that computes its derived layers on demand."""

    def bronze(self) -> DataFrame:
        return self.read("demand_raw")

    def landed_records(self) -> DataFrame:
        return parse_file_records(self.read("demand_files"))

    def landed_deliveries(self) -> DataFrame:
        return parse_file_deliveries(self.read("demand_files"))

    def silver(self, by_series: bool = False) -> DataFrame:
        return clean_readings(self.bronze(), by_series)

    def gold(self, by_series: bool = False) -> DataFrame:
        return compute_demand_features(self.silver(by_series))

    def labelled(self, by_series: bool = False) -> DataFrame:
        return prior_window_shocks(self.silver(by_series))

    def predictions(self) -> DataFrame:
        return self.read("prediction_log")

    def validated_requests(self) -> DataFrame:
        return validate_requests(self.read("predict_requests"))

    def serving_model(self) -> ServingModel:
        return load_serving_model(
            self.read("model_registry"), self.read("forest_nodes")
        )

    def warehouse(
        self,
        reading: Sequence[specs.TableSpec] = (),
        extending: Sequence[specs.TableSpec] = (),
        partitioned: bool = False,
    ) -> Warehouse:
        """Create a scratch warehouse with tables seeded from their source extracts.

        Read-only tables (``reading``) are linked; tables to append to (``extending``) are copied.
        """
        warehouse = Warehouse.in_scratch(self.spark, partitioned)
        for spec in reading:
            warehouse.link(spec, self.path(_TABLE_TO_EXTRACT[spec.name]))
        for spec in extending:
            warehouse.table(spec).append(self.read(_TABLE_TO_EXTRACT[spec.name]))
        return warehouse

    def warehouse_with_gold(
        self,
        reading: Sequence[specs.TableSpec] = (),
        extending: Sequence[specs.TableSpec] = (),
    ) -> Warehouse:
        warehouse = self.warehouse(reading, extending)
        warehouse.gold.replace(self.gold(by_series=True))
        return warehouse
