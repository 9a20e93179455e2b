"""Training jobs: fit a model on gold, record the run and promote it.

Each run's forest is stored in, and served from, the ``forest_nodes`` table. The folder
``runs/<run id>`` holds the JSON summary, feature importances and MLlib model. For a custom
model, it holds the summary and the pickled model.
"""

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, greatest, lit

from shelfwave.columns import FEATURES
from shelfwave.models import classifier, store_forests
from shelfwave.models.forest import collect_forest
from shelfwave.models.registry import CHAMPION_ALIAS, MODEL_NAME, resolve_version
from shelfwave.models.runs import get_latest_run_id
from shelfwave.models.serving import Predictor, ServingModel
from shelfwave.models.training import (
    FittedForest,
    ForestSettings,
    Periods,
    feature_importance,
    fit_forest,
    compute_forecast_errors,
    require_non_empty_splits,
    validate_forest_size,
    save_forest,
    select_train_rows,
    train_valid_split,
    validation_rows,
)
from shelfwave.sources import specs
from shelfwave.sources.folders import Folder, materialize
from shelfwave.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CUSTOM_MODEL_FILE = "model.pickle"


@dataclass(frozen=True)
class TrainingRun:
    run_id: str
    start_time: dt.datetime
    model_type: str
    settings: ForestSettings | None
    n_train: int
    n_valid: int
    metrics: dict[str, float | None]

    @property
    def params(self) -> dict[str, str | int | None]:
        base_params = {"model_type": self.model_type, "features": ",".join(FEATURES)}
        hyperparameter_names = ("n_estimators", "max_depth", "random_state")
        return base_params | {
            name: getattr(self.settings, name, None) for name in hyperparameter_names
        }


def get_run_folder(warehouse: Warehouse, run_id: str) -> Folder:
    return warehouse.root / f"runs/{run_id}"


def train(
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
    periods: Periods = Periods(),
    fit_fn: Callable[[DataFrame, ForestSettings], FittedForest] = fit_forest,
) -> TrainingRun:
    """Fit a random forest on gold, evaluate it on the validation period and record the run."""
    run_id = uuid.uuid4().hex
    start_time = dt.datetime.now(dt.UTC)
    split_df = train_valid_split(warehouse.gold.read(), periods)
    n_train, n_valid = require_non_empty_splits(split_df)
    validate_forest_size(settings, n_train)

    forest = fit_fn(select_train_rows(split_df), settings)
    folder = get_run_folder(warehouse, run_id)
    nodes_df = save_forest(warehouse.spark, forest, (folder / "model").path)
    write_importances(feature_importance(warehouse.spark, forest), folder)
    warehouse.table(specs.FOREST_NODES).append(
        nodes_df.withColumn("run_id", lit(run_id))
    )

    metrics = compute_forecast_errors(
        validation_rows(split_df), ServingModel(collect_forest(nodes_df))
    )
    run = TrainingRun(
        run_id, start_time, "random_forest", settings, n_train, n_valid, metrics
    )
    return _record_run(warehouse, run)


def record_custom_model(
    warehouse: Warehouse, predictor: Predictor, periods: Periods = Periods()
) -> TrainingRun:
    """Evaluate a custom model on the validation period, save it and record it as a run.

    The model is pickled, so anyone with write access to the warehouse can execute arbitrary
    code in the jobs that serve it.
    """
    run_id = uuid.uuid4().hex
    start_time = dt.datetime.now(dt.UTC)
    validation_df = validation_rows(train_valid_split(warehouse.gold.read(), periods))
    metrics = compute_forecast_errors(
        validation_df, ServingModel(predictor), count("*").alias("n_valid")
    )
    n_valid = metrics.pop("n_valid")
    get_run_folder(warehouse, run_id).write_bytes(
        CUSTOM_MODEL_FILE, cloudpickle.dumps(predictor)
    )
    run = TrainingRun(
        run_id, start_time, type(predictor).__name__, None, 0, n_valid, metrics
    )
    return _record_run(warehouse, run)


def register(
    warehouse: Warehouse, run_id: str | None = None, name: str = MODEL_NAME
) -> int:
    """Register a run (default: the latest) as the next version of ``name`` and promote it to Champion.

    Returns the new version. Promotion does not depend on the run's metrics.
    """
    runs_df = warehouse.table(specs.TRAINING_RUNS).read()
    run_id = get_latest_run_id(
        runs_df if run_id is None else runs_df.where(col("run_id") == run_id)
    )
    version = get_latest_version(warehouse, name) + 1
    _set_champion(warehouse, name, version, run_id)
    return version


def promote_version(warehouse: Warehouse, version: int, name: str = MODEL_NAME) -> None:
    """Promote a registered version to Champion, for example to roll back."""
    resolved = resolve_version(
        warehouse.table(specs.MODEL_REGISTRY).read(), name, version
    )
    _set_champion(warehouse, name, version, resolved.run_id)


def get_latest_version(warehouse: Warehouse, name: str = MODEL_NAME) -> int:
    """Return the highest registered version of ``name``, or 0 if there is none."""
    return _read_registry_entries(warehouse, name).agg(F.max("version")).first()[0] or 0


def _read_registry_entries(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.table(specs.MODEL_REGISTRY).read().where(col("model_name") == name)


def _set_champion(warehouse: Warehouse, name: str, version: int, run_id: str) -> None:
    # The new row must have the model's latest timestamp, even with clock skew between writers.
    min_promoted_at = F.max("promoted_at") + expr("INTERVAL 1 MICROSECOND")
    warehouse.table(specs.MODEL_REGISTRY).append(
        _read_registry_entries(warehouse, name).agg(
            lit(name).alias("model_name"),
            lit(version).alias("version"),
            lit(run_id).alias("run_id"),
            lit(CHAMPION_ALIAS).alias("alias"),
            greatest(current_timestamp(), min_promoted_at).alias("promoted_at"),
        )
    )
    logger.info("Run %s is now version %d and Champion of %s", run_id, version, name)


def train_and_register(
    warehouse: Warehouse,
    settings: ForestSettings = ForestSettings(),
    periods: Periods = Periods(),
    name: str = MODEL_NAME,
) -> tuple[TrainingRun, int]:
    """Train a model and promote it to Champion. Returns the run and its version."""
    run = train(warehouse, settings, periods)
    return run, register(warehouse, run.run_id, name)


def tune_hyperparameters(
    warehouse: Warehouse,
    n_estimators: Sequence[int] = (10, 100),
    max_depths: Sequence[int] = (5, 10),
    periods: Periods = Periods(),
    name: str = MODEL_NAME,
    settings: ForestSettings = ForestSettings(),
) -> list[TrainingRun]:
    """Grid search over tree counts and depths, and promote the run with the lowest MAE.

    Ties go to the smaller forest. Returns the runs, best first. The largest forest is fitted once
    and truncated to produce each candidate.
    """
    largest_settings = replace(
        settings, n_estimators=max(n_estimators), max_depth=max(max_depths)
    )
    largest_forest = None

    def fit_candidate(
        train_df: DataFrame, candidate_settings: ForestSettings
    ) -> FittedForest:
        nonlocal largest_forest
        if largest_forest is None:
            validate_forest_size(largest_settings, train_df.count())
            largest_forest = fit_forest(train_df, largest_settings)
        return largest_forest.cut_to(candidate_settings)

    runs = [
        train(
            warehouse,
            replace(settings, n_estimators=n_trees, max_depth=depth),
            periods,
            fit_candidate,
        )
        for n_trees, depth in sorted(product(n_estimators, max_depths))
    ]
    runs.sort(key=lambda run: run.metrics["mae"])
    register(warehouse, runs[0].run_id, name)
    return runs


def train_per_store(warehouse: Warehouse, periods: Periods = Periods()) -> DataFrame:
    """Retrain and overwrite the per-store forests, and return their validation forecasts."""
    split_df = train_valid_split(warehouse.gold.read(), periods)
    row_counts_df = materialize(store_forests.count_rows_by_store(split_df))
    nodes_table = warehouse.table(specs.STORE_FOREST_NODES)
    nodes_table.replace(
        store_forests.fit_store_forests(select_train_rows(split_df), row_counts_df)
    )
    return store_forests.forecast_by_store(
        validation_rows(split_df), row_counts_df, nodes_table.read()
    )


def train_classifier(
    warehouse: Warehouse, path: str, periods: Periods = Periods()
) -> DataFrame:
    """Fit the shock classifier, save it in the new folder ``path`` and return the validation
    rows with their ``next_is_shock`` and ``shock_probability``."""
    split_df = classifier.with_next_is_shock(
        train_valid_split(warehouse.gold.read(), periods)
    )
    require_non_empty_splits(split_df)
    model = classifier.fit_shock_classifier(select_train_rows(split_df))
    model.save(path)
    return classifier.with_shock_probability(validation_rows(split_df), model)


def write_importances(importances_df: DataFrame, folder: Folder) -> None:
    """Write the seven feature importances to a single CSV file in descending order."""
    sorted_df = importances_df.coalesce(1).sortWithinPartitions("importance_rank")
    sorted_df.write.csv((folder / "feature_importance").path, header=True)


def _record_run(warehouse: Warehouse, run: TrainingRun) -> TrainingRun:
    """Write the run's summary and append it to the run history. Its model must already be saved."""
    summary = {"params": run.params, "metrics": run.metrics}
    if run.settings:
        summary["settings"] = asdict(run.settings)
    get_run_folder(warehouse, run.run_id).write_text(
        "summary.json", json.dumps(summary, indent=2)
    )
    row = (run.run_id, run.start_time, run.params, run.metrics)
    run_df = warehouse.spark.createDataFrame([row], specs.TRAINING_RUNS.schema)
    warehouse.table(specs.TRAINING_RUNS).append(run_df.repartition(1))
    logger.info("Run %s with %s has the errors %s", run.run_id, run.params, run.metrics)
    return run
