"""End-to-end pipelines: the daily cycle and custom model deployment."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwave.models.registry import MODEL_NAME
from shelfwave.models.serving import Predictor
from shelfwave.models.training import ForestSettings, Periods
from shelfwave.plans import etl, scoring, training
from shelfwave.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyCycleResult:
    rows_written: dict[str, int]
    training_run: training.TrainingRun
    scoring_run: scoring.ScoringRun


def run_daily_cycle(
    warehouse: Warehouse,
    raw_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    periods: Periods = Periods(),
    show: Sequence[str] = (),
) -> DailyCycleResult:
    """Run the ETL from raw CSV records to gold, retrain and promote, then score with the Champion."""
    warehouse.create_layers()
    rows_written = etl.nightly(warehouse, raw_df)
    run, _ = training.train_and_register(warehouse, settings, periods)
    return DailyCycleResult(rows_written, run, scoring.score(warehouse, show=show))


def deploy_custom_model(
    warehouse: Warehouse,
    predictor: Predictor,
    name: str = MODEL_NAME,
    periods: Periods = Periods(),
) -> tuple[training.TrainingRun, scoring.ScoringRun]:
    """Evaluate and record a custom model, promote it to Champion and score rows it has not scored."""
    run = training.record_custom_model(warehouse, predictor, periods)
    training.register(warehouse, run.run_id, name)
    return run, scoring.score(warehouse, name, only_new=True)
