"""Model training queries. Random forests have no exact expected result, so there is no SQL."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfwave.columns import READING_COLUMNS, RESPONSE_COLUMNS, TARGET
from shelfwave.models import backtest
from shelfwave.models.forest import load_forests
from shelfwave.models.serving import ServingModel
from shelfwave.models.training import (
    feature_importance,
    fit_forest,
    select_train_rows,
    train_valid_split,
    validation_rows,
)
from shelfwave.plans import daily, training
from shelfwave.queries.inputs import QueryInputs
from shelfwave.sources import specs
from shelfwave.sources.warehouse import Warehouse

BACKTEST_STARTS = [dt.date(2015, 10, 1), dt.date(2016, 1, 1), dt.date(2016, 4, 1)]
_MODEL_HISTORY = [specs.TRAINING_RUNS, specs.MODEL_REGISTRY]


def train_forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist the next-day forest, then reload it and score the validation set."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold()
    run_id = training.train(warehouse).run_id
    forest = load_forests(warehouse.table(specs.FOREST_NODES).read(), [run_id])[run_id]
    validation_df = validation_rows(train_valid_split(warehouse.gold.read()))
    return (
        ServingModel(forest)
        .with_forecast(validation_df)
        .select(*READING_COLUMNS, TARGET, "y_hat")
    )


def _read_run_records(
    warehouse: Warehouse, runs: list[training.TrainingRun]
) -> DataFrame:
    """Read the run history and registry records for ``runs``, which must share one data split."""
    return (
        warehouse.table(specs.TRAINING_RUNS)
        .read()
        .where(col("run_id").isin([run.run_id for run in runs]))
        .select("run_id", "params.*", "metrics.*")
        .join(warehouse.table(specs.MODEL_REGISTRY).read(), "run_id", "left")
        .withColumn("n_train", lit(runs[0].n_train).cast("bigint"))
        .withColumn("n_valid", lit(runs[0].n_valid).cast("bigint"))
    )


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job: fit, evaluate, log the run and promote it to Champion."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold(
        extending=_MODEL_HISTORY
    )
    run, _ = training.train_and_register(warehouse)
    n_runs = warehouse.table(specs.TRAINING_RUNS).read().agg(count("*")).scalar()
    return _read_run_records(warehouse, [run]).select(
        *[
            "model_name",
            "version",
            "alias",
            "n_estimators",
            "max_depth",
            "random_state",
        ],
        *["n_train", "n_valid", n_runs.alias("n_runs"), "mae", "rmse"],
    )


def tune_forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search over 10 or 100 trees and max depth 5 or 10, and promote the best model."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold(
        extending=_MODEL_HISTORY
    )
    is_best = col("version").isNotNull().alias("is_best")
    return _read_run_records(
        warehouse, training.tune_hyperparameters(warehouse)
    ).select(
        "n_estimators",
        "max_depth",
        "n_train",
        "n_valid",
        "mae",
        "rmse",
        is_best,
        "version",
    )


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest, build gold, retrain, promote and score with the new model."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = inputs.warehouse(
        extending=[specs.BRONZE, specs.PREDICTIONS, *_MODEL_HISTORY]
    )
    result = daily.run_daily_cycle(
        warehouse, inputs.landed_records(), show=["demand", "rolling_std_7"]
    )
    return result.scoring_run.rows.select(
        *READING_COLUMNS, "rolling_std_7", *RESPONSE_COLUMNS
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest and rank its seven features by importance."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold()
    model = fit_forest(select_train_rows(train_valid_split(warehouse.gold.read())))
    importances_df = feature_importance(spark, model)
    training.write_importances(importances_df, warehouse.root)
    return importances_df


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at three cutoff dates and evaluate each forest on the following quarter."""
    silver_df = QueryInputs(spark, data_dir).silver(by_series=True)
    return backtest.rolling_origin_backtest(silver_df, BACKTEST_STARTS)


def train_store_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and persist a forest for each store with enough data, and score its validation set."""
    return training.train_per_store(QueryInputs(spark, data_dir).warehouse_with_gold())


def train_shock_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier that predicts the probability of a next-day shock in a series."""
    warehouse = QueryInputs(spark, data_dir).warehouse_with_gold()
    validation_df = training.train_classifier(
        warehouse, (warehouse.root / "shock_classifier").path
    )
    return validation_df.select(*READING_COLUMNS, "next_is_shock", "shock_probability")
