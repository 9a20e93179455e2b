"""Jobs avoid redundant table scans."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import lit
from shelfwave.models.serving import ServingModel
from shelfwave.models.training import Periods, train_valid_split, validation_rows
from shelfwave.operators import cleaning, slicing
from shelfwave.plans import training
from shelfwave.queries import forecasts
from shelfwave.sources import specs
from shelfwave.sources.folders import materialize
from tests.rows import make_readings_df

MODEL = ServingModel(forecasts.WeightedSum())


@pytest.fixture
def n_scans(capsys):
    """Return a function that counts the scans of a table in a DataFrame's physical plan."""

    def count_scans(df, spec: specs.TableSpec) -> int:
        df.explain("formatted")
        return len(
            re.findall(rf"\) Scan parquet \S+\.{spec.name}\b", capsys.readouterr().out)
        )

    return count_scans


def make_prediction_log(spark, *parts: list, version: str | None = MODEL.version):
    model_columns = {
        "model_name": lit(MODEL.name),
        "model_version": lit(version).cast("string"),
    }
    return make_readings_df(spark, *parts).withColumns(model_columns)


def test_linked_table_reports_zero_bytes(awkward):
    assert awkward.warehouse(reading=[specs.BRONZE]).bronze.n_bytes() == 0


def test_empty_scoring_run_adds_no_predictions_scan(spark, awkward_dir, n_scans):
    appended_df = forecasts.register_and_score_custom_model(spark, awkward_dir)
    assert n_scans(appended_df, specs.PREDICTIONS) == 1


def test_validation_count_and_metrics_are_computed_in_one_pass(awkward, monkeypatch):
    warehouse = awkward.warehouse_with_gold()
    validation_df = validation_rows(train_valid_split(warehouse.gold.read()))
    n_valid = validation_df.count()
    monkeypatch.setattr(
        type(validation_df), "count", lambda _: pytest.fail("rows were read again")
    )

    run = training.record_custom_model(warehouse, MODEL.predictor)
    assert run.n_valid == n_valid > 0
    assert list(run.metrics) == ["mae", "rmse"]

    periods_without_validation = Periods(valid_end=Periods().train_end)
    run = training.record_custom_model(
        warehouse, MODEL.predictor, periods_without_validation
    )
    assert (run.n_valid, run.metrics) == (0, {"mae": None, "rmse": None})


def test_one_sizing_scan_yields_at_least_as_many_partitions_as_two(
    awkward, monkeypatch
):
    monkeypatch.setattr(slicing, "_DEFAULT_TASK_ROWS", 500)
    one_scan_df, two_scan_df = (
        cleaning.clean_readings(
            awkward.bronze(), by_series=True, for_windows=for_windows
        )
        for for_windows in (False, True)
    )
    assert one_scan_df.rdd.getNumPartitions() >= two_scan_df.rdd.getNumPartitions() > 4
