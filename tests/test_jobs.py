"""Jobs are idempotent: reruns and restarts after a failure produce the same tables."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count

from shelfwave.columns import PREDICTION_COLUMNS, READING_COLUMNS
from shelfwave.models.serving import ServingModel
from shelfwave.operators.cleaning import clean_readings, filter_valid_rows
from shelfwave.plans import daily, scoring
from shelfwave.queries import forecasts, layers
from shelfwave.sources import specs
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming.demand import (
    for_new_readings,
    update_gold,
    update_shock_alerts,
)
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_while_writing
from tests.rows import make_readings_df, make_series

MODEL_TABLE_SPECS = [specs.MODEL_REGISTRY, specs.FOREST_NODES]


@pytest.fixture(scope="module")
def full_rebuild(awkward_dir):
    return run_sql(layers.NIGHTLY_CSV_TO_GOLD_SQL, awkward_dir)


def test_incremental_update_does_not_read_or_rewrite_distant_partitions(
    spark, warehouse
):
    def process_batch(*rows) -> None:
        raw_df = make_readings_df(spark, *rows).selectExpr(
            *(f"string({name}) {name}" for name in READING_COLUMNS)
        )
        for_new_readings(update_gold, update_shock_alerts)(
            warehouse, clean_readings(raw_df).select(*READING_COLUMNS)
        )

    def list_files(pattern: str) -> set[Path]:
        return set(
            Path(urlparse(warehouse.root.path).path).glob(f"{pattern}/*.parquet")
        )

    values = [None if n == 195 else 90 if n % 10 == 9 else 5 for n in range(365)]
    process_batch(make_series(values[:-1]))
    process_batch(make_series(values))
    # Deliberately corrupt these monthly partitions so that any read of them fails.
    for file in list_files("silver/*=2014-0[1-4]-01") | list_files(
        "silver/*=2014-10-01"
    ):
        file.write_text("unreadable")
    files_before = list_files("*/*=2014-*") - list_files("*/*=2014-07-01")

    process_batch(make_series([None] * 195 + [90]))
    process_batch(make_series([1], item="new", first_day=dt.date(2015, 1, 1)))
    assert list_files("*/*=2014-*") - list_files("*/*=2014-07-01") == files_before
    assert warehouse.gold.read().count() == 366
    # The late value follows a spike, so it is not flagged, and it masks one of the 36 other spikes.
    assert warehouse.table(specs.SHOCK_ALERTS).read().count() == 35


def test_scoring_appends_and_accepts_explicit_version(awkward):
    warehouse = awkward.warehouse_with_gold(reading=MODEL_TABLE_SPECS)
    champion_run = scoring.score(warehouse)
    older_run = scoring.score(warehouse, version=2)
    counts_df = (
        warehouse.predictions.read().groupBy("model_version").agg(count("scored_at"))
    )
    assert dict(counts_df.collect()) == {
        "9": champion_run.n_rows,
        "2": older_run.n_rows,
    }


def test_incremental_scoring_writes_each_row_exactly_once_after_crash(
    awkward, awkward_dir
):
    warehouse = awkward.warehouse_with_gold(reading=MODEL_TABLE_SPECS)
    with crash_while_writing(specs.PREDICTIONS, after_rows=1_500):
        scoring.score(warehouse, only_new=True)
    scoring.score(warehouse, only_new=True)
    assert scoring.score(warehouse, only_new=True).n_rows == 0
    expected = run_sql(forecasts.BATCH_SCORE_CHAMPION_SQL, awkward_dir)
    assert_same_rows(warehouse.predictions.read().select(*PREDICTION_COLUMNS), expected)


def test_custom_model_scores_directly_and_by_name_after_reopening_warehouse(
    spark, awkward
):
    class Constant:
        def predict(self, features):
            return [42.0] * len(features)

    warehouse = awkward.warehouse_with_gold()
    direct_run = scoring.score(warehouse, ServingModel(Constant()), only_new=True)
    assert scoring.score(warehouse, direct_run.model, only_new=True).n_rows == 0
    run, deployed_run = daily.deploy_custom_model(warehouse, Constant(), "constant")
    assert (run.params["model_type"], deployed_run.n_rows) == (
        "Constant",
        direct_run.n_rows,
    )

    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.schema}_again")
    scored_df = scoring.score(reopened, "constant", version=1).rows
    assert scored_df.groupBy("y_hat", "model_version").count().collect() == [
        (42, "1", direct_run.n_rows)
    ]


def test_scoring_raises_without_registered_model(warehouse):
    with pytest.raises(LookupError):
        scoring.score(warehouse)
