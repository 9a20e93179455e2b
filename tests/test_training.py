import datetime as dt
import json
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql.functions import col, explode, expr, length, lit

from shelfwave.columns import (
    FEATURES,
    READING_COLUMNS,
    SERIES_KEYS,
    SERIES_SORT_COLUMNS,
    TARGET,
)
from shelfwave.models import store_forests
from shelfwave.models.backtest import rolling_origin_backtest
from shelfwave.models.forest import Forest
from shelfwave.models.training import (
    ForestSettings,
    Periods,
    feature_importance,
    fit_forest,
    save_forest,
    select_train_rows,
    train_valid_split,
    validation_rows,
    with_feature_vector,
)
from shelfwave.plans import daily, scoring, training
from shelfwave.queries import model_training
from shelfwave.queries.feature_sets import TRAIN_VALID_SPLIT_SQL
from shelfwave.queries.forecasts import ROWS_WITH_TARGET_DATE_SQL
from shelfwave.queries.inputs import QueryInputs
from shelfwave.queries.layers import NIGHTLY_CSV_TO_GOLD_SQL
from shelfwave.queries.shock_reports import PRIOR_WINDOW_SHOCKS_SQL
from shelfwave.sources import specs
from tests.compare import assert_same_rows, run_sql

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=4, max_depth=4)
HISTORY_TABLE_SPECS = [specs.TRAINING_RUNS, specs.MODEL_REGISTRY]


def mae(pdf: pd.DataFrame, forecast_col: str) -> float:
    return (pdf[forecast_col] - pdf[TARGET]).abs().mean(skipna=False)


@pytest.fixture(scope="module")
def sides(larger_sample_dir) -> dict[str, pd.DataFrame]:
    split_pdf = run_sql(TRAIN_VALID_SPLIT_SQL, larger_sample_dir).to_pandas()
    return dict(list(split_pdf.groupby("split")))


@pytest.fixture(scope="module")
def train(spark, awkward_dir):
    gold_df = QueryInputs(spark, awkward_dir).warehouse_with_gold().gold.read()
    return select_train_rows(train_valid_split(gold_df))


def test_forest_beats_rolling_mean_baseline_on_validation_set(
    spark, larger_sample_dir, sides
):
    forecasts_pdf = model_training.train_forecast_forest(
        spark, larger_sample_dir
    ).toPandas()
    valid_pdf = sides["valid"].merge(
        forecasts_pdf, "outer", [*READING_COLUMNS, TARGET], validate="1:1"
    )
    assert valid_pdf.y_hat.between(
        sides["train"][TARGET].min(), sides["train"][TARGET].max()
    ).all()
    assert mae(valid_pdf, "y_hat") < mae(valid_pdf, "rolling_mean_7")


def test_logged_run_can_be_registered_later_and_serves_fitted_model(awkward):
    warehouse = awkward.warehouse_with_gold(extending=HISTORY_TABLE_SPECS)
    run = training.train(warehouse, SMALL_FOREST_SETTINGS)
    assert training.register(warehouse) == 12

    run_dir = Path(urlparse(training.get_run_folder(warehouse, run.run_id).path).path)
    valid_df = validation_rows(train_valid_split(warehouse.gold.read()))
    served_df = (
        scoring.serving_model(warehouse)
        .with_forecast(valid_df)
        .select(*READING_COLUMNS, TARGET, "y_hat")
    )
    model = RandomForestRegressionModel.load(str(run_dir / "model"))
    assert_same_rows(
        served_df,
        model.transform(with_feature_vector(valid_df)).select(served_df.columns),
    )

    summary = json.loads((run_dir / "summary.json").read_text())
    assert ForestSettings(**summary.pop("settings")) == SMALL_FOREST_SETTINGS
    assert summary["metrics"]["mae"] == round(mae(served_df.toPandas(), "y_hat"), 4)
    logged_run_df = (
        warehouse.table(specs.TRAINING_RUNS).read().where(col("run_id") == run.run_id)
    )
    assert (
        logged_run_df.select("params", "metrics").first().asDict(recursive=True)
        == summary
    )

    (report_path,) = (run_dir / "feature_importance").glob("*.csv")
    importances = pd.read_csv(report_path)
    assert sorted(importances.feature) == sorted(FEATURES)
    assert importances.importance.is_monotonic_decreasing
    assert importances.importance.sum() == pytest.approx(1)


def test_train_and_register_reports_stored_run_metadata(spark, awkward_dir):
    split_counts = (
        run_sql(TRAIN_VALID_SPLIT_SQL, awkward_dir).to_pandas().split.value_counts()
    )
    (row,) = model_training.train_and_register(spark, awkward_dir).collect()
    assert row[:9] == (
        "next_day_demand",
        12,
        "Champion",
        100,
        10,
        42,
        split_counts.train,
        split_counts.valid,
        9,
    )
    assert 0 < row.mae <= row.rmse


def test_tuning_reports_version_only_for_best_candidate(spark, awkward_dir):
    rows = (
        model_training.tune_forecast_forest(spark, awkward_dir).orderBy("mae").collect()
    )
    assert sorted(row[:2] for row in rows) == [(10, 5), (10, 10), (100, 5), (100, 10)]
    assert [(row.is_best, row.version) for row in rows] == [(True, 12)] + [
        (False, None)
    ] * 3


def test_demand_history_features_dominate_feature_importance(spark, awkward_dir):
    rows = model_training.forest_feature_importance(spark, awkward_dir).collect()
    importances = {row.feature: row.importance for row in rows}
    assert (
        importances["lag_1"] + importances["lag_7"] + importances["rolling_mean_7"]
        > 0.5
    )


def test_empty_split_raises_and_registers_no_model(awkward):
    warehouse = awkward.warehouse_with_gold()
    with pytest.raises(ValueError, match="both train and validation"):
        training.train_and_register(
            warehouse, SMALL_FOREST_SETTINGS, Periods(valid_end=dt.date(2015, 12, 31))
        )
    with pytest.raises(LookupError):
        training.register(warehouse)
    assert warehouse.table(specs.MODEL_REGISTRY).read().isEmpty()


def test_registering_run_by_id_promotes_champion_despite_clock_skew(awkward):
    warehouse = awkward.warehouse(reading=[specs.TRAINING_RUNS, specs.FOREST_NODES])
    future_promoted_at = col("promoted_at") + expr("INTERVAL 200 YEARS")
    registry_df = awkward.read("model_registry").withColumn(
        "promoted_at", future_promoted_at
    )
    warehouse.table(specs.MODEL_REGISTRY).append(registry_df)
    assert training.register(warehouse, "run3") == 12
    assert scoring.serving_model(warehouse).version == "12"
    assert training.register(warehouse, "run3", name="another") == 1


def test_forest_is_independent_of_partitioning_and_parallelism(
    spark, train, tmp_path, monkeypatch
):
    forests = []
    for parallelism in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        model = fit_forest(train.repartition(parallelism), SMALL_FOREST_SETTINGS)
        forests.append(save_forest(spark, model, str(tmp_path / str(parallelism))))
    assert_same_rows(*forests)


def test_forest_too_large_to_serve_is_rejected_before_fitting(awkward):
    with pytest.raises(ValueError, match="nodes"):
        training.train(
            awkward.warehouse_with_gold(), ForestSettings(n_estimators=100_000)
        )


def test_forest_without_splits_has_zero_importances(spark, train):
    model = fit_forest(train.withColumn(TARGET, lit(2.0)), SMALL_FOREST_SETTINGS)
    expected = [
        (name, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    assert feature_importance(spark, model).collect() == expected


def test_tuning_logs_every_candidate_and_promotes_only_the_best(awkward):
    warehouse = awkward.warehouse_with_gold()
    best_run, *other_runs = training.tune_hyperparameters(
        warehouse, n_estimators=(1, 4), max_depths=(1, 4)
    )
    assert all(
        best_run.metrics["mae"] <= run.metrics["mae"] <= run.metrics["rmse"]
        for run in other_runs
    )
    assert warehouse.table(specs.TRAINING_RUNS).read().count() == 4
    (registry_row,) = warehouse.table(specs.MODEL_REGISTRY).read().collect()
    assert (registry_row.run_id, registry_row.version) == (best_run.run_id, 1)

    valid_df = validation_rows(train_valid_split(warehouse.gold.read()))
    served_pdf = scoring.serving_model(warehouse).with_forecast(valid_df).toPandas()
    assert round(mae(served_pdf, "y_hat"), 4) == best_run.metrics["mae"]
    assert training.get_run_folder(warehouse, best_run.run_id).has("feature_importance")
    for run in other_runs:
        assert training.train(warehouse, run.settings).metrics == run.metrics


def test_daily_cycle_scores_with_newly_trained_model(awkward):
    warehouse = awkward.warehouse(
        extending=[specs.BRONZE, specs.PREDICTIONS, *HISTORY_TABLE_SPECS]
    )
    result = daily.run_daily_cycle(
        warehouse, awkward.landed_records(), SMALL_FOREST_SETTINGS
    )
    n_complete = warehouse.gold.read().dropna(subset=FEATURES).count()
    version_counts_df = result.scoring_run.rows.groupBy("model_version").count()
    assert version_counts_df.collect() == [("12", n_complete)]
    assert (
        warehouse.predictions.read().count()
        == awkward.predictions().count() + n_complete
    )


def test_daily_cycle_scores_all_complete_rows_from_both_sources(spark, awkward_dir):
    scored_table = model_training.daily_cycle(spark, awkward_dir).toArrow()
    complete_table = run_sql(
        f"FROM ({NIGHTLY_CSV_TO_GOLD_SQL}) WHERE lag_7 IS NOT NULL", awkward_dir
    )
    common_columns = [*READING_COLUMNS, "rolling_std_7"]
    assert_same_rows(
        scored_table.select(common_columns), complete_table.select(common_columns)
    )
    scored_pdf = scored_table.to_pandas()
    expected = (scored_pdf.demand - scored_pdf.y_hat).abs() / (
        scored_pdf.rolling_std_7 + 1e-6
    )
    assert scored_pdf.shock_score.to_numpy() == pytest.approx(expected.to_numpy())


def test_backtest_folds_do_not_leak_test_data(spark, larger_sample_dir):
    folds = sorted(
        model_training.rolling_origin_backtest(spark, larger_sample_dir).collect()
    )
    pdf = run_sql(ROWS_WITH_TARGET_DATE_SQL, larger_sample_dir).to_pandas()
    fold_boundaries = [
        dt.date(2015, 10, 1),
        dt.date(2016, 1, 1),
        dt.date(2016, 4, 1),
        dt.date(2016, 7, 1),
    ]
    for fold, (start, end) in zip(folds, pairwise(fold_boundaries), strict=True):
        test_pdf = pdf[(pdf.date >= start) & (pdf.date < end)]
        n_train = ((pdf.date >= dt.date(2014, 1, 1)) & (pdf.target_date < start)).sum()
        assert fold[:3] == (start, n_train, len(test_pdf))
        assert fold.baseline_mae == pytest.approx(mae(test_pdf, "rolling_mean_7"))
        assert fold.mae <= min(fold.rmse, 1.1 * fold.baseline_mae)


def test_fold_without_training_rows_has_null_metrics(awkward):
    (fold,) = rolling_origin_backtest(
        awkward.silver(), [dt.date(2015, 10, 1)]
    ).collect()
    assert (fold.n_train, fold.baseline_mae, fold.mae, fold.rmse) == (
        0,
        None,
        None,
        None,
    )


def test_store_forest_learns_two_feature_rule(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(1, 8, (2_000, 7)), columns=FEATURES
    )
    pdf[TARGET] = 10.0 * (pdf.dow > 5) + 2.0 * (pdf.lag_1 > 3)
    pdf = pdf.assign(
        date=dt.date(2014, 1, 1), store_id="S", item_id="I", demand=pdf.index
    )
    train_df = spark.createDataFrame(pdf.assign(split="train"))
    store_counts_df = store_forests.count_rows_by_store(train_df)
    nodes_pdf = store_forests.fit_store_forests(
        train_df, store_counts_df, settings=SMALL_FOREST_SETTINGS
    ).toPandas()
    assert Forest(nodes_pdf).predict(pdf) == pytest.approx(pdf[TARGET].to_numpy())
    assert len(nodes_pdf) == 4 * 7


def test_store_forecasts_are_independent_of_slice_size_and_partitioning(
    train, set_slice_rows
):
    split_df = train.withColumn("split", explode(lit(["train", "valid"])))
    store_counts_df = store_forests.count_rows_by_store(split_df)
    forecasts = []
    for rows_per_slice, n_partitions in [(30, 1), (30_000, 5)]:
        set_slice_rows(rows_per_slice)
        nodes_df = store_forests.fit_store_forests(
            train.repartition(n_partitions), store_counts_df, 10, SMALL_FOREST_SETTINGS
        )
        forecasts.append(
            store_forests.forecast_by_store(train, store_counts_df, nodes_df).toArrow()
        )
    assert_same_rows(*forecasts)


def test_store_forests_on_validation_set(spark, larger_sample_dir, sides):
    forecasts_pdf = model_training.train_store_forests(
        spark, larger_sample_dir
    ).toPandas()
    valid_pdf = sides["valid"].merge(
        forecasts_pdf, "outer", [*READING_COLUMNS, TARGET], validate="1:1"
    )
    n_train = valid_pdf.store_id.map(sides["train"].store_id.value_counts()).fillna(0)
    assert (valid_pdf.n_train == n_train).all()
    assert (valid_pdf.has_store_model == (n_train >= 2_000)).all()
    fallback_pdf = valid_pdf[~valid_pdf.has_store_model]
    assert fallback_pdf.y_hat.to_numpy() == pytest.approx(
        fallback_pdf.rolling_mean_7.to_numpy()
    )
    assert mae(valid_pdf, "y_hat") <= 1.2 * mae(valid_pdf, "rolling_mean_7")


def test_small_and_oversized_stores_train_only_on_their_own_rows(train, set_slice_rows):
    set_slice_rows(30)
    train_df = train.withColumn(TARGET, length("store_id").cast("double"))
    split_df = train_df.withColumn("split", explode(lit(["train", "valid"])))
    store_counts_df = store_forests.count_rows_by_store(split_df)
    assert store_counts_df.where("n_train > 150").count() == 1
    nodes_df = store_forests.fit_store_forests(train_df, store_counts_df, min_rows=10)
    forecasts_pdf = store_forests.forecast_by_store(
        train_df, store_counts_df, nodes_df
    ).toPandas()
    assert len(forecasts_pdf) == train_df.count()
    assert mae(forecasts_pdf, "y_hat") == pytest.approx(0)


def test_classifier_ranks_shocks_above_non_shocks_on_validation_set(
    spark, larger_sample_dir, tmp_path
):
    warehouse = QueryInputs(spark, larger_sample_dir).warehouse_with_gold()
    scored_df = training.train_classifier(warehouse, str(tmp_path / "model"))
    query_df = model_training.train_shock_classifier(spark, larger_sample_dir)
    assert_same_rows(
        query_df,
        scored_df.select(*READING_COLUMNS, "next_is_shock", "shock_probability"),
    )
    valid_pdf = scored_df.toPandas()

    labels_pdf = run_sql(PRIOR_WINDOW_SHOCKS_SQL, larger_sample_dir).to_pandas()
    labels_pdf["following"] = (
        labels_pdf.sort_values(SERIES_SORT_COLUMNS)
        .groupby(SERIES_KEYS)
        .is_shock_label.shift(-1)
    )
    assert (
        valid_pdf.merge(labels_pdf, "left", READING_COLUMNS).following
        == valid_pdf.next_is_shock
    ).all()

    assert valid_pdf.shock_probability.between(0, 1).all()
    n_shocks = valid_pdf.next_is_shock.sum()
    mean_rank = valid_pdf.shock_probability.rank()[valid_pdf.next_is_shock == 1].mean()
    assert (mean_rank - (n_shocks + 1) / 2) / (len(valid_pdf) - n_shocks) >= 0.6

    reloaded_model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = reloaded_model.transform(scored_df.drop("shock_probability"))
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df)
