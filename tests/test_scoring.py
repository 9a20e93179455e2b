import datetime as dt
import json
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfwave.columns import FEATURES, NODE_COLUMNS
from shelfwave.models import forest, serving
from shelfwave.models.registry import load_serving_model, resolve_version
from shelfwave.models.serving import ServingModel, forecast_batch
from shelfwave.operators.prediction_review import shock_hit_rate
from shelfwave.operators.requests import (
    score_requests,
    filter_rejected_requests,
    validate_requests,
)
from shelfwave.queries.layers import GOLD_FEATURES_SQL
from shelfwave.queries.logged_predictions import SHOCK_HIT_RATE_SQL
from shelfwave.queries.shock_reports import PRIOR_WINDOW_SHOCKS_SQL
from shelfwave.sources.datasets import SCHEMAS
from tests.awkward_data import timestamp_at, make_request_body
from tests.compare import assert_same_rows, run_sql


def make_constant_model(prediction):
    class Constant:
        def predict(self, features):
            return (
                prediction if len(features) == 1 else np.full(len(features), prediction)
            )

    return Constant()


def make_validated_requests(spark, *bodies):
    rows = [
        (request_id, timestamp_at(0), body) for request_id, body in enumerate(bodies)
    ]
    return validate_requests(spark.createDataFrame(rows, SCHEMAS["predict_requests"]))


def test_score_requests_returns_shock_scores_and_json_response(spark):
    baselines = [(10.2, 1.5), (42.5, 5.0), (10.0, 0.1), (39.0, 1.0)]
    bodies = [
        make_request_body(rolling_mean_7=mean, rolling_std_7=std)
        for mean, std in baselines
    ]
    model = ServingModel(make_constant_model(42.0), "stub", "v1")
    responses = (
        score_requests(make_validated_requests(spark, *bodies), model)
        .orderBy("request_id")
        .collect()
    )

    scores = [row.shock_score for row in responses]
    assert scores == pytest.approx([21.199986, 0.1, 319.9968, 2.999997])
    assert [row.is_shock_pred for row in responses] == [1, 0, 1, 0]
    assert json.loads(responses[0].response) == {
        "y_hat": 42.0,
        "shock_score": scores[0],
        "is_shock_pred": 1,
        "model_name": "stub",
        "model_version": "v1",
    }


def test_rejected_request_keeps_body_and_lists_all_invalid_fields(spark):
    body = make_request_body(month=13, dow=True).replace('"lag_1"', '"lag1"')
    (rejected,) = filter_rejected_requests(
        make_validated_requests(spark, body, make_request_body())
    ).collect()
    assert (rejected.body, rejected.errors) == (body, "lag_1,dow,month")


def test_forecast_batch_accepts_scalar_prediction_for_single_row():
    one_row = pd.DataFrame([range(7)], columns=FEATURES)
    assert forecast_batch(make_constant_model(4), one_row).tolist() == [4.0]
    with pytest.raises(ValueError, match="2 forecasts for 1 rows"):
        forecast_batch(make_constant_model([4, 5]), one_row)


def test_serving_version_resolution(awkward):
    registry_df = awkward.read("model_registry")
    no_alias_df = registry_df.withColumn("alias", lit(None).cast("string"))
    assert resolve_version(registry_df).version == 9
    assert resolve_version(registry_df, version=2).version == 2
    assert resolve_version(no_alias_df).version == 11
    for name, version in [("next_day_demand", 3), ("Next_Day_Demand", None)]:
        with pytest.raises(LookupError):
            resolve_version(registry_df, name, version)
    with pytest.raises(LookupError, match="No forest"):
        load_serving_model(registry_df, awkward.read("forest_nodes").limit(0))


def test_model_size_is_checked_before_sending_to_executors(awkward, monkeypatch):
    monkeypatch.setattr(serving, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        awkward.serving_model().forecast()
    monkeypatch.setattr(forest, "MAX_NODES", 5)
    with pytest.raises(ValueError, match="too large"):
        awkward.serving_model()


def test_value_equal_to_threshold_goes_to_left_child():
    nodes = [
        (0, 3, "leaf", 0, 9),
        (0, 1, "dow", 4, 5),
        (0, 2, "leaf", 0, 1),
        (1, 1, "leaf", 0, 3),
    ]
    features = pd.DataFrame(0.0, range(2), FEATURES).assign(dow=[4, 5])
    assert forest.Forest(pd.DataFrame(nodes, columns=NODE_COLUMNS)).predict(
        features
    ).tolist() == [2, 6]
    with pytest.raises(ValueError, match="incomplete"):
        forest.Forest(pd.DataFrame(nodes[1:], columns=NODE_COLUMNS))


def test_hit_rate_matches_sql_with_positive_labels(awkward, awkward_dir):
    sql = SHOCK_HIT_RATE_SQL.replace(GOLD_FEATURES_SQL, PRIOR_WINDOW_SHOCKS_SQL)
    expected = run_sql(sql, awkward_dir)
    assert max(expected["true_positives"].to_pylist()) > 0
    assert_same_rows(
        shock_hit_rate(awkward.predictions(), awkward.labelled()), expected
    )
