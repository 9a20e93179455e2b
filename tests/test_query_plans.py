"""Checks on the physical plans that matter most for cluster performance."""

import re

import pytest

from shelfwave.models.smoothing import fit_smoothing
from shelfwave.models.training import train_valid_split
from shelfwave.models.trend import fit_trend
from shelfwave.operators import features, incidents, reports, shocks
from shelfwave.operators.recovery import shock_recovery_time
from shelfwave.queries.inputs import QueryInputs
from shelfwave.sources.folders import materialize


@pytest.fixture(scope="module")
def silver(spark, awkward_dir):
    return materialize(QueryInputs(spark, awkward_dir).silver())


@pytest.fixture(scope="module")
def gold(silver):
    return materialize(features.compute_demand_features(silver))


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_is_lazy_and_deduplicates_before_shuffle(spark, awkward, plan_of):
    spark.sparkContext.setJobGroup("building", "")
    plan = plan_of(awkward.silver(), "formatted")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("building") == []
    operator_inputs = re.findall(r"\) (HashAggregate|Exchange)\nInput \[(\d)]", plan)
    assert operator_inputs == [
        ("HashAggregate", "4"),
        ("Exchange", "4"),
        ("HashAggregate", "4"),
    ]
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert (
        "ReadSchema: struct<date:string,store_id:string,item_id:string,demand:string>"
        in plan
    )


def test_features_use_single_sort_and_window(silver, plan_of):
    operators = re.findall(
        r"- (Exchange|Sort|Window) ", plan_of(features.compute_demand_features(silver))
    )
    assert operators == ["Window", "Sort", "Exchange"]


def test_bronze_to_gold_shuffles_once_for_dedup_and_once_by_series(awkward, plan_of):
    assert plan_of(awkward.gold()).count("Exchange") == 2


@pytest.mark.parametrize(
    "operator",
    [
        features.calendar_day_features,
        shocks.prior_window_shocks,
        shocks.robust_shock_scores,
        incidents.zero_demand_runs,
        fit_smoothing,
        fit_trend,
    ],
)
def test_series_operators_shuffle_once_without_python_udfs(silver, plan_of, operator):
    plan = plan_of(operator(silver))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


def test_recovery_search_reuses_labelling_exchange(silver, plan_of):
    recoveries_df = shock_recovery_time(silver)
    recoveries_df.collect()
    final_plan = plan_of(recoveries_df).partition("Initial Plan")[0]
    assert re.findall(r"- (\w*Exchange)", final_plan) == ["Exchange", "ReusedExchange"]


def test_top_n_limit_is_applied_before_shuffle(silver, gold, plan_of):
    assert "TakeOrderedAndProject" in plan_of(reports.top_shocks(gold))
    per_store_plan = plan_of(
        incidents.top_shocks_per_store(shocks.prior_window_shocks(silver))
    )
    assert re.search(r"WindowGroupLimit .* Partial", per_store_plan)


def test_training_period_filter_is_pushed_down(gold, plan_of):
    plan = plan_of(train_valid_split(gold), "formatted")
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(date,2014-01-01\)", plan)


def test_request_bodies_are_parsed_once(awkward, plan_of):
    assert (
        plan_of(awkward.validated_requests().where("is_accepted")).count("from_json")
        == 1
    )
