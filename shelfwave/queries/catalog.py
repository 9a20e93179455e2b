"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwave.queries import (
    audits,
    demand_reports,
    feature_sets,
    forecasts,
    layers,
    logged_predictions,
    logged_requests,
    model_history,
    model_training,
    planning,
    series_models,
    shock_reports,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    layers,
    updates,
    audits,
    feature_sets,
    demand_reports,
    shock_reports,
    series_models,
    planning,
    model_training,
    model_history,
    forecasts,
    logged_predictions,
    logged_requests,
    streams,
]

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and "data_dir" in inspect.signature(member).parameters
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no exact equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
