"""Every query with an equivalent SQL statement matches DuckDB's result for that SQL."""

import pytest

from shelfwave.queries.catalog import QUERIES, get_equivalent_sql
from tests.awkward_data import make_model_tables, write_data_folder
from tests.compare import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]
ORDERED_QUERIES = {
    "layer_row_counts",
    "top_shocks",
    "demand_by_weekday",
    "monthly_seasonality",
    "most_volatile_series",
    "shock_hit_rate",
}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    expected = run_sql(get_equivalent_sql(name), data_dir)
    assert_same_table(
        QUERIES[name](spark, data_dir), expected, ordered=name in ORDERED_QUERIES
    )
    return expected.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", [*sorted(ORDERED_QUERIES)])
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "layer_row_counts",
        "nightly_csv_to_gold",
        "export_clean_csv",
        "feature_drift",
        "compare_registered_versions",
        "stream_shock_alerts",
    ],
)
def test_query_matches_sql_on_empty_input(spark, tmp_path, name):
    assert_query_matches_sql(
        spark, name, write_data_folder(tmp_path, make_model_tables())
    )
