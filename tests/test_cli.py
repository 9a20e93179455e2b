import json

import pytest

from shelfwave.cli import main
from shelfwave.plans.request_files import read_responses
from shelfwave.queries.catalog import get_equivalent_sql
from shelfwave.sources import specs
from shelfwave.sources.csv_files import write_export
from tests.awkward_data import make_request_body
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_readings_df, make_series


def test_end_to_end_from_synthetic_files_to_report(spark, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    warehouse_args = ["--schema", "from_the_command_line", tmp_path / "warehouse"]
    split_args = ["--train-end", "2014-02-10", "--valid-end", "2014-03-01"]
    demand_series = [
        make_series([(n * item) % 11 for n in range(60)], item=f"I{item}")
        for item in range(6)
    ]
    write_export(make_readings_df(spark, *demand_series), str(tmp_path / "landing"))
    nightly_output = run_cli("nightly", *warehouse_args, tmp_path / "landing")
    assert nightly_output == str({"bronze": 360, "silver": 360, "gold_features": 360})

    run_id = run_cli(
        "train", *warehouse_args, *split_args, "--n-estimators", 3, "--max-depth", 3
    )
    assert run_cli("register", *warehouse_args) == "1"
    assert run_id in run_cli("model-info", *warehouse_args)
    assert run_cli("score", *warehouse_args) == "318"

    run_cli(
        "report", *warehouse_args, "layer_row_counts", "--output", tmp_path / "counts"
    )
    counts = dict(spark.read.parquet(str(tmp_path / "counts")).collect())
    assert counts == {
        "bronze": 360,
        "silver": 360,
        "gold_features": 360,
        "gold_predictions": 318,
    }


def test_stream_commands_populate_target_tables(awkward, awkward_dir, capsys):
    warehouse = awkward.warehouse(
        [specs.FOREST_NODES], [specs.MODEL_REGISTRY, specs.BRONZE]
    )
    for args, spec, query_name in [
        (["stream-forecasts"], specs.LATEST_FORECASTS, "stream_latest_forecasts"),
        (["stream-requests", awkward_dir], specs.RESPONSES, "stream_score_requests"),
        (["stream-monitor"], specs.HOURLY_REQUESTS, "stream_request_monitor"),
        (
            ["stream-actuals", awkward_dir],
            specs.FORECAST_MATCHES,
            "stream_join_actuals",
        ),
    ]:
        main([args[0], "--schema", warehouse.schema, warehouse.root.path, *args[1:]])
        expected = run_sql(get_equivalent_sql(query_name), awkward_dir)
        assert_same_rows(
            warehouse.table(spec).read().select(expected.column_names), expected
        )

    main(["promote", "--schema", warehouse.schema, warehouse.root.path, "10"])
    main(["model-info", "--schema", warehouse.schema, warehouse.root.path])
    champion_info, loaded_model_info = capsys.readouterr().out.splitlines()
    assert "'version': 10" in champion_info
    assert (
        "'model_version': '9'" in loaded_model_info
        and "'loaded_at'" in loaded_model_info
    )


def test_answer_command_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward, tmp_path, capsys
):
    def make_request_line(request_id: int, body: str | None) -> str:
        fields = {
            "request_id": request_id,
            "received_at": "2016-08-01T09:00:00Z",
            "body": body,
        }
        return json.dumps(fields)

    # The last three lines are deliberately malformed.
    invalid_body = 'not\n"JSON" é'
    lines = [
        make_request_line(1, make_request_body()),
        make_request_line(1, make_request_body()),
        make_request_line(2, invalid_body),
        "",
    ]
    lines += ["{cut", "[]", '{"request_id": 3}']
    (tmp_path / "requests/monday").mkdir(parents=True)
    (tmp_path / "requests/monday/a.json").write_text("\n".join(lines))
    warehouse = awkward.warehouse([specs.MODEL_REGISTRY, specs.FOREST_NODES])
    paths = [warehouse.root.path, str(tmp_path / "requests"), str(tmp_path / "answers")]
    for expected_count in (1, 0):
        main(["answer", "--schema", warehouse.schema, *paths])
        assert capsys.readouterr().out.strip() == str(
            {"n_scored": expected_count, "n_refused": expected_count}
        )

    responses_df = read_responses(spark, paths[-1]).select(
        "request_id", "n_lines", "status", "errors"
    )
    assert_same_rows(responses_df, [(1, 2, 200, None), (2, 1, 422, "body")])
    rejected_df = (
        warehouse.table(specs.REJECTED_LINES).read().where("source_file LIKE '%a.json'")
    )
    expected = [
        (invalid_body, "body"),
        *((malformed_line, "line") for malformed_line in lines[-3:]),
    ]
    assert_same_rows(rejected_df.select("body", "errors"), expected)
