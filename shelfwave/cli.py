"""Run the jobs, streams and reports of a demand warehouse."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwave.models.registry import MODEL_NAME, resolve_version
from shelfwave.models.serving import ServingModel
from shelfwave.models.training import ForestSettings, Periods
from shelfwave.operators.cleaning import wide_to_long
from shelfwave.plans import (
    corrections,
    daily,
    etl,
    incremental,
    request_files,
    scoring,
    training,
)
from shelfwave.plans.reporting import REPORTS
from shelfwave.queries.catalog import QUERIES
from shelfwave.session import build_session
from shelfwave.sources import csv_files, specs
from shelfwave.sources.datasets import DataFolder
from shelfwave.sources.folders import scratch_scope
from shelfwave.sources.warehouse import Warehouse
from shelfwave.streaming import demand, ingest, requests

Option = tuple[str, dict]

_WAREHOUSE_OPTIONS = [
    (
        "warehouse",
        {"help": "folder of the warehouse's tables, models and stream progress"},
    ),
    ("--schema", {"default": "shelfwave", "help": "catalog schema of the tables"}),
]
_LANDING_OPTIONS = [("landing", {"help": "folder of CSV files"})]
_INGEST_OPTIONS = [
    *_LANDING_OPTIONS,
    (
        "--bulk",
        {"action": "store_true", "help": "the files are huge and share one header"},
    ),
]
_MODEL_NAME_OPTIONS = [
    ("--model", {"default": MODEL_NAME, "help": "registered model name"})
]
_MODEL_OPTIONS = [
    *_MODEL_NAME_OPTIONS,
    ("--version", {"type": int, "help": "default: the Champion"}),
]
_PERIOD_OPTIONS = [
    (f"--{name.replace('_', '-')}", {"type": dt.date.fromisoformat, "default": day})
    for name, day in vars(Periods()).items()
]
_FOREST_OPTIONS = [
    (f"--{name.replace('_', '-')}", {"type": int, "default": value})
    for name, value in vars(ForestSettings()).items()
]
_LOAD_DATE_OPTIONS = [
    (
        f"{bound}_day",
        {"type": dt.date.fromisoformat, "help": f"{bound} UTC day of the loads"},
    )
    for bound in ("first", "last")
]
_TRIGGER_OPTIONS = [
    (
        "--every",
        {"help": "keep running, with a batch every interval such as '1 minute'"},
    )
]
_DATA_DIR_OPTIONS = [("data_dir", {"help": "folder of Parquet extracts"})]
_OUTPUT_OPTIONS = [
    ("--output", {"help": "write all rows as Parquet to this new folder"})
]
_OUTPUT_FOLDER_OPTIONS = [("folder", {"help": "new folder for the CSV files"})]


def command(*option_groups: list[Option]) -> Callable:
    """Register a ``Commands`` method as a subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = [option for group in option_groups for option in group]
        return method

    return decorator


class Commands:
    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        if "warehouse" in args:
            self.warehouse = Warehouse(spark, args.warehouse, args.schema)

    @command(_WAREHOUSE_OPTIONS)
    def setup(self):
        """create the layer tables that are absent"""
        self.warehouse.create_layers()

    @command(_WAREHOUSE_OPTIONS, _INGEST_OPTIONS, _FOREST_OPTIONS, _PERIOD_OPTIONS)
    def daily(self):
        """run nightly, train, register and score in order"""
        daily.run_daily_cycle(
            self.warehouse, self._records(), self._forest(), self._periods()
        )

    @command(_WAREHOUSE_OPTIONS, _INGEST_OPTIONS)
    def nightly(self):
        """append CSV files to bronze, then rebuild silver and gold"""
        print(etl.nightly(self.warehouse, self._records()))

    @command(_WAREHOUSE_OPTIONS)
    def rebuild(self):
        """rebuild silver, gold and the quarantine from bronze"""
        etl.rebuild_silver(self.warehouse)
        etl.rebuild_gold(self.warehouse)
        etl.rebuild_quarantine(self.warehouse)

    @command(_WAREHOUSE_OPTIONS, _INGEST_OPTIONS)
    def refresh(self):
        """append CSV files to bronze, and update only what they affect in silver and gold"""
        records_df = self._records()
        etl.ingest(self.warehouse, records_df)
        incremental.refresh_gold(self.warehouse, records_df)

    @command(
        _WAREHOUSE_OPTIONS,
        [
            (
                "sheet",
                {"help": "CSV file with store_id, item_id and the days d_1, d_2, ..."},
            )
        ],
        [("first_day", {"type": dt.date.fromisoformat, "help": "the date of d_1"})],
    )
    def backfill(self):
        """add older history from a sheet with one column per day"""
        wide_df = self.spark.read.csv(self.args.sheet, header=True)
        history_df = wide_to_long(wide_df, self.args.first_day)
        incremental.backfill(self.warehouse, history_df, self.args.sheet)

    @command(_WAREHOUSE_OPTIONS, _INGEST_OPTIONS, _MODEL_OPTIONS, _OUTPUT_OPTIONS)
    def restate(self):
        """load CSV files, score the days that they add or alter, and show the alert changes"""
        model_args = self.args.model, self.args.version
        self._deliver(
            corrections.restate_predictions(
                self.warehouse, self._records(), *model_args
            )
        )

    @command(_WAREHOUSE_OPTIONS, _LOAD_DATE_OPTIONS)
    def withdraw(self):
        """take back the loads of a period, and repair silver and gold"""
        result = corrections.withdraw_loads(
            self.warehouse, self.args.first_day, self.args.last_day
        )
        print(
            {
                "withdrawn": result.n_withdrawn,
                "deleted": result.n_deleted,
                "updated": result.n_updated,
            }
        )

    @command(_WAREHOUSE_OPTIONS, _FOREST_OPTIONS, _PERIOD_OPTIONS)
    def train(self):
        """fit the forest on gold and record the run"""
        print(training.train(self.warehouse, self._forest(), self._periods()).run_id)

    @command(
        _WAREHOUSE_OPTIONS,
        _MODEL_NAME_OPTIONS,
        [("--run", {"help": "default: the newest run"})],
    )
    def register(self):
        """make a recorded run the next version and the Champion"""
        print(training.register(self.warehouse, self.args.run, self.args.model))

    @command(_WAREHOUSE_OPTIONS, [("version", {"type": int})], _MODEL_NAME_OPTIONS)
    def promote(self):
        """make a registered version the Champion"""
        training.promote_version(self.warehouse, self.args.version, self.args.model)

    @command(_WAREHOUSE_OPTIONS, _MODEL_NAME_OPTIONS, _PERIOD_OPTIONS)
    def tune(self):
        """compare forests of several sizes and promote the best"""
        print(
            training.tune_hyperparameters(
                self.warehouse, periods=self._periods(), name=self.args.model
            )[0]
        )

    @command(
        _WAREHOUSE_OPTIONS,
        _MODEL_OPTIONS,
        [
            (
                "--only-new",
                {"action": "store_true", "help": "skip what this version has scored"},
            )
        ],
    )
    def score(self):
        """forecast gold and append the predictions"""
        args = self.args
        print(
            scoring.score(
                self.warehouse, args.model, args.version, args.only_new
            ).n_rows
        )

    @command(_WAREHOUSE_OPTIONS, _MODEL_OPTIONS)
    def model_info(self):
        """show which version would be served, and what real-time scoring loaded and when"""
        registry_df = self.warehouse.table(specs.MODEL_REGISTRY).read()
        print(resolve_version(registry_df, self.args.model, self.args.version).asDict())
        if session := requests.get_latest_session(self.warehouse):
            print(
                session.asDict()
                | {"loaded_at": session.loaded_at.astimezone().isoformat()}
            )

    @command(
        _WAREHOUSE_OPTIONS,
        [
            (
                "requests",
                {"help": "folder of JSON lines with request_id, received_at and body"},
            )
        ],
        [("answers", {"help": "folder that the JSON answers are added to"})],
        _MODEL_OPTIONS,
    )
    def answer(self):
        """answer the forecast requests in JSON files"""
        args = self.args
        folders = (args.requests, args.answers)
        model_args = (args.model, args.version)
        print(
            request_files.process_request_files(
                self.warehouse, *folders, *model_args
            )._asdict()
        )

    @command(_WAREHOUSE_OPTIONS, _LANDING_OPTIONS, _TRIGGER_OPTIONS)
    def stream_files(self):
        """load CSV files into bronze as they land"""
        files_df = csv_files.stream_landing_folder(self.spark, self.args.landing)
        ingest.ingest_files(
            self.warehouse, files_df, self.args.every
        ).awaitTermination()

    @command(_WAREHOUSE_OPTIONS, _TRIGGER_OPTIONS)
    def stream_demand(self):
        """keep silver, gold, shock alerts and store windows current from bronze"""
        updates = [
            demand.update_silver,
            demand.update_gold,
            demand.update_shock_alerts,
            demand.update_store_windows,
        ]
        bronze_df = self.warehouse.bronze.read_stream()
        query = demand.start_demand_stream(
            self.warehouse, bronze_df, updates, every=self.args.every
        )
        query.awaitTermination()

    @command(_WAREHOUSE_OPTIONS, _MODEL_OPTIONS, _TRIGGER_OPTIONS)
    def stream_forecasts(self):
        """keep each series' latest features and forecast current from bronze"""
        updates = [demand.update_latest_forecasts(self._model())]
        bronze_df = self.warehouse.bronze.read_stream()
        query = demand.start_demand_stream(
            self.warehouse, bronze_df, updates, "forecasts", self.args.every
        )
        query.awaitTermination()

    @command(_WAREHOUSE_OPTIONS, _DATA_DIR_OPTIONS, _MODEL_OPTIONS, _TRIGGER_OPTIONS)
    def stream_requests(self):
        """answer the forecast requests that appear in predict_requests.parquet"""
        model = self._model()
        requests_df = DataFolder(self.spark, self.args.data_dir).stream(
            "predict_requests"
        )
        requests.serve_requests(
            self.warehouse, requests_df, model, self.args.every
        ).awaitTermination()

    @command(_WAREHOUSE_OPTIONS, _TRIGGER_OPTIONS)
    def stream_monitor(self):
        """keep hourly figures on the requests that stream-requests handles"""
        requests.monitor_requests(self.warehouse, self.args.every).awaitTermination()

    @command(_WAREHOUSE_OPTIONS, _DATA_DIR_OPTIONS, _TRIGGER_OPTIONS)
    def stream_actuals(self):
        """match answered requests with the reports that appear in request_actuals.parquet"""
        actuals_df = DataFolder(self.spark, self.args.data_dir).stream(
            "request_actuals"
        )
        requests.match_actuals(
            self.warehouse, actuals_df, every=self.args.every
        ).awaitTermination()

    @command(_WAREHOUSE_OPTIONS, [("name", {"choices": REPORTS})], _OUTPUT_OPTIONS)
    def report(self):
        """run a report on the stored tables"""
        self._deliver(REPORTS[self.args.name](self.warehouse))

    @command(_DATA_DIR_OPTIONS, [("name", {"choices": QUERIES})], _OUTPUT_OPTIONS)
    def query(self):
        """run a job or report on Parquet extracts"""
        self._deliver(QUERIES[self.args.name](self.spark, self.args.data_dir))

    @command(_WAREHOUSE_OPTIONS, _OUTPUT_FOLDER_OPTIONS)
    def export(self):
        """write silver as CSV files"""
        csv_files.write_export(self.warehouse.silver.read(), self.args.folder)

    def _records(self) -> DataFrame:
        if self.args.bulk:
            return csv_files.read_bulk_records(self.spark, self.args.landing)
        return csv_files.parse_file_records(
            csv_files.read_landing_folder(self.spark, self.args.landing)
        )

    def _model(self) -> ServingModel:
        return scoring.serving_model(self.warehouse, self.args.model, self.args.version)

    def _forest(self) -> ForestSettings:
        return ForestSettings(
            self.args.n_estimators, self.args.max_depth, self.args.random_state
        )

    def _periods(self) -> Periods:
        return Periods(self.args.train_start, self.args.train_end, self.args.valid_end)

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwave", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__
            )
            subparser.set_defaults(method=method)
            for flag, kwargs in method.options:
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwave").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    with scratch_scope():
        args.method(Commands(spark, args))
