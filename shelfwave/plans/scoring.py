"""Batch scoring jobs for the gold table and for logged requests."""

import datetime as dt
import pickle
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwave.models.forest import load_forests
from shelfwave.models.registry import MODEL_NAME, resolve_version
from shelfwave.models.serving import ServingModel
from shelfwave.operators.features import filter_scorable_rows
from shelfwave.operators.prediction_review import compact_predictions
from shelfwave.operators.requests import (
    score_requests,
    filter_rejected_requests,
    validate_requests,
)
from shelfwave.operators.scoring import not_yet_scored, score_gold
from shelfwave.plans.training import CUSTOM_MODEL_FILE, get_run_folder
from shelfwave.sources import specs
from shelfwave.sources.folders import materialize, scratch_scope
from shelfwave.sources.warehouse import Warehouse

# Shuffling and joining a row costs an order of magnitude more than scanning it.
_SHORT_LOG_SHARE = 0.1


@dataclass(frozen=True)
class ScoringRun:
    """Result of a scoring run: ``n_rows`` predictions from ``model``, timestamped ``scored_at``."""

    model: ServingModel
    scored_at: dt.datetime
    n_rows: int
    rows: DataFrame


def serving_model(
    warehouse: Warehouse, name: str = MODEL_NAME, version: int | None = None
) -> ServingModel:
    """Load the requested model version, defaulting to the Champion and then the latest version.

    The model may be a random forest or a custom model. Raises if no version is found.
    """
    resolved = resolve_version(
        warehouse.table(specs.MODEL_REGISTRY).read(), name, version
    )
    folder = get_run_folder(warehouse, resolved.run_id)
    if folder.has(CUSTOM_MODEL_FILE):
        predictor = pickle.loads(folder.read_bytes(CUSTOM_MODEL_FILE))
    else:
        nodes_df = warehouse.table(specs.FOREST_NODES).read()
        (predictor,) = load_forests(nodes_df, [resolved.run_id]).values()
    return ServingModel(predictor, name, str(resolved.version))


def score(
    warehouse: Warehouse,
    model: ServingModel | str = MODEL_NAME,
    version: int | None = None,
    only_new: bool = False,
    show: Sequence[str] = (),
) -> ScoringRun:
    """Score every complete gold row and append the predictions.

    ``model`` is a loaded model or a registered model name. With ``only_new``, series-days already
    scored by this version are skipped, making reruns idempotent. The returned ``rows`` also
    include the gold columns listed in ``show``.
    """
    if isinstance(model, str):
        model = serving_model(warehouse, model, version)
    gold_df = warehouse.gold.read()
    predictions_table = warehouse.predictions
    if only_new:
        # A partial write could contain only one of a day's two values, making the day look scored.
        predictions_table.finish_interrupted_writes()
        is_small_log = (
            predictions_table.n_bytes() < _SHORT_LOG_SHARE * warehouse.gold.n_bytes()
        )
        gold_df = not_yet_scored(
            filter_scorable_rows(gold_df), predictions_table.read(), model, is_small_log
        )

    scored_at = dt.datetime.now(dt.UTC)
    scored_df = score_gold(gold_df, model).withColumn("scored_at", lit(scored_at))
    if show:
        scored_df = materialize(
            scored_df.select(*predictions_table.spec.columns, *show)
        )
    n_rows = (
        predictions_table.append_once(scored_df)
        if only_new
        else predictions_table.append(scored_df, in_bulk=True)
    )
    written_df = predictions_table.read().where(col("scored_at") == scored_at)
    if not n_rows:
        written_df = written_df.limit(0)
    return ScoringRun(model, scored_at, n_rows, scored_df if show else written_df)


def rebuild_compact_predictions(warehouse: Warehouse) -> int:
    """Rebuild the table of the latest prediction per model version, series and day."""
    latest_df = compact_predictions(warehouse.predictions.read())
    return warehouse.table(specs.COMPACT_PREDICTIONS).replace(latest_df)


def record_rejected_requests(warehouse: Warehouse, validated_df: DataFrame) -> int:
    """Insert rejected requests with their bodies and errors, skipping ids already stored."""
    rejected_table = warehouse.table(specs.REJECTED_REQUESTS)
    return rejected_table.insert_missing(
        filter_rejected_requests(validated_df), ["request_id"]
    )


def process_requests(
    warehouse: Warehouse,
    requests_df: DataFrame,
    model: ServingModel,
    session_no: int | None = None,
) -> int:
    """Store a rejection or response for each pending request; return the number of new responses."""
    with scratch_scope():
        validated_df = materialize(validate_requests(requests_df))
        record_rejected_requests(warehouse, validated_df)
        responses_table = warehouse.table(specs.RESPONSES)
        pending_df = responses_table.missing(validated_df, ["request_id"])
        responses_df = score_requests(pending_df, model)
        return responses_table.append(
            responses_df.withColumn("session_no", lit(session_no))
        )
