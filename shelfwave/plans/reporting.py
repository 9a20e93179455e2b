"""Registry of named reports computed directly from warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwave.models import clustering, registry, runs, smoothing, trend
from shelfwave.models.training import train_valid_split, validation_rows
from shelfwave.operators import (
    clipping,
    detector_trials,
    incidents,
    level_shifts,
    model_checks,
    planning,
    prediction_review,
    quality,
    recovery,
    reports,
    scoring,
    shocks,
)
from shelfwave.plans.scoring import serving_model
from shelfwave.sources import specs
from shelfwave.sources.warehouse import Warehouse

Report = Callable[[Warehouse], DataFrame]


def _stored(spec: specs.TableSpec) -> Report:
    return lambda warehouse: warehouse.table(spec).read()


def _make_report(operator: Callable[..., DataFrame], *loaders: Callable) -> Report:
    return lambda warehouse: operator(*(load(warehouse) for load in loaders))


def _read_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {spec.name: warehouse.table(spec).read() for spec in specs.LAYERS}


_bronze, _silver, _gold, _predictions = map(_stored, specs.LAYERS)
_runs = _stored(specs.TRAINING_RUNS)
_registry = _stored(specs.MODEL_REGISTRY)
_labelled_readings = _make_report(shocks.prior_window_shocks, _silver)
_labelled_predictions = _make_report(
    prediction_review.predictions_with_labels, _predictions, _labelled_readings
)
_validation_rows = _make_report(validation_rows, _make_report(train_valid_split, _gold))

REPORTS: dict[str, Report] = {
    "layer_row_counts": _make_report(reports.layer_row_counts, _read_layers),
    "source_file_audit": _make_report(quality.source_file_audit, _bronze),
    "conflicting_day_values": _make_report(quality.conflicting_day_values, _bronze),
    "late_arrival_profile": _make_report(quality.late_arrival_profile, _bronze),
    "store_feed_coverage": _make_report(quality.store_feed_coverage, _silver),
    "demand_by_weekday": _make_report(reports.demand_by_weekday, _gold),
    "monthly_seasonality": _make_report(reports.monthly_seasonality, _gold),
    "most_volatile_series": _make_report(reports.most_volatile_series, _gold),
    "approx_demand_quantiles": _make_report(reports.approx_demand_quantiles, _silver),
    "approx_active_series": _make_report(reports.approx_active_series, _silver),
    "top_shocks": _make_report(reports.top_shocks, _gold),
    "prior_window_shocks": _labelled_readings,
    "robust_shock_scores": _make_report(shocks.robust_shock_scores, _silver),
    "weekday_adjusted_shocks": _make_report(shocks.weekday_adjusted_shocks, _silver),
    "top_shocks_per_store": _make_report(
        incidents.top_shocks_per_store, _labelled_readings
    ),
    "store_wide_shock_days": _make_report(
        incidents.store_wide_shock_days, _labelled_readings
    ),
    "item_shock_waves": _make_report(incidents.item_shock_waves, _labelled_readings),
    "shock_impact_rollup": _make_report(
        incidents.shock_impact_rollup, _labelled_readings
    ),
    "shock_recovery_time": _make_report(recovery.shock_recovery_time, _silver),
    "zero_demand_runs": _make_report(incidents.zero_demand_runs, _silver),
    "cusum_level_shifts": _make_report(level_shifts.cusum_level_shifts, _silver),
    "clipped_series_baseline": _make_report(clipping.clipped_series_baseline, _silver),
    "fit_series_smoothing": _make_report(smoothing.fit_smoothing, _silver),
    "fit_series_trend": _make_report(trend.fit_trend, _silver),
    "cluster_weekly_profiles": _make_report(
        clustering.cluster_profiles, _make_report(clustering.weekly_profiles, _silver)
    ),
    "repair_demand_history": _make_report(planning.repaired_history, _silver),
    "classify_demand_patterns": _make_report(planning.demand_patterns, _silver),
    "planted_shock_recall": _make_report(
        detector_trials.planted_shock_recall, _silver, serving_model
    ),
    "shock_hit_rate": _make_report(
        prediction_review.shock_hit_rate, _predictions, _gold
    ),
    "predictions_with_labels": _labelled_predictions,
    "prior_label_hit_rate": _make_report(
        prediction_review.hit_rate_by_store, _labelled_predictions
    ),
    "shock_threshold_sweep": _make_report(
        prediction_review.threshold_sweep, _labelled_predictions
    ),
    "shock_score_auc": _make_report(prediction_review.score_auc, _labelled_predictions),
    "forecast_error_by_week": _make_report(
        prediction_review.forecast_error_by_week, _predictions, _silver
    ),
    "model_versions": _make_report(registry.model_versions, _registry),
    "training_run_history": _make_report(runs.run_history, _runs, _registry),
    "compare_registered_versions": _make_report(
        model_checks.compare_versions,
        _validation_rows,
        _registry,
        _stored(specs.FOREST_NODES),
    ),
    "series_forecast_skill": _make_report(
        model_checks.series_forecast_skill, _validation_rows, serving_model
    ),
    "forecast_intervals": _make_report(
        scoring.forecast_intervals, _gold, serving_model
    ),
    "explain_forecasts": _make_report(scoring.explain_alerts, _gold, serving_model),
    "recursive_week_forecast": _make_report(
        scoring.recursive_forecast, _silver, serving_model
    ),
}
