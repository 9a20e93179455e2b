"""Evaluation of logged predictions against actuals: alert quality and forecast error.

A null model name or version is treated as a distinct grouping value throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from shelfwave.columns import (
    MODEL_COLUMNS,
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from shelfwave.functions.scores import is_finite, mae, rmse
from shelfwave.operators.cleaning import aggregate_daily_demand
from shelfwave.operators.reports import QUANTILE_ACCURACY
from shelfwave.operators.shocks import is_shock
from shelfwave.operators.slicing import repartition_by_row_count, with_running_totals
from shelfwave.sources.folders import materialize

SWEEP_THRESHOLDS = tuple(step / 2 for step in range(1, 13))


def compact_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate to the latest prediction per model version, series and day.

    ``n_logged`` counts the rows before deduplication. Ties are broken by the highest forecast,
    then score, then flag.
    """
    latest = F.max(struct("scored_at", "y_hat", "shock_score", "is_shock_pred"))
    return (
        predictions.groupBy(*MODEL_COLUMNS, *SERIES_DAY_KEYS)
        .agg(latest.alias("latest"), count("*").alias("n_logged"))
        .select("*", "latest.*")
        .select(*PREDICTION_COLUMNS, "scored_at", "n_logged")
    )


def _with_precision_and_recall(
    counts_df: DataFrame, n_alerts: Column, n_shocks: Column
) -> DataFrame:
    return counts_df.withColumns(
        {
            "precision_shock": try_divide("true_positives", n_alerts),
            "recall_shock": try_divide("true_positives", n_shocks),
        }
    )


def shock_hit_rate(predictions: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute alert precision and recall per model version against gold's ``is_shock_label``.

    Every prediction, including reruns, counts once per gold row with the same series and day, or
    once without a label if there is no match. Both sides are pre-aggregated and their counts
    multiplied, which avoids the fan-out of a many-to-many join.
    """
    logged_dates_df = broadcast(predictions.select("date").distinct())
    gold = gold.join(logged_dates_df, "date", "left_semi")
    predictions = repartition_by_row_count(
        predictions, SERIES_DAY_KEYS, predictions.count()
    )
    alerts_df = predictions.groupBy(*MODEL_COLUMNS, *SERIES_DAY_KEYS).agg(
        count("*").alias("n_logged"),
        F.sum("is_shock_pred").alias("flag_sum"),
        count_if(col("is_shock_pred") == 1).alias("n_alerts"),
    )
    labels_df = gold.groupBy(*SERIES_DAY_KEYS).agg(
        count("*").alias("n_labels"), F.sum("is_shock_label").alias("n_shocks")
    )
    fan_out = coalesce("n_labels", lit(1))
    counts_df = (
        alerts_df.join(labels_df, SERIES_DAY_KEYS, "left")
        .groupBy(*MODEL_COLUMNS)
        .agg(
            F.sum(col("n_logged") * fan_out).alias("total_scored"),
            F.sum(col("flag_sum") * fan_out).alias("predicted_shocks"),
            F.sum(col("n_logged") * col("n_shocks")).alias("actual_shocks"),
            F.sum(col("n_alerts") * zeroifnull("n_shocks")).alias("true_positives"),
        )
    )
    metrics_df = _with_precision_and_recall(
        counts_df, col("predicted_shocks"), col("actual_shocks")
    )
    return metrics_df.orderBy(desc("model_version"), "model_name")


def predictions_with_labels(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Join the latest prediction per model version, series and day to that day's label.

    ``outcome`` is hit, false_alarm, miss, quiet, or unknown if either flag is missing. A day is
    labelled a shock if any of its readings is one, so the join never duplicates a prediction.
    """

    def matches_flags(predicted: int, actual: int) -> Column:
        return (col("is_shock_pred") == predicted) & (col("is_shock_label") == actual)

    outcome = (
        when(matches_flags(1, 1), "hit")
        .when(matches_flags(1, 0), "false_alarm")
        .when(matches_flags(0, 1), "miss")
        .when(matches_flags(0, 0), "quiet")
        .otherwise("unknown")
    )
    labels_df = labelled.groupBy(*SERIES_DAY_KEYS).agg(
        F.max("is_shock_label").alias("is_shock_label")
    )
    return (
        compact_predictions(predictions)
        .join(labels_df, SERIES_DAY_KEYS, "left")
        .select(
            *MODEL_COLUMNS,
            *SERIES_DAY_KEYS,
            "shock_score",
            "is_shock_pred",
            "is_shock_label",
        )
        .withColumn("outcome", outcome)
    )


def hit_rate_by_store(reviewed: DataFrame) -> DataFrame:
    """Compute precision and recall per model version and store from ``predictions_with_labels``."""
    outcome_by_column = {
        "n_unknown": "unknown",
        "true_positives": "hit",
        "false_positives": "false_alarm",
        "false_negatives": "miss",
    }
    counts_df = reviewed.groupBy(*MODEL_COLUMNS, "store_id").agg(
        count("*").alias("total_scored"),
        *(
            count_if(col("outcome") == outcome).alias(name)
            for name, outcome in outcome_by_column.items()
        ),
    )
    true_positives = col("true_positives")
    return _with_precision_and_recall(
        counts_df,
        true_positives + col("false_positives"),
        true_positives + col("false_negatives"),
    )


def _filter_scored_and_labelled(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(is_finite("shock_score") & col("is_shock_label").isNotNull())


def threshold_sweep(
    reviewed: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Compute alert volume, precision and recall per model version and threshold in one pass."""

    def count_at_threshold(threshold: float) -> Column:
        is_alert = col("shock_score") >= threshold
        return struct(
            lit(float(threshold)).alias("threshold"),
            count("*").alias("n_scored"),
            count_if(is_shock()).alias("n_shocks"),
            count_if(is_alert).alias("n_alerts"),
            count_if(is_alert & is_shock()).alias("true_positives"),
        )

    counts_df = (
        _filter_scored_and_labelled(reviewed)
        .groupBy(*MODEL_COLUMNS)
        .agg(array(*map(count_at_threshold, thresholds)).alias("sweep"))
        .select(*MODEL_COLUMNS, inline("sweep"))
    )
    return _with_precision_and_recall(counts_df, col("n_alerts"), col("n_shocks"))


def score_auc(reviewed: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each model version."""
    positives = col("shocks")
    negatives = col("normal")
    score_counts_df = materialize(
        _filter_scored_and_labelled(reviewed)
        .groupBy(*MODEL_COLUMNS, (-col("shock_score")).alias("highest_first"))
        .agg(
            count_if(is_shock()).alias("shocks"), count_if(~is_shock()).alias("normal")
        )
    )
    running_totals = {"shocks_so_far": positives, "rows_so_far": positives + negatives}
    cumulative_positives = col("shocks_so_far")
    mann_whitney_u = F.sum(negatives * (cumulative_positives - positives / 2))
    precision_sum = F.sum(positives * (cumulative_positives / col("rows_so_far")))
    return (
        with_running_totals(
            score_counts_df, MODEL_COLUMNS, ["highest_first"], running_totals
        )
        .groupBy(*MODEL_COLUMNS)
        .agg(
            F.sum(positives).alias("n_shocks"),
            F.sum(negatives).alias("n_normal"),
            try_divide(
                mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            try_divide(precision_sum, F.sum(positives)).alias("average_precision"),
        )
    )


def forecast_error_by_week(predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute each model version's weekly error of its latest forecasts against next-day demand."""
    actuals_df = aggregate_daily_demand(silver).select(
        date_sub("date", 1).alias("date"), *SERIES_KEYS, col("demand").alias("actual")
    )
    return (
        compact_predictions(predictions)
        .where(is_finite("y_hat"))
        .join(actuals_df, SERIES_DAY_KEYS, "left")
        .groupBy(*MODEL_COLUMNS, trunc("date", "week").alias("week_start"))
        .agg(
            count("*").alias("n_forecasts"),
            count("actual").alias("n_matched"),
            mae("y_hat", "actual").alias("mae"),
            rmse("y_hat", "actual").alias("rmse"),
            avg(col("y_hat") - col("actual")).alias("bias"),
        )
    )


def approx_alert_thresholds(
    predictions: DataFrame, alert_rate: float = 0.01
) -> DataFrame:
    """Estimate the score threshold per store that would flag ``alert_rate`` of its rows."""
    return predictions.groupBy("store_id").agg(
        count("*").alias("n_scored"),
        count_if(col("is_shock_pred") == 1).alias("n_alerts"),
        percentile_approx("shock_score", 1 - alert_rate, QUANTILE_ACCURACY).alias(
            "threshold"
        ),
    )
