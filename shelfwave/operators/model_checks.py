"""Model monitoring: version comparison, forecast skill and feature drift."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    struct,
    try_divide,
)

from shelfwave.columns import DEMAND_FEATURES, SERIES_KEYS, TARGET
from shelfwave.functions.scores import mae, rmse, shock_flag
from shelfwave.models.forest import load_forests
from shelfwave.models.registry import MODEL_NAME, model_versions, resolve_version
from shelfwave.models.serving import ServingModel
from shelfwave.operators.scoring import surprise

DRIFT_BIN_EDGES = (1, 2, 4, 8, 16, 32, 64, 128)
_VERSIONS_PER_PASS = 16


def compare_versions(
    valid: DataFrame,
    registry: DataFrame,
    forest_nodes: DataFrame,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Compute error metrics and alert counts for every registered version on the same validation rows.

    ``n_changed_flags`` counts the rows that a version flags differently from the serving version.
    Versions are evaluated in batches, with one pass over the rows per batch.
    """
    serving_version = resolve_version(registry, name)

    def alert_flag(version: Row) -> Column:
        return shock_flag(surprise(f"y_hat_{version.version}"))

    def build_summary(version: Row) -> Column:
        y_hat = f"y_hat_{version.version}"
        return struct(
            lit(version.version).alias("version"),
            lit(version.run_id).alias("run_id"),
            lit(version.version == serving_version.version).alias("is_serving"),
            count("*").alias("n_valid"),
            F.round(mae(y_hat, TARGET), 4).alias("mae"),
            F.round(rmse(y_hat, TARGET), 4).alias("rmse"),
            count_if(alert_flag(version) == 1).alias("n_alerts"),
            count_if(alert_flag(version) != alert_flag(serving_version)).alias(
                "n_changed_flags"
            ),
        )

    def evaluate_batch(batch: Sequence[Row]) -> DataFrame:
        required_versions = [serving_version, *batch]
        forests = load_forests(
            forest_nodes, {version.run_id for version in required_versions}
        )
        forecasts = {
            f"y_hat_{version.version}": ServingModel(forests[version.run_id]).forecast()
            for version in required_versions
        }
        summaries = array(*map(build_summary, batch)).alias("summaries")
        return valid.withColumns(forecasts).agg(summaries).select(inline("summaries"))

    versions = model_versions(
        registry.where(col("model_name") == name)
    ).toLocalIterator()
    return reduce(
        DataFrame.unionByName,
        map(evaluate_batch, batched(versions, _VERSIONS_PER_PASS)),
    )


def series_forecast_skill(valid: DataFrame, model: ServingModel) -> DataFrame:
    """Compare the model's MAE per series with the naive (last value) and rolling mean baselines.

    ``relative_mae`` is below 1 where the model outperforms the naive forecast.
    """
    return (
        model.with_forecast(valid)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_valid"),
            mae("y_hat", TARGET).alias("model_mae"),
            mae("demand", TARGET).alias("naive_mae"),
            mae("rolling_mean_7", TARGET).alias("rolling_mae"),
        )
        .withColumn("relative_mae", try_divide("model_mae", "naive_mae"))
    )


def feature_drift(
    train_df: DataFrame,
    requests_df: DataFrame,
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
) -> DataFrame:
    """Compute histograms of the demand features in training data and live requests, with their
    population stability index ``psi``.

    ``bin_no`` is the number of edges at or below the value rounded to 6 decimal places. Additive
    smoothing of 0.5 per bin keeps the logarithm defined for empty bins.
    """
    n_bins = len(bin_edges) + 1

    def assign_bins(df: DataFrame, n_train: int, n_requests: int) -> DataFrame:
        # Lowering the edges by half the last decimal place is equivalent to rounding every value.
        edge_indicators = [
            (col("value") >= round(edge - 5e-7, 7)).cast("int") for edge in bin_edges
        ]
        return df.unpivot([], DEMAND_FEATURES, "feature", "value").select(
            "feature",
            sum(edge_indicators).alias("bin_no"),
            lit(n_train).alias("n_train"),
            lit(n_requests).alias("n_requests"),
        )

    all_bins_df = train_df.sparkSession.range(n_bins, numPartitions=1).select(
        explode(lit(DEMAND_FEATURES)), col("id").cast("int"), lit(0), lit(0)
    )
    counts_df = (
        assign_bins(train_df, 1, 0)
        .union(assign_bins(requests_df, 0, 1))
        .union(all_bins_df)
        .groupBy("feature", "bin_no")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_requests").alias("n_requests"))
    )
    feature_window = Window.partitionBy("feature")

    def smoothed_share(count_col: str) -> Column:
        return (col(count_col) + 0.5) / (
            F.sum(count_col).over(feature_window) + 0.5 * n_bins
        )

    expected = col("train_share")
    actual = col("request_share")
    return counts_df.withColumns(
        {
            "train_share": smoothed_share("n_train"),
            "request_share": smoothed_share("n_requests"),
        }
    ).withColumn(
        "psi", F.sum((actual - expected) * log(actual / expected)).over(feature_window)
    )
