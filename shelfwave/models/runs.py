"""Queries over the training run history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, desc

from shelfwave.functions.scores import is_finite
from shelfwave.models.registry import CHAMPION_ALIAS
from shelfwave.operators.slicing import with_running_totals


def get_latest_run_id(runs: DataFrame) -> str:
    """Return the ID of the last run started, regardless of metrics. Ties go to the smallest ID."""
    latest_run = runs.orderBy(desc("start_time"), "run_id").select("run_id").first()
    if latest_run is None:
        raise LookupError("No such training run is recorded")
    return latest_run.run_id


def run_history(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each run with its hyperparameters, error metrics, MAE rank and promotion status."""
    runs = runs.select(
        "run_id",
        "start_time",
        "params.n_estimators",
        "params.max_depth",
        "metrics.mae",
        "metrics.rmse",
    )
    mae_counts_df = runs.where(is_finite("mae")).groupBy("mae").count()
    ranks_df = with_running_totals(
        mae_counts_df, [], ["mae"], {"so_far": col("count")}
    ).select("mae", (col("so_far") - col("count") + 1).cast("int").alias("mae_rank"))
    promotions_df = registry.groupBy("run_id").agg(
        count_distinct("model_name", "version").alias("n_versions"),
        bool_or(col("alias") == CHAMPION_ALIAS).alias("was_champion"),
    )
    return (
        runs.join(ranks_df, "mae", "left")
        .join(promotions_df, "run_id", "left")
        .select(*runs.columns, "mae_rank", "n_versions", "was_champion")
        .fillna({"n_versions": 0, "was_champion": False})
    )
