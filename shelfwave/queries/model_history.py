"""Queries over training runs and registered model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwave.models import registry, runs
from shelfwave.plans import training
from shelfwave.queries.inputs import QueryInputs
from shelfwave.sources import specs

MODEL_DEFAULTS_SQL = """
    SELECT model_name, max_by(version, promoted_at) FILTER (alias = 'Champion') AS champion,
           max(version) AS highest
    FROM model_registry GROUP BY model_name"""

MODEL_VERSIONS_SQL = f"""
    SELECT DISTINCT model_name, version, run_id, champion, highest
    FROM model_registry JOIN ({MODEL_DEFAULTS_SQL}) USING (model_name)"""


def register_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the latest training run as a new Champion version, then list all versions."""
    warehouse = QueryInputs(spark, data_dir).warehouse(
        reading=[specs.TRAINING_RUNS], extending=[specs.MODEL_REGISTRY]
    )
    version = training.register(warehouse)
    is_new = (col("model_name") == registry.MODEL_NAME) & (col("version") == version)
    versions_df = registry.model_versions(warehouse.table(specs.MODEL_REGISTRY).read())
    return versions_df.withColumn("is_new", is_new)


REGISTER_LATEST_RUN_SQL = f"""
    SELECT model_name, version, run_id,
           model_name <> 'next_day_demand' AND version IS NOT DISTINCT FROM champion AS is_champion,
           false AS is_new
    FROM ({MODEL_VERSIONS_SQL})
    UNION ALL
    SELECT 'next_day_demand', coalesce(max(version), 0) + 1,
           (SELECT run_id FROM training_runs ORDER BY start_time DESC, run_id LIMIT 1), true, true
    FROM model_registry WHERE model_name = 'next_day_demand'"""


def resolve_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model's default version and explicit versions 2 and 10 to their runs."""
    return registry.resolve_versions(
        QueryInputs(spark, data_dir).read("model_registry"), [None, 2, 10]
    )


RESOLVE_MODEL_VERSIONS_SQL = f"""
    SELECT asked.model_name, requested, version, run_id,
           CASE WHEN version IS NULL THEN 'not_found' WHEN requested <> 'default' THEN 'explicit'
                WHEN asked.champion IS NULL THEN 'latest' ELSE 'champion' END AS resolved_by
    FROM (SELECT *, unnest(['default', '2', '10']) AS requested FROM ({MODEL_DEFAULTS_SQL})) asked
    LEFT JOIN ({MODEL_VERSIONS_SQL}) known ON known.model_name = asked.model_name
     AND version = coalesce(try_cast(requested AS INT), asked.champion, asked.highest)"""


def training_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List training runs with their hyperparameters, metrics, MAE rank and promotion status."""
    inputs = QueryInputs(spark, data_dir)
    return runs.run_history(inputs.read("training_runs"), inputs.read("model_registry"))


TRAINING_RUN_HISTORY_SQL = """
    SELECT run_id, start_time, params.n_estimators, params.max_depth, metrics.mae, metrics.rmse,
           CASE WHEN isfinite(metrics.mae) THEN (
               SELECT 1 + count(*) FROM training_runs other
               WHERE isfinite(other.metrics.mae) AND other.metrics.mae < run.metrics.mae
           ) END::INT AS mae_rank,
           (SELECT count(DISTINCT (model_name, version)) FROM model_registry
            WHERE run_id = run.run_id) AS n_versions,
           run_id IN (SELECT run_id FROM model_registry WHERE alias = 'Champion') AS was_champion
    FROM training_runs run"""
