"""Queries over the model registry, an append-only log of versions and alias assignments.

For each model name, an alias points to the latest row that has it. A rollback appends an older
version again, so the Champion is not necessarily the highest version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, when

from shelfwave.models.forest import load_forests
from shelfwave.models.serving import ServingModel

MODEL_NAME = "next_day_demand"
CHAMPION_ALIAS = "Champion"


def model_versions(registry: DataFrame) -> DataFrame:
    """Return one row per model name and version, with its run ID and current Champion status."""
    promoted_at = F.max(when(col("alias") == CHAMPION_ALIAS, col("promoted_at")))
    latest_promoted_at = F.max("crowned_at").over(Window.partitionBy("model_name"))
    return (
        registry.groupBy("model_name", "version", "run_id")
        .agg(promoted_at.alias("crowned_at"))
        .withColumn(
            "is_champion", coalesce(col("crowned_at") == latest_promoted_at, lit(False))
        )
        .drop("crowned_at")
    )


def resolve_versions(
    registry: DataFrame, requested_versions: Sequence[int | None]
) -> DataFrame:
    """Resolve each requested version to the version and run to load, for every model name.

    An explicit version resolves to itself, or to null if it does not exist. None resolves to the
    Champion, falling back to the highest version.
    """
    requested = col("asked")
    candidate = when(
        requested.isNull() | (requested == col("version")),
        struct("is_champion", "version", "run_id"),
    )
    resolved_by = (
        when(isnull("chosen"), "not_found")
        .when(requested.isNotNull(), "explicit")
        .when(col("chosen.is_champion"), "champion")
        .otherwise("latest")
    )
    return (
        model_versions(registry)
        .withColumn("asked", explode(lit(list(requested_versions)).cast("array<int>")))
        .groupBy("model_name", "asked")
        .agg(F.max(candidate).alias("chosen"))
        .select(
            "model_name",
            coalesce(requested.cast("string"), lit("default")).alias("requested"),
            "chosen.version",
            "chosen.run_id",
            resolved_by.alias("resolved_by"),
        )
    )


def resolve_version(
    registry: DataFrame, name: str = MODEL_NAME, version: int | None = None
) -> Row:
    """Return the ``resolve_versions`` row for one model, or raise ``LookupError`` if not found."""
    resolved = resolve_versions(
        registry.where(col("model_name") == name), [version]
    ).first()
    if resolved is None or resolved.version is None:
        version_label = "version" if version is None else f"version {version}"
        raise LookupError(f"The registry has no {version_label} of the model {name!r}")
    return resolved


def load_serving_model(
    registry: DataFrame,
    forest_nodes: DataFrame,
    name: str = MODEL_NAME,
    version: int | None = None,
) -> ServingModel:
    """Load the requested version, defaulting to the Champion and then to the highest version."""
    resolved = resolve_version(registry, name, version)
    forest = load_forests(forest_nodes, [resolved.run_id])[resolved.run_id]
    return ServingModel(forest, name, str(resolved.version))
