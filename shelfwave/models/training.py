"""Time-based splitting, training and evaluation of the global next-day random forest."""

import datetime as dt
from dataclasses import dataclass, replace

import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfwave.columns import FEATURES, NODE_COLUMNS, READING_COLUMNS, TARGET
from shelfwave.functions.scores import mae, rmse
from shelfwave.models.export import export_forest
from shelfwave.models.forest import LEAF, MAX_NODES
from shelfwave.models.growth import MIN_LEAF_ROWS, ForestSettings, grow_forest
from shelfwave.models.histograms import NO_SPLIT, add_leaf_nodes
from shelfwave.models.serving import ServingModel
from shelfwave.sources.folders import materialize


@dataclass(frozen=True)
class FittedForest:
    """A trained forest's nodes, each with its sample count ``n`` and split score ``merit``."""

    nodes: pd.DataFrame
    settings: ForestSettings

    def cut_to(self, settings: ForestSettings) -> "FittedForest":
        """Truncate the forest to fewer trees or a smaller depth.

        This matches retraining on the same rows: a tree's bootstrap sample depends only on the
        seed and the tree number, and no split depends on its descendants.
        """
        n_trees = settings.n_estimators
        depth = settings.max_depth
        fitted_settings = self.settings
        is_compatible = (
            replace(fitted_settings, n_estimators=n_trees, max_depth=depth) == settings
        )
        if (
            not is_compatible
            or n_trees > fitted_settings.n_estimators
            or depth > fitted_settings.max_depth
        ):
            raise ValueError(
                f"A forest with {settings} is not part of one with {fitted_settings}"
            )
        nodes = self.nodes.query(
            f"tree_no < {n_trees} and node_no < {2 ** max(depth, 1)}"
        )
        if not depth:
            nodes = nodes.assign(feature_no=NO_SPLIT, merit=0.0, threshold=0.0)
        nodes = add_leaf_nodes(nodes, depth)
        feature = nodes["feature"].mask(nodes["feature_no"] == NO_SPLIT, LEAF)
        return FittedForest(nodes.assign(feature=feature), settings)


@dataclass(frozen=True)
class Periods:
    """Date ranges for training (``train_start`` to ``train_end``), then validation (to ``valid_end``)."""

    train_start: dt.date = dt.date(2014, 1, 1)
    train_end: dt.date = dt.date(2015, 12, 31)
    valid_end: dt.date = dt.date(2016, 6, 30)


def train_valid_split(gold: DataFrame, periods: Periods = Periods()) -> DataFrame:
    """Return the gold rows in either period that have all features and a target, labelled by ``split``."""
    split_label = when(col("date") <= periods.train_end, "train").otherwise("valid")
    return (
        gold.where(col("date").between(periods.train_start, periods.valid_end))
        .dropna(subset=[*FEATURES, TARGET])
        .select(*READING_COLUMNS, *FEATURES, TARGET, split_label.alias("split"))
    )


def select_train_rows(split: DataFrame) -> DataFrame:
    return split.where(col("split") == "train").drop("split")


def validation_rows(split: DataFrame) -> DataFrame:
    return split.where(col("split") == "valid").drop("split")


def require_non_empty_splits(split: DataFrame) -> tuple[int, int]:
    """The numbers of train and validation rows. An empty side is an error."""
    row_counts = dict(split.groupBy("split").count().collect())
    if len(row_counts) < 2:
        raise ValueError(
            f"Training needs both train and validation rows, but found {row_counts}"
        )
    return row_counts["train"], row_counts["valid"]


def with_feature_vector(rows: DataFrame, input_cols: list[str] = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(rows)


def laid_out_for_trees(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition and sort training rows deterministically by value.

    MLlib draws bootstrap samples by row position, so this makes training reproducible across
    file layouts and clusters. Adjacent rows also follow the same paths through the trees, which
    improves CPU cache locality.
    """
    return rows.repartition(n_partitions, *READING_COLUMNS).sortWithinPartitions(
        "rolling_mean_7", *READING_COLUMNS
    )


def validate_forest_size(settings: ForestSettings, n_rows: int) -> None:
    """Raise before training if the forest could be too large to send to every task."""
    max_leaves = min(2**settings.max_depth, max(n_rows // MIN_LEAF_ROWS, 1))
    if settings.n_estimators * (2 * max_leaves - 1) > MAX_NODES:
        raise ValueError(f"A forest with {settings} could have over {MAX_NODES} nodes")


def fit_forest(
    train: DataFrame, settings: ForestSettings = ForestSettings()
) -> FittedForest:
    """Fit a random forest to all ``train`` rows, with every feature eligible at each split."""
    return FittedForest(grow_forest(train, settings), settings)


def save_forest(spark: SparkSession, model: FittedForest, path: str) -> DataFrame:
    """Save ``model`` to a new directory at ``path`` and return it as one row per node."""
    nodes = spark.createDataFrame(
        pa.table(model.nodes[[*NODE_COLUMNS, "feature_no", "n", "merit"]])
    )
    nodes = materialize(nodes)
    export_forest(nodes, model.settings, path)
    return nodes.select(*NODE_COLUMNS)


def feature_importance(spark: SparkSession, model: FittedForest) -> DataFrame:
    """Return each feature's share of the squared error reduction, in descending order."""
    splits = model.nodes[model.nodes["feature"] != LEAF]
    tree_no = splits["tree_no"]
    # Normalise split scores within each tree first, as squaring very large ones would overflow.
    gain = (
        splits["merit"] / splits["merit"].groupby(tree_no).transform("max")
    ) ** 2 / splits["n"]
    gain_share = gain / gain.groupby(tree_no).transform("sum") / tree_no.nunique()
    importances = (
        gain_share.groupby(splits["feature"])
        .sum()
        .reindex(FEATURES, fill_value=0.0)
        .items()
    )
    ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
    importance_pdf = pd.DataFrame(
        [(*pair, rank) for rank, pair in enumerate(ranked, start=1)]
    )
    return spark.createDataFrame(
        importance_pdf, "feature string, importance double, importance_rank int"
    )


def compute_forecast_errors(
    valid_df: DataFrame, model: ServingModel, *extra_aggs: Column
) -> dict[str, float | None]:
    """Return the validation ``mae`` and ``rmse``, rounded to 4 decimal places.

    Both are None if there are no rows. ``extra_aggs`` are additional aliased aggregates to
    compute in the same pass.
    """
    error_aggs = (
        F.round(metric("y_hat", TARGET), 4).alias(metric.__name__)
        for metric in (mae, rmse)
    )
    return model.with_forecast(valid_df).agg(*error_aggs, *extra_aggs).first().asDict()
