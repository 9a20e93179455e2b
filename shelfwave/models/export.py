"""Export a fitted forest in the format read by MLlib's ``RandomForestRegressionModel.load``."""

import json
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, row_number, struct, when

from shelfwave.columns import FEATURES, TARGET
from shelfwave.models.growth import MIN_LEAF_ROWS, ForestSettings
from shelfwave.models.histograms import NO_SPLIT


def export_forest(nodes: DataFrame, settings: ForestSettings, path: str) -> None:
    """Write fitted ``nodes`` to the new directory ``path``.

    Node variances are not available, so impurities are written as NaN.
    """
    spark = nodes.sparkSession
    params = {
        "labelCol": TARGET,
        "predictionCol": "y_hat",
        "impurity": "variance",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": MIN_LEAF_ROWS,
        "seed": settings.random_state,
    }

    def build_metadata(model_type: str, params: dict, **extra_fields: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "uid": model_type,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    # When sorted by node number, sibling pairs appear in the same order as their parents.
    tree_window = Window.partitionBy("tree_no").orderBy("node_no")
    is_split = col("feature_no") != NO_SPLIT
    right_child = 2 * count_if(is_split).over(tree_window)
    n, nan = col("n"), lit(float("nan"))
    split_data = struct(
        col("feature_no").cast("int").alias("featureIndex"),
        F.slice(array("threshold"), 1, is_split.cast("int")).alias(
            "leftCategoriesOrThreshold"
        ),
        lit(-1).alias("numCategories"),
    )
    node_data = struct(
        (row_number().over(tree_window) - 1).alias("id"),
        col("node_value").alias("prediction"),
        nan.alias("impurity"),
        array(n, n * col("node_value"), nan).alias("impurityStats"),
        n.cast("bigint").alias("rawCount"),
        when(is_split, F.pow(col("merit") / n, 2)).otherwise(-1.0).alias("gain"),
        when(is_split, right_child - 1).otherwise(-1).cast("int").alias("leftChild"),
        when(is_split, right_child).otherwise(-1).cast("int").alias("rightChild"),
        split_data.alias("split"),
    )
    tree_id = col("tree_no").cast("int").alias("treeID")
    trees = nodes.where(col("node_no") == 1).select(
        tree_id,
        lit(build_metadata("DecisionTree", params)).alias("metadata"),
        lit(1.0).alias("weights"),
    )
    size_params = {"numTrees": trees.count()}
    rf_params = params | size_params | {"featureSubsetStrategy": "all"}
    rf_json = build_metadata(
        "RandomForest", rf_params, numFeatures=len(FEATURES), **size_params
    )
    spark.range(1, numPartitions=1).select(lit(rf_json)).write.text(f"{path}/metadata")
    trees.repartition(1).write.parquet(f"{path}/treesMetadata")
    nodes.select(tree_id, node_data.alias("nodeData")).write.parquet(f"{path}/data")
