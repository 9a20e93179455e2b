"""Per-store next-day forests, as an alternative to the global model.

A regular-sized store is shuffled once and trained in a single task. Oversized stores are trained
together in a distributed way, one tree level per pass. Each pass routes rows through their
store's trees and aggregates labels by store, tree, node, feature and bin. Splits are chosen from
these histograms, so no task has to hold all of an oversized store's rows. Both paths produce the
same trees.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfwave.columns import CALENDAR_FEATURES, FEATURES, READING_COLUMNS, TARGET
from shelfwave.frames import salted_join, top_n_per_group
from shelfwave.models.forest import LEAF, Forest
from shelfwave.models.histograms import (
    POISSON_CDF,
    NO_SPLIT,
    find_best_splits,
    add_leaf_nodes,
)
from shelfwave.models.training import ForestSettings
from shelfwave.operators.slicing import get_rows_per_slice, repartition_by_row_count
from shelfwave.sources.folders import materialize

STORE_SETTINGS = ForestSettings(n_estimators=10, max_depth=6)

_MIN_LEAF_ROWS = 20
# Demand is binned on a log scale, which works for any store volume without scanning the data.
_BINS_PER_DOUBLING = 6

_TREE = ["store_id", "tree_no"]
_NODE = [*_TREE, "node_no"]
_GROWN = [*_NODE, "feature_no", "threshold", "node_value"]


def count_rows_by_store(split: DataFrame) -> DataFrame:
    """Count the training (``n_train``) and validation (``n_valid``) rows of each store."""
    return split.groupBy("store_id").agg(
        count_if(col("split") == "train").alias("n_train"),
        count_if(col("split") == "valid").alias("n_valid"),
    )


def fit_store_forests(
    train_df: DataFrame,
    counts_df: DataFrame,
    min_rows: int = 2_000,
    settings: ForestSettings = STORE_SETTINGS,
) -> DataFrame:
    """Fit a forest per store on all its training rows and return the nodes.

    Stores with fewer than ``min_rows`` training rows are skipped.
    """
    eligible_stores_df = counts_df.where(col("n_train") >= min_rows)
    is_oversized = col("n_train") > get_rows_per_slice(train_df.sparkSession)
    n_rows, n_oversized = counts_df.agg(
        zeroifnull(F.sum("n_train")),
        count_if(is_oversized & (col("n_train") >= min_rows)),
    ).first()
    # Small enough to broadcast: there is at most one oversized store per slice of rows.
    oversized_ids_df = broadcast(counts_df.where(is_oversized).select("store_id"))
    df = train_df.dropna(subset="store_id").select(
        "store_id",
        TARGET,
        xxhash64(lit(settings.random_state), *READING_COLUMNS).alias("draw"),
        *FEATURES,
    )
    regular_df = repartition_by_row_count(
        df.join(oversized_ids_df, "store_id", "left_anti"), ["store_id"], n_rows
    )
    nodes_df = _fit_per_group(regular_df, min_rows, settings)
    if n_oversized:
        oversized_df = df.join(oversized_ids_df, "store_id", "left_semi")
        nodes_df = nodes_df.unionByName(
            _fit_distributed(
                oversized_df, eligible_stores_df.where(is_oversized), settings
            )
        )
    return nodes_df.select(
        "store_id",
        col("tree_no").cast("bigint"),
        col("node_no").cast("bigint"),
        lit([LEAF, *FEATURES])[zeroifnull(col("feature_no") + 1)].alias("feature"),
        "threshold",
        "node_value",
    )


def _fit_per_group(df: DataFrame, min_rows: int, settings: ForestSettings) -> DataFrame:
    bin_cols = [f"bin_{name}" for name in FEATURES]
    draw_cols = [f"draw_{tree_no}" for tree_no in range(settings.n_estimators)]
    df = df.select(
        "*",
        *(_bin_index(feature).alias(name) for feature, name in zip(FEATURES, bin_cols)),
        *(
            _bootstrap_uniform(lit(tree_no)).alias(name)
            for tree_no, name in enumerate(draw_cols)
        ),
    )

    def fit_store(store_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(store_pdf) < min_rows:
            return pd.DataFrame()
        values = store_pdf[FEATURES].to_numpy(float).T
        labels = store_pdf[TARGET].to_numpy(float)
        dense_bins = np.array(
            [np.unique(store_pdf[name], return_inverse=True)[1] for name in bin_cols]
        )
        levels = []
        for tree_no, name in enumerate(draw_cols):
            row_stats = np.searchsorted(POISSON_CDF, store_pdf[name], "right") * (
                1 + 1j * labels
            )
            for level in _iter_level_splits(
                values, dense_bins, row_stats, settings.max_depth
            ):
                levels.append(level | {"tree_no": np.full(len(level["n"]), tree_no)})
        if not levels:
            return pd.DataFrame()
        columns = {
            name: np.concatenate([level[name] for level in levels])
            for name in levels[0]
        }
        nodes = add_leaf_nodes(pd.DataFrame(columns), settings.max_depth)
        return nodes.assign(store_id=store_pdf["store_id"].iloc[0])[_GROWN]

    return df.groupBy("store_id").applyInPandas(fit_store, _roots(df, settings).schema)


def _iter_level_splits(
    values: np.ndarray, bins: np.ndarray, row_stats: np.ndarray, max_depth: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield one tree's splits level by level. ``values`` and ``bins`` have one row per feature."""
    row_idx = np.flatnonzero(row_stats.real)
    n_bins = bins.max() + 1
    node_nos = np.array([1])
    node_idx = np.zeros(len(row_idx), np.intp)
    for _ in range(max_depth):
        if not len(row_idx):
            return
        sums = np.zeros((len(bins), len(node_nos) * n_bins), complex)
        active_stats = row_stats[row_idx]
        for feature_sums, feature_bins in zip(sums, bins):
            np.add.at(
                feature_sums, node_idx * n_bins + feature_bins[row_idx], active_stats
            )
        level = find_best_splits(
            sums.reshape(len(bins), -1, n_bins).swapaxes(0, 1), _MIN_LEAF_ROWS
        )

        has_split = level["feature_no"] != NO_SPLIT
        row_idx = row_idx[has_split[node_idx]]
        node_idx = node_idx[has_split[node_idx]]
        value_idx = level["feature_no"][node_idx], row_idx
        goes_right = bins[value_idx] > level["last_bin"][node_idx]
        threshold = np.where(has_split, -np.inf, 0.0)
        np.maximum.at(
            threshold, node_idx, np.where(goes_right, -np.inf, values[value_idx])
        )
        yield level | {"node_no": node_nos, "threshold": threshold}
        node_nos = (2 * node_nos[has_split, None] + [0, 1]).ravel()
        node_idx = 2 * (has_split.cumsum() - 1)[node_idx] + goes_right


def _roots(stores_df: DataFrame, settings: ForestSettings) -> DataFrame:
    return stores_df.select(
        "store_id",
        explode(sequence(lit(0), lit(settings.n_estimators - 1))).alias("tree_no"),
        lit(1).alias("node_no"),
        lit(None).cast("int").alias("feature_no"),
        lit(0.0).alias("threshold"),
        lit(0.0).alias("node_value"),
    )


def _fit_distributed(
    df: DataFrame, stores_df: DataFrame, settings: ForestSettings
) -> DataFrame:
    df = df.select(
        "store_id",
        TARGET,
        "draw",
        array(*(col(name).cast("double") for name in FEATURES)).alias("values"),
        array(*map(_bin_index, FEATURES)).alias("bins"),
    )
    df = materialize(df.repartition("draw"))
    nodes_df = _roots(stores_df, settings)
    for depth in range(settings.max_depth):
        new_nodes_df = _split_nodes(_compute_histograms(df, nodes_df, depth))
        nodes_df = materialize(
            nodes_df.where(col("node_no") < 2**depth).unionByName(new_nodes_df)
        )
    return nodes_df


def _bootstrap_uniform(tree_no: Column) -> Column:
    """Return a hash-based uniform value in [0, 1) that sets a row's bootstrap weight in a tree."""
    return pmod(xxhash64("draw", tree_no), 2**30) / 2**30


def _bin_index(feature: str) -> Column:
    if feature in CALENDAR_FEATURES:
        return col(feature)
    return ceil(_BINS_PER_DOUBLING * log2(1 + col(feature))).try_cast("int")


def _compute_histograms(df: DataFrame, nodes_df: DataFrame, depth: int) -> DataFrame:
    """Compute the total weight and label sum per bin for the nodes at ``depth``."""
    split_rule = when(
        col("feature_no").isNotNull(),
        struct("node_no", struct("feature_no", "threshold")),
    )
    trees_df = nodes_df.groupBy(*_TREE).agg(
        map_from_entries(sort_array(collect_list(split_rule))).alias("tests")
    )
    uniform = _bootstrap_uniform(col("tree_no"))
    weight = sum((uniform >= cum_prob).cast("int") for cum_prob in POISSON_CDF)
    routed_df = (
        salted_join(df, trees_df, "store_id", ["draw"])
        .withColumns({"weight": weight, "node_no": lit(1)})
        .where(uniform >= POISSON_CDF[0])
    )
    for _ in range(depth):
        # Leaves have no split rule, so rows that reach one get a null node_no and are dropped.
        routed_df = routed_df.withColumn("test", col("tests")[col("node_no")])
        goes_right = col("values")[col("test.feature_no")] > col("test.threshold")
        routed_df = routed_df.withColumn(
            "node_no", 2 * col("node_no") + goes_right.cast("int")
        )
    bins = when(col("node_no").isNotNull(), col("bins"))
    return (
        routed_df.select("*", posexplode(bins).alias("feature_no", "bin"))
        .groupBy(*_NODE, "feature_no", "bin")
        .agg(
            F.sum("weight").alias("n"),
            F.sum(col("weight") * col(TARGET)).alias("total"),
            F.max(col("values")[col("feature_no")]).alias("threshold"),
        )
    )


def _split_nodes(hist_df: DataFrame) -> DataFrame:
    """Return each node with its best split by squared error, plus its children as leaves."""
    cumulative_window = Window.partitionBy(*_NODE, "feature_no").orderBy("threshold")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_left, n_total = (
        F.sum("n").over(window) for window in (cumulative_window, full_window)
    )
    left_sum, total_sum = (
        F.sum("total").over(window) for window in (cumulative_window, full_window)
    )
    candidates_df = hist_df.repartition(*_NODE).withColumns(
        {
            "n_left": n_left,
            "n_right": n_total - n_left,
            "node_value": total_sum / n_total,
            "left_value": left_sum / n_left,
            "right_value": try_divide(total_sum - left_sum, n_total - n_left),
        }
    )
    # Floating-point sums depend on summation order, and that noise must not decide a split.
    mean_diff = F.abs(col("left_value") - col("right_value"))
    exceeds_tolerance = mean_diff > 1e-9 * F.abs("node_value")
    is_valid = exceeds_tolerance & (least("n_left", "n_right") >= _MIN_LEAF_ROWS)
    score = when(is_valid, mean_diff * sqrt("n_left") * sqrt("n_right")).cast("float")
    best_df = top_n_per_group(
        candidates_df, _NODE, [score.desc(), "feature_no", "threshold"], 1
    )

    def build_node(node_no: Column, value_col: str, has_split: Column) -> Column:
        return struct(
            node_no.alias("node_no"),
            when(has_split, col("feature_no")).alias("feature_no"),
            when(has_split, col("threshold")).otherwise(0.0).alias("threshold"),
            col(value_col).alias("node_value"),
        )

    parent_no = col("node_no")
    no_split = lit(False)
    parent_and_children = array(
        build_node(parent_no, "node_value", is_valid),
        build_node(2 * parent_no, "left_value", no_split),
        build_node(2 * parent_no + 1, "right_value", no_split),
    )
    return best_df.select(
        *_TREE, inline(F.slice(parent_and_children, 1, when(is_valid, 3).otherwise(1)))
    )


def forecast_by_store(
    valid_df: DataFrame, counts_df: DataFrame, store_nodes_df: DataFrame
) -> DataFrame:
    """Forecast each validation row with its store's forest, falling back to the rolling mean.

    The forests are not broadcast because their total size grows with the number of stores. Each
    store's rows are sharded according to its row count, and its forest is replicated per shard.
    """
    n_shards = ceil(col("n_valid") / get_rows_per_slice(valid_df.sparkSession))
    stores_df = counts_df.where(col("n_valid") > 0).withColumn("n_shards", n_shards)
    shard = pmod(xxhash64(*READING_COLUMNS), "n_shards").alias("shard")
    all_shards = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    output_cols = [*READING_COLUMNS, TARGET, "n_train"]
    sharded_df = salted_join(valid_df, stores_df, "store_id", READING_COLUMNS).select(
        *output_cols, *FEATURES, shard
    )
    nodes_df = store_nodes_df.join(stores_df, "store_id").select(
        *store_nodes_df.columns, all_shards
    )

    def forecast_shard(
        shard_pdf: pd.DataFrame, nodes_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        has_model = len(nodes_pdf) > 0
        y_hat = (
            Forest(nodes_pdf).predict(shard_pdf)
            if has_model
            else shard_pdf["rolling_mean_7"]
        )
        return shard_pdf[output_cols].assign(has_store_model=has_model, y_hat=y_hat)

    schema = (
        sharded_df.select(*output_cols)
        .schema.add("has_store_model", "boolean")
        .add("y_hat", "double")
    )
    cogrouped = sharded_df.groupBy("store_id", "shard").cogroup(
        nodes_df.groupBy("store_id", "shard")
    )
    return cogrouped.applyInPandas(forecast_shard, schema)
