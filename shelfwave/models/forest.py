"""Load regression forests stored as one row per node and use them for batch inference."""

from collections import deque
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfwave.columns import FEATURES, NODE_COLUMNS

# Forest size is bounded by the hyperparameters, not the data volume: 100 trees of depth 10 have
# at most 204,700 nodes. At this limit, the nodes use about 130 MB per worker.
MAX_NODES = 4_000_000
LEAF = "leaf"

_FEATURE_BITS = len(FEATURES).bit_length()


class Forest:
    """A forest stored in flat arrays for vectorized traversal of a batch of rows.

    Each tree's root is node 1. From node n, a row moves to 2n if its feature value is at most the
    threshold, otherwise to 2n+1. The prediction is the mean value of the leaves reached.
    """

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree_no", "node_no"])
        is_root = nodes["node_no"].to_numpy() == 1
        is_split = nodes["feature"].to_numpy() != LEAF
        feature_idx = pd.Index(FEATURES).get_indexer(nodes["feature"])
        if (feature_idx[is_split] < 0).any() or 2 * is_split.sum() != (~is_root).sum():
            raise ValueError(
                "The forest tests an unknown feature or has an incomplete tree"
            )

        self._roots = np.flatnonzero(is_root)
        self._depth = int(nodes["node_no"].max()).bit_length() - 1
        self._value = nodes["node_value"].to_numpy(float)
        # Leaves point to themselves so that all rows can take the same number of steps.
        self._feature = np.where(is_split, feature_idx, 0)
        left_child = np.arange(len(nodes))
        # When sorted by node number, sibling pairs appear in the same order as their parents.
        left_child[is_split] = np.flatnonzero(~is_root)[::2]

        # Each step bit-packs a node's left child, a rank bias and its feature index. Adding a
        # value's rank among the thresholds to the bias carries into the child index if and only if
        # the row goes right.
        rank_bits = len(nodes).bit_length()
        threshold = nodes["threshold"].to_numpy(float)
        rank_bias = np.zeros(len(nodes), np.int64)
        self._thresholds = []
        for feature_no in range(len(FEATURES)):
            uses_feature = feature_idx == feature_no
            unique_thresholds, rank = np.unique(
                threshold[uses_feature], return_inverse=True
            )
            rank_bias[uses_feature] = 2**rank_bits - 1 - rank
            self._thresholds.append(unique_thresholds)
        self._child_shift = rank_bits + _FEATURE_BITS
        self._steps = (
            left_child << self._child_shift | rank_bias << _FEATURE_BITS | self._feature
        )

    @property
    def base_value(self) -> float:
        """The mean root value, which is the prediction before any split is applied."""
        return float(self._value[self._roots].mean())

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        leaves = (deque(path, maxlen=1).pop() for path in self._paths(features))
        return sum(map(self._value.take, leaves)) / len(self._roots)

    def contributions(self, features: pd.DataFrame) -> np.ndarray:
        """Return each feature's contribution to each row's prediction, summed over its splits."""
        totals = np.zeros((len(features), len(FEATURES)))
        row_idx = np.arange(len(features))
        for path in self._paths(features):
            for parent, child in pairwise(path):
                totals[row_idx, self._feature[parent]] += (
                    self._value[child] - self._value[parent]
                )
        return totals / len(self._roots)

    def _paths(self, features: pd.DataFrame) -> Iterator[Iterator[np.ndarray]]:
        """Return each tree's decision paths, as every row's node index at each depth."""
        values = features[FEATURES].to_numpy(float)
        ranks = np.column_stack(list(map(np.searchsorted, self._thresholds, values.T)))
        ranks = np.where(np.isnan(values), 0, ranks << _FEATURE_BITS).ravel()
        row_offsets = np.arange(len(features)) * len(FEATURES)

        def traverse_tree(root: int) -> Iterator[np.ndarray]:
            node = np.full(len(features), root)
            yield node
            for _ in range(self._depth):
                node = self._steps.take(node)
                rank_idx = node & (2**_FEATURE_BITS - 1)
                rank_idx += row_offsets
                node += ranks.take(rank_idx)
                node >>= self._child_shift
                yield node

        return map(traverse_tree, self._roots)


def collect_forest(nodes: DataFrame) -> Forest:
    """Collect ``nodes`` to the driver and build a ``Forest`` from them."""
    return Forest(_collect_nodes(nodes.select(*NODE_COLUMNS)))


def load_forests(
    forest_nodes: DataFrame, run_ids: Collection[str]
) -> dict[str, Forest]:
    """Load the stored forest for each run ID, raising ``LookupError`` if any is missing."""
    nodes = _collect_nodes(forest_nodes.where(col("run_id").isin(list(run_ids))))
    forests = {
        run_id: Forest(run_nodes) for run_id, run_nodes in nodes.groupby("run_id")
    }
    if missing_run_ids := set(run_ids) - set(forests):
        raise LookupError(f"No forest is stored for the runs {sorted(missing_run_ids)}")
    return forests


def _collect_nodes(nodes: DataFrame) -> pd.DataFrame:
    table = nodes.limit(MAX_NODES + 1).toArrow()
    if table.num_rows > MAX_NODES:
        raise ValueError(
            f"Forests of over {MAX_NODES} nodes are too large to send to every task"
        )
    return table.to_pandas()
