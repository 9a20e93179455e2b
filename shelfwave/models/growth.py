"""Distributed random forest training, with one Spark job per level across all trees.

Rows are binned and packed into blocks once. At each level, tasks aggregate their blocks into
histograms, the histograms are shuffled by tree, and only the best splits are collected to the
driver. No state is stored per row and tree: bootstrap samples are regenerated from their seeds.

For the children of a large node, only the smaller one is aggregated from rows. Its sibling's
histogram is "implied", meaning it is derived by histogram subtraction from the parent.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64

from shelfwave.columns import FEATURES, READING_COLUMNS, TARGET
from shelfwave.models.forest import LEAF
from shelfwave.models.histograms import (
    NO_SPLIT,
    BinnedBlock,
    find_best_splits,
    add_leaf_nodes,
)
from shelfwave.models.serving import MAX_MODEL_BYTES
from shelfwave.shipping import ship
from shelfwave.sources.folders import materialize, scratch_scope

# Breiman's minimum leaf size for regression. Smaller leaves overfit to individual spikes.
MIN_LEAF_ROWS = 5
# Processing a block of this size takes about 70 MB of task memory.
BLOCK_ROWS = 750_000
# Below this node size, storing the histogram costs more than aggregating both children.
MIN_PARENT_ROWS = 20_000

_MIN_QUANTILE_ROWS = 100_000
_QUANTILE_ROWS_PER_BLOCK = 20
_TREES_PER_BATCH = 20
# Batch size for assigning rows to blocks, large enough to avoid tiny block fragments.
_DEALT_ROWS = 200_000
# Deriving a smaller fraction of a label sum by subtraction would lose too much precision.
_MIN_IMPLIED_SHARE = 2**-10
# Sentinel block number that marks a fully aggregated histogram from the previous level.
_PARENT = -1
_VOLUME = "rolling_mean_7"
_BLOCKS = "block_no int, bins binary, labels binary"
_BLOCKS_IN_ARROW = pa.schema(
    {"block_no": pa.int32(), "bins": pa.binary(), "labels": pa.binary()}
)
_SUMS = "tree_no int, block_no int, nodes binary, filled binary, cells binary"
_SPLITS = (
    "tree_no bigint, node_no bigint, feature_no int, last_bin int, merit double, n double,"
    " node_value double, n_left double, left_value double, right_value double,"
    " nodes binary, filled binary, cells binary"
)
_HISTOGRAMS = ["nodes", "filled", "cells"]

# Maps tree -> implied node -> label sum of its nearest ancestor aggregated directly from rows.
_ImpliedNodes = dict[int, dict[int, float]]


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. The same settings and data give the same forest on any cluster.

    Bootstrap sampling is done per partition, so ``n_partitions`` affects the result just as the
    seed does. Large inputs use a multiple of it that depends only on the row count. ``max_bins``
    is the number of candidate thresholds per feature; the default distinguishes all 53 weeks.
    """

    n_estimators: int = 100
    max_depth: int = 10
    random_state: int = 42
    n_partitions: int = 8
    max_bins: int = 64

    def partitions_for(self, n_rows: int) -> int:
        return self.n_partitions * max(
            1, math.ceil(n_rows / (self.n_partitions * BLOCK_ROWS))
        )


def grow_forest(train_df: DataFrame, settings: ForestSettings) -> pd.DataFrame:
    """Fit a forest on all of ``train_df`` and return its nodes, sorted by tree and node number."""
    n_rows, min_label, max_label = train_df.agg(
        count("*"), F.min(TARGET), F.max(TARGET)
    ).first()
    if not n_rows:
        raise ValueError("A forest cannot be fitted without train rows")
    row_hash = pmod(
        xxhash64(lit(settings.random_state), *READING_COLUMNS), 2**62
    ).alias("draw")
    df = train_df.select(
        *(col(name).cast("double") for name in [*FEATURES, TARGET]), row_hash
    )

    # Quantiles only set bin and block boundaries, so estimating them from a sample is enough.
    n_blocks = settings.partitions_for(n_rows)
    n_samples = max(
        _MIN_QUANTILE_ROWS, settings.max_bins**2, _QUANTILE_ROWS_PER_BLOCK * n_blocks
    )
    is_sampled = xxhash64("draw") % math.ceil(n_rows / n_samples) == 0
    sample = df.where(is_sampled).select(*FEATURES).toArrow()
    edges = [
        _compute_bin_edges(sample[name].to_numpy(), settings.max_bins)
        for name in FEATURES
    ]
    volumes = np.sort(sample[_VOLUME].to_numpy())

    with scratch_scope(), _persist_on_disk(
        _build_blocks(df, edges, volumes, n_blocks)
    ) as blocks:
        # Mixed-sign labels could cancel out and mask the precision lost in histogram subtraction.
        nodes = _grow_trees(
            blocks, settings, subtracts=min_label >= 0 and n_rows >= MIN_PARENT_ROWS
        )

    # Clip so that floating-point error cannot push a mean outside the label range.
    mean_cols = ["node_value", "left_value", "right_value"]
    nodes[mean_cols] = nodes[mean_cols].clip(float(min_label), float(max_label))
    if not settings.max_depth:
        nodes = nodes.assign(feature_no=NO_SPLIT, merit=0.0)
    nodes["threshold"] = [
        0.0 if feature_no == NO_SPLIT else edges[feature_no][last_bin]
        for feature_no, last_bin in zip(nodes["feature_no"], nodes["last_bin"])
    ]
    nodes = add_leaf_nodes(nodes, settings.max_depth)
    return nodes.assign(
        feature=np.array([*FEATURES, LEAF], object)[nodes["feature_no"]]
    )


@contextmanager
def _persist_on_disk(blocks: DataFrame) -> Iterator[DataFrame]:
    """Persist ``blocks`` to disk for the duration of the context, keeping one block per task.

    Reading them back from files would instead pack them into a few long, skewed tasks.
    """
    try:
        yield blocks.persist(StorageLevel.DISK_ONLY)
    finally:
        blocks.unpersist()


def _grow_trees(
    blocks: DataFrame, settings: ForestSettings, subtracts: bool
) -> pd.DataFrame:
    """Grow all trees level by level and return the best split of each node above the last level."""
    levels = []
    rules_by_tree = {tree_no: {} for tree_no in range(settings.n_estimators)}
    implied, parents = {}, None
    for depth in range(max(settings.max_depth, 1)):
        broadcast_state = ship((rules_by_tree, implied), MAX_MODEL_BYTES)
        hist_df = _block_sums(blocks, broadcast_state, depth, settings)
        keep_parents = subtracts and depth + 1 < settings.max_depth
        splits_df = _compute_splits(
            hist_df.unionByName(parents) if implied else hist_df, settings, keep_parents
        )
        if keep_parents:
            splits_df = materialize(splits_df)
            parents = splits_df.where(isnotnull("cells")).select(
                col("tree_no").cast("int"), lit(_PARENT).alias("block_no"), *_HISTOGRAMS
            )
        levels.append(splits_df.drop(*_HISTOGRAMS).toArrow().to_pandas())
        broadcast_state.unpersist()
        split_nodes = levels[-1][levels[-1]["feature_no"] != NO_SPLIT]
        if split_nodes.empty:
            break
        for node in split_nodes.itertuples():
            rules_by_tree[node.tree_no][node.node_no] = node.feature_no, node.last_bin
        large_nodes = split_nodes[split_nodes["n"] >= MIN_PARENT_ROWS]
        subtracts = keep_parents and not large_nodes.empty
        implied = _select_implied_children(large_nodes, implied) if subtracts else {}
    return pd.concat(levels)


def _select_implied_children(
    parents: pd.DataFrame, implied: _ImpliedNodes
) -> _ImpliedNodes:
    """Select the larger child of each parent to be derived by histogram subtraction.

    A child is skipped if its label sum is so small, relative to the sum it is derived from, that
    subtraction would cause catastrophic cancellation.
    """
    children = defaultdict(dict)
    for node in parents.itertuples():
        n_right = node.n - node.n_left
        child_sums = node.n_left * node.left_value, n_right * node.right_value
        ancestor_sum = implied.get(node.tree_no, {}).get(node.node_no, sum(child_sums))
        larger_side = int(n_right > node.n_left)
        if child_sums[larger_side] > ancestor_sum * _MIN_IMPLIED_SHARE:
            children[node.tree_no][2 * node.node_no + larger_side] = ancestor_sum
    return dict(children)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values.

    With more than ``n_bins`` distinct values, choose midpoints that give equal-frequency bins.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= n_bins:
        return midpoints
    offsets = np.arange(n_bins - 1)
    indices = (
        np.searchsorted(
            counts.cumsum() - counts / 2, (offsets + 1) * len(values) / n_bins
        )
        - 1
    )
    # When a frequent value spans several bins, shift the duplicate edges to the following values.
    indices = np.maximum.accumulate(np.maximum(indices, 0) - offsets) + offsets
    return midpoints[indices[indices < len(midpoints)]]


def _build_blocks(
    df: DataFrame, edges: list[np.ndarray], volumes: np.ndarray, n_blocks: int
) -> DataFrame:
    """Bin the rows and pack them into blocks, returning one row per block.

    Block contents and ordering depend only on the data values. Rows are range-partitioned by
    volume, so each block reaches few nodes and its histograms stay small.
    """
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches, _DEALT_ROWS):
            # Sorting by volume makes consecutive binary searches similar, which is much faster.
            order = np.argsort(table[_VOLUME].to_numpy())
            values = {
                name: table[name].to_numpy()[order] for name in table.column_names
            }
            feature_bins = [
                np.searchsorted(cuts, values[name])
                for name, cuts in zip(FEATURES, edges)
            ]
            bins, labels = np.array(feature_bins, bin_dtype), values[TARGET]
            low, high = (
                volumes.searchsorted(values[_VOLUME], side)
                for side in ("left", "right")
            )
            rank = low + values["draw"] % (high - low + 1)
            block_rows = (
                pd.Series(rank).groupby(rank * n_blocks // (len(volumes) + 1)).indices
            )
            fragments = [
                _serialize_block(block_no, bins[:, idx], labels[idx])
                for block_no, idx in block_rows.items()
            ]
            yield pa.RecordBatch.from_pylist(fragments, _BLOCKS_IN_ARROW)

    def merge_fragments(pdf: pd.DataFrame) -> pd.DataFrame:
        bins, labels = map(
            np.hstack, zip(*map(_deserialize_block, pdf["bins"], pdf["labels"]))
        )
        order = np.lexsort([*bins, labels])
        return pd.DataFrame(
            [_serialize_block(pdf["block_no"].iloc[0], bins[:, order], labels[order])]
        )

    fragments_df = df.mapInArrow(build_fragments, _BLOCKS).repartitionById(
        n_blocks, "block_no"
    )
    return fragments_df.groupBy("block_no").applyInPandas(merge_fragments, _BLOCKS)


def _gathered(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of at least ``n_rows`` rows; the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _serialize_block(block_no: int, bins: np.ndarray, labels: np.ndarray) -> dict:
    return {"block_no": block_no, "bins": bins.tobytes(), "labels": labels.tobytes()}


def _deserialize_block(bins: bytes, labels: bytes) -> tuple[np.ndarray, np.ndarray]:
    label_values = np.frombuffer(labels)
    bytes_per_bin = len(bins) // (len(FEATURES) * len(label_values))
    return (
        np.frombuffer(bins, f"u{bytes_per_bin}").reshape(len(FEATURES), -1),
        label_values,
    )


def _iter_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _encode_sparse_histograms(
    nodes: list[int], histograms: np.ndarray
) -> tuple[bytes, ...]:
    is_nonempty = histograms.real > 0
    arrays = (
        np.array(nodes, np.int64),
        np.packbits(is_nonempty),
        histograms[is_nonempty],
    )
    return tuple(array.tobytes() for array in arrays)


def _block_sums(
    blocks: DataFrame, grown: Broadcast, depth: int, settings: ForestSettings
) -> DataFrame:
    """Compute sparse histograms per block and tree for the non-implied nodes at ``depth``."""

    def aggregate_block(block_no: int, bins: bytes, labels: bytes) -> Iterator[tuple]:
        block = BinnedBlock(*_deserialize_block(bins, labels), settings.max_bins)
        rules_by_tree, implied = grown.value
        for tree_no, split_rules in rules_by_tree.items():
            seed = [settings.random_state % 2**64, tree_no, block_no]
            nodes, histograms = block.histograms(
                split_rules, depth, seed, implied.get(tree_no, ())
            )
            if nodes:
                yield tree_no, block_no, *_encode_sparse_histograms(nodes, histograms)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _iter_rows(batches):
            yield from map(
                pd.DataFrame, batched(aggregate_block(*block), _TREES_PER_BATCH)
            )

    return blocks.mapInPandas(aggregate_partition, _SUMS)


def _compute_splits(
    hist_df: DataFrame, settings: ForestSettings, keep_parents: bool
) -> DataFrame:
    """Merge each tree's histograms in a fixed block order and find the best split of each node.

    If ``keep_parents`` is set, also return the histogram of each large node that splits.
    """
    shape = len(FEATURES), settings.max_bins

    def merge_histograms(tree_rows: Iterator[tuple]) -> dict[int, np.ndarray]:
        totals, parents = (
            defaultdict(lambda: np.zeros(shape, complex)) for _ in range(2)
        )
        for _, block_no, node_bytes, mask_bytes, cell_bytes in tree_rows:
            nodes = np.frombuffer(node_bytes, np.int64)
            dense = np.zeros((len(nodes), *shape), complex)
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(mask_bytes, np.uint8)).view(bool)
            )
            dense.put(indices, np.frombuffer(cell_bytes, complex))
            acc = parents if block_no == _PARENT else totals
            for node_no, histogram in zip(nodes.tolist(), dense):
                acc[node_no] += histogram
        for node_no in list(totals):
            if (sibling := node_no ^ 1) not in totals and node_no // 2 in parents:
                difference = parents[node_no // 2] - totals[node_no]
                totals[sibling] = np.where(difference.real > 0, difference, 0)
        return totals

    def find_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tree_no, tree_rows in groupby(_iter_rows(batches), itemgetter(0)):
            totals = merge_histograms(tree_rows)
            splits = find_best_splits(np.stack(list(totals.values())), MIN_LEAF_ROWS)
            is_parent = (splits["feature_no"] != NO_SPLIT) & (
                splits["n"] >= MIN_PARENT_ROWS
            )
            parent_histograms = (
                (
                    _encode_sparse_histograms([node_no], totals[node_no])
                    if should_keep
                    else [None] * len(_HISTOGRAMS)
                )
                for node_no, should_keep in zip(totals, is_parent & keep_parents)
            )
            splits |= zip(_HISTOGRAMS, zip(*parent_histograms))
            yield pd.DataFrame({"tree_no": tree_no, "node_no": list(totals), **splits})

    n_tasks = min(
        settings.n_estimators, hist_df.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = hist_df.repartitionById(n_tasks, "tree_no").sortWithinPartitions(
        "tree_no", "block_no"
    )
    return sorted_df.mapInPandas(find_splits, _SPLITS)
