"""Per-task routines for tree training: histogram aggregation and split finding.

A histogram is indexed by node, feature and bin. Each cell is a complex number, so a single
addition updates both its weight (the real part) and its label sum (the imaginary part).
"""

import math
from collections.abc import Container, Mapping
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd

# CDF of Poisson(1), the distribution of how many times a row appears in a bootstrap sample.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(8)))
NO_SPLIT = -1

_BOOTSTRAP_WEIGHT_TABLE = np.searchsorted(
    POISSON_CDF, np.arange(2**16) / 2**16, "right"
).astype(np.uint8)
_MIN_IN_BAG_DRAW = int(np.flatnonzero(_BOOTSTRAP_WEIGHT_TABLE)[0])
# Small enough for a chunk to fit in the CPU cache.
_CHUNK_ROWS = 8_192
# Minimum rows per bin combination for feature bundling to be worthwhile.
_ROWS_PER_CODE = 1_500

# Split rules of one tree: maps each internal node to its feature and the last bin that goes left.
Tests = Mapping[int, tuple[int, int]]


class _Bundle(NamedTuple):
    """Features aggregated in one pass, with a code per row and a code-to-bin lookup per feature."""

    codes: np.ndarray
    n_codes: int
    bins: dict[int, np.ndarray]

    def paired(self, bins: np.ndarray, step: int = 1) -> np.ndarray:
        return bins[::step].astype(np.intp) * self.n_codes + self.codes[::step]

    def joined(self, feature_no: int, bins: np.ndarray) -> "_Bundle":
        pairs = self.paired(bins)
        is_present = np.bincount(pairs) > 0
        new_bins, old_codes = np.divmod(np.flatnonzero(is_present), self.n_codes)
        codes = (
            (is_present.cumsum() - 1)
            .astype(np.min_scalar_type(len(new_bins)))
            .take(pairs)
        )
        remapped_bins = {
            feature: lookup[old_codes] for feature, lookup in self.bins.items()
        }
        return _Bundle(codes, len(new_bins), remapped_bins | {feature_no: new_bins})


def _bundles(bins: np.ndarray) -> list[_Bundle]:
    """Bundle features that have few distinct bin combinations, such as week and month.

    Cardinality is estimated from a sample of rows, which affects only speed, not the results.
    """
    n_rows, bundles = bins.shape[1], []
    for feature_no, feature_bins in enumerate(bins):
        cardinalities = [
            len(np.unique(bundle.paired(feature_bins, step=61))) for bundle in bundles
        ]
        if cardinalities and min(cardinalities) * _ROWS_PER_CODE <= n_rows:
            target_bundle = bundles.pop(np.argmin(cardinalities))
        else:
            target_bundle = _Bundle(np.zeros(n_rows, np.uint8), 1, {})
        bundles.append(target_bundle.joined(feature_no, feature_bins))
    return bundles


class BinnedBlock:
    """A block of binned training rows. Row sets are bitmasks, so splits apply 64 rows at a time."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, n_bins: int):
        self._bins = bins
        self._labels = labels
        self._n_bins = n_bins
        self._bundles = _bundles(bins)
        self._n_codes = max(bundle.n_codes for bundle in self._bundles)
        # Pad to a word boundary so that all of a row's codes are fetched in one step.
        width = 4 * math.ceil(len(self._bundles) / 4)
        self._codes = np.zeros((len(labels), width), np.min_scalar_type(self._n_codes))
        for codes, bundle in zip(self._codes.T, self._bundles):
            codes[:] = bundle.codes
        self._lowest = bins.min(axis=1).tolist()
        self._highest = bins.max(axis=1).tolist()
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def histograms(
        self,
        split_rules: Tests,
        depth: int,
        seed: list[int],
        excluded_nodes: Container[int] = (),
    ) -> tuple[list[int], np.ndarray]:
        """Return the nodes at ``depth`` reached by the bootstrap sample, and their histograms.

        The sample is determined by ``seed``. Nodes in ``excluded_nodes`` are skipped.
        """
        n_rows = len(self._labels)
        draws = (
            np.random.SFC64(seed).random_raw(n_rows // 4 + 1).view(np.uint16)[:n_rows]
        )
        node_masks = {1: _to_bitmask(draws >= _MIN_IN_BAG_DRAW)}
        for _ in range(depth):
            node_masks = self._descend(node_masks, split_rules)
        node_masks = {
            node: mask
            for node, mask in node_masks.items()
            if node not in excluded_nodes
        }
        sums = np.zeros((len(self._bins), len(node_masks) * self._n_bins), complex)
        if node_masks:
            bin_offsets = np.arange(len(node_masks))[:, None] * self._n_bins
            for bundle, code_sums in zip(
                self._bundles, self._sum(list(node_masks.values()), draws)
            ):
                for feature_no, bins in bundle.bins.items():
                    np.add.at(sums[feature_no], (bin_offsets + bins).ravel(), code_sums)
        return list(node_masks), sums.reshape(
            len(sums), len(node_masks), self._n_bins
        ).swapaxes(0, 1)

    def _sum(self, masks: list[np.ndarray], draws: np.ndarray) -> list[np.ndarray]:
        """Sum the weights and weighted labels of in-bag rows by mask and code, for each bundle."""
        row_indices, mask_indices = self._locate(masks)
        sums = np.zeros((len(self._bundles), len(masks), self._n_codes), complex)
        for start in range(0, len(row_indices), _CHUNK_ROWS):
            chunk = row_indices[start : start + _CHUNK_ROWS]
            weights = _BOOTSTRAP_WEIGHT_TABLE.take(draws.take(chunk)).astype(float)
            row_stats = np.empty(len(chunk), complex)
            row_stats.real, row_stats.imag = weights, weights * self._labels.take(chunk)
            code_offsets = mask_indices.take(chunk).astype(np.intp) * self._n_codes
            for code_sums, codes in zip(sums, self._codes.take(chunk, axis=0).T):
                np.add.at(code_sums.ravel(), code_offsets + codes, row_stats)
        return [
            padded[:, : bundle.n_codes].ravel()
            for padded, bundle in zip(sums, self._bundles)
        ]

    def _descend(
        self, node_masks: dict[int, np.ndarray], split_rules: Tests
    ) -> dict[int, np.ndarray]:
        children = {}
        for node, mask in node_masks.items():
            if rule := split_rules.get(node):
                feature_no, last_bin = rule
                if not self._lowest[feature_no] <= last_bin < self._highest[feature_no]:
                    children[2 * node + (last_bin < self._lowest[feature_no])] = mask
                    continue
                if rule not in self._above:
                    self._above[rule] = _to_bitmask(self._bins[feature_no] > last_bin)
                right_mask = mask & self._above[rule]
                child_masks = enumerate([mask ^ right_mask, right_mask], start=2 * node)
                children |= {
                    child: child_mask
                    for child, child_mask in child_masks
                    if child_mask.max()
                }
        return children

    def _locate(self, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows in any of the disjoint ``masks``, and each row's mask index."""

        def union_masks(subset: list[np.ndarray]) -> np.ndarray:
            return np.unpackbits(
                reduce(np.bitwise_or, subset).view(np.uint8), count=len(mask_indices)
            )

        mask_indices = np.zeros(len(self._labels), np.min_scalar_type(len(masks) - 1))
        for bit in reversed(range((len(masks) - 1).bit_length())):
            mask_indices += mask_indices
            mask_indices += union_masks(
                [mask for i, mask in enumerate(masks) if i >> bit & 1]
            )
        return np.flatnonzero(union_masks(masks).view(bool)), mask_indices


def _to_bitmask(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def find_best_splits(
    histograms: np.ndarray, min_leaf_rows: int
) -> dict[str, np.ndarray]:
    """Find the split that reduces squared error the most for each node. Ties go to the first."""
    left = histograms.cumsum(axis=2)
    # Avoid total minus left: one huge label on the left would cause catastrophic cancellation.
    right = np.zeros_like(left)
    right[:, :, :-1] = histograms[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    total = left[:, 0, -1]
    left, right = left.reshape(len(total), -1), right.reshape(len(total), -1)
    with np.errstate(all="ignore"):
        node_value, left_value, right_value = (
            sums.imag / sums.real for sums in (total, left, right)
        )
        # Floating-point sums depend on summation order, and that noise must not decide a split.
        mean_diff = np.abs(left_value - right_value)
        exceeds_tolerance = mean_diff > 1e-9 * np.abs(node_value)[:, None]
        is_valid = exceeds_tolerance & (
            np.minimum(left.real, right.real) >= min_leaf_rows
        )
        score = np.where(
            is_valid, mean_diff * np.sqrt(left.real) * np.sqrt(right.real), -1.0
        )
        mantissa, exponent = np.frexp(score)
        rounded_score = np.ldexp(mantissa.astype(np.float32).astype(float), exponent)
    best_idx = np.arange(len(total)), rounded_score.argmax(axis=1)
    feature_no, last_bin = np.divmod(best_idx[1], histograms.shape[2])
    return {
        "feature_no": np.where(is_valid[best_idx], feature_no, NO_SPLIT),
        "last_bin": last_bin,
        "merit": np.maximum(score[best_idx], 0.0),
        "n": total.real,
        "node_value": node_value,
        "n_left": left.real[best_idx],
        "left_value": left_value[best_idx],
        "right_value": right_value[best_idx],
    }


def add_leaf_nodes(nodes: pd.DataFrame, max_depth: int) -> pd.DataFrame:
    """Append the leaf children of the deepest splits to numbered ``find_best_splits`` rows."""
    parents = nodes[
        (nodes["node_no"] >= 2**max_depth // 2) & (nodes["feature_no"] != NO_SPLIT)
    ]
    leaf = parents.assign(feature_no=NO_SPLIT, merit=0.0, threshold=0.0)
    left_no = 2 * parents["node_no"]
    n_left = parents["n_left"]
    left = leaf.assign(node_no=left_no, n=n_left, node_value=parents["left_value"])
    right = leaf.assign(
        node_no=left_no + 1, n=parents["n"] - n_left, node_value=parents["right_value"]
    )
    return pd.concat([nodes, left, right]).sort_values(
        ["tree_no", "node_no"], ignore_index=True
    )
