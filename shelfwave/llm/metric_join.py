"""An exact set similarity join in the metric space of the Jaccard distance.

Pivots partition a region into Voronoi cells. By the triangle inequality, a set can have a match in
another cell only if that cell's pivot is at most twice the join distance farther away than its
own. Such boundary sets are replicated to that cell, and each cell is joined recursively (Jacox and
Samet, "Metric Space Similarity Joins", 2008). Spark partitions the regions that are too large for
one task, and the recursion continues inside the tasks.

Only connectivity is reported, so sets that are known to be connected are not compared. This keeps
the cost linear for a large cluster of near-duplicates.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfwave.frames import prefilter_by_key_hash, top_n_per_group
from shelfwave.llm.batches import (
    Columns,
    map_groups,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
)
from shelfwave.llm.grouping import with_group_totals
from shelfwave.llm.staging import stage

# A region's load is its number of shingles plus a fixed overhead per set.
MAX_TASK_LOAD = 1_000_000
_LOAD_PER_SET = 200

_NUM_PIVOTS = 16
# A cell that retains more than this fraction of its region cannot usefully be split by pivots.
_UNSPLITTABLE_SHARE = 0.8
# Cell 0 belongs to a virtual pivot at this distance from every set. As no distance exceeds 1,
# this is still a metric. Without it, an unrelated set would be on the boundary of every cell.
_OUTER_DISTANCE = 0.5

_MEMBER_COLUMNS = ["region", "key", "label", "size"]


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a ratio of small integers, so that comparisons with it are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def similarity_join_by_region(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    max_task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return enough edges ``(a, b)`` between labels to connect all similar sets sharing a region.

    ``sets`` has a unique ``key`` and non-empty, distinct ``shingles``. ``members`` has ``region``,
    ``key``, the set's ``size`` and the ``label`` that identifies it in edges. Two sets are similar
    if their Jaccard similarity is at least ``threshold``. ``max_task_load`` never affects which
    labels end up connected.
    """
    load = col("size") + _LOAD_PER_SET
    aggregations = {
        "load": F.sum(load),
        "rim_load": F.sum(when(col("in_core"), 0).otherwise(load)),
        "mixed": F.min("label") != F.max("label"),
    }
    fits_in_task = col("load") <= max_task_load
    is_splittable = col("load") <= _UNSPLITTABLE_SHARE * col("parent_load")

    members = members.select(
        *_MEMBER_COLUMNS,
        lit(False).alias("in_core"),
        lit(float("inf")).alias("parent_load"),
    )
    edges, leaf_regions = [], []
    while True:
        members = stage(
            with_group_totals(members, ["region"], aggregations, ["key"], col("mixed"))
        )
        leaf_regions.append(members.where(fits_in_task).select(*_MEMBER_COLUMNS))
        leaf_regions.append(
            _tile_regions(members.where(~fits_in_task & ~is_splittable), max_task_load)
        )
        oversized = members.where(~fits_in_task & is_splittable)
        if oversized.isEmpty():
            break
        members = stage(
            _partition_into_cells(oversized, sets, threshold, max_task_load)
        )
        edges.append(
            members.select(col("old_label").alias("a"), col("label").alias("b"))
        )

    regions = reduce(DataFrame.union, leaf_regions)
    with_shingles = regions.join(
        prefilter_by_key_hash(sets.select("key", "shingles"), regions, ["key"]), "key"
    )
    join_regions = partial(_join_regions, threshold=threshold)
    edges.append(map_groups(with_shingles, "region", join_regions, "a long, b long"))
    return reduce(DataFrame.union, edges)


def _partition_into_cells(
    oversized: DataFrame, sets: DataFrame, threshold: Fraction, max_task_load: int
) -> DataFrame:
    """Split oversized regions into cells. Each task gets a slice of a region and all its pivots."""
    n_slices = ceil(col("load") / max_task_load)
    member_hash = xxhash64("region", "key")
    pivots = top_n_per_group(
        oversized, ["region"], [member_hash], _NUM_PIVOTS, rank="pivot_rank"
    )
    sliced = oversized.withColumn("slice", pmod(member_hash, n_slices)).unionByName(
        pivots.withColumn(
            "slice", explode(sequence(lit(0).cast("long"), n_slices - 1))
        ),
        allowMissingColumns=True,
    )
    assignments = map_groups(
        sliced.withColumn("slice", xxhash64("region", "slice")).join(
            sets.select("key", "shingles"), "key"
        ),
        "slice",
        partial(_assign_cells, threshold=threshold),
        "region long, key long, size long, load long, old_label long, label long, "
        "cell int, in_core boolean",
    )
    return assignments.select(
        xxhash64("region", "cell").alias("region"),
        *["key", "label", "size", "in_core", "old_label"],
        col("load").alias("parent_load"),
    )


def _tile_regions(unsplittable: DataFrame, max_task_load: int) -> DataFrame:
    """Divide regions that pivots cannot split into blocks, and make each block pair a new region.

    Core sets are already connected to the cell's pivot, so they only need to be compared with the
    remaining sets (the rim).
    """
    n_rim_blocks = ceil(2 * col("rim_load") / max_task_load)
    n_core_blocks = ceil(2 * (col("load") - col("rim_load")) / max_task_load)
    in_core = col("in_core")
    key_hash = xxhash64("key")
    block_id = when(in_core, n_rim_blocks + pmod(key_hash, n_core_blocks)).otherwise(
        pmod(key_hash, n_rim_blocks)
    )
    n_paired_blocks = when(in_core, n_rim_blocks).otherwise(
        n_rim_blocks + n_core_blocks
    )
    paired = unsplittable.withColumn(
        "other", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
    )
    tile_id = xxhash64("region", least(block_id, "other"), greatest(block_id, "other"))
    return paired.withColumn("region", tile_id).select(*_MEMBER_COLUMNS)


@dataclass
class _Sets:
    """Dictionary-encoded sets, stored as a flat array of codes with offsets."""

    codes: np.ndarray
    offsets: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, shingles: pa.ListArray) -> "_Sets":
        encoded = shingles.flatten().dictionary_encode()
        offsets = counts_to_offsets(shingles.value_lengths().to_numpy())
        return cls(
            encoded.indices.to_numpy(),
            offsets,
            np.zeros(len(encoded.dictionary), np.int32),
        )

    def take(self, indices: np.ndarray) -> "_Sets":
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return _Sets(
            self.codes[concat_ranges(starts, sizes)],
            counts_to_offsets(sizes),
            self.marks,
        )

    def compare(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of each set's intersection and union with the set at index ``pivot``."""
        pivot_codes = self.codes[self.offsets[pivot] : self.offsets[pivot + 1]]
        self.marks[pivot_codes] = 1
        intersection = np.add.reduceat(
            self.marks[self.codes], self.offsets[:-1], dtype=np.int64
        )
        self.marks[pivot_codes] = 0
        return intersection, np.diff(self.offsets) + len(pivot_codes) - intersection


@dataclass
class _Region:
    """Sets being joined in a task. Set ``i`` has the label ``labels[rows[i]]``."""

    sets: _Sets
    rows: np.ndarray
    labels: np.ndarray
    threshold: Fraction

    def link(self, pivot: int) -> np.ndarray:
        """Merge the labels of the pivot and its matches, and return each set's distance to it."""
        intersection, union = self.sets.compare(pivot)
        is_similar = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        matched_labels = self.labels[self.rows[is_similar]]
        if (min_label := matched_labels.min()) != matched_labels.max():
            self.labels[np.isin(self.labels, matched_labels)] = min_label
        return 1 - intersection / union

    def is_connected(self) -> bool:
        labels = self.labels[self.rows]
        return bool((labels == labels[:1]).all())

    def cells(self, pivots: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Link the pivots; return those far enough apart to get a cell, and a membership mask."""
        centres = []
        distances = [np.full(len(self.rows), _OUTER_DISTANCE)]
        for pivot in pivots:
            pivot_distances = self.link(pivot)
            if (pivot_distances[centres] > _OUTER_DISTANCE).all():
                centres.append(pivot)
                distances.append(pivot_distances)
        distances = np.array(distances)
        margin = 2 * (1 - float(self.threshold)) + 1e-9
        within_margin = distances <= distances.min(axis=0) + margin
        # Similar sets are each within the margin of the other's cell; join them in the later one.
        return centres, within_margin & (
            np.arange(len(distances))[:, None] >= distances.argmin(axis=0)
        )

    def join(self) -> None:
        n_sets = len(self.rows)
        self.link(0)
        if n_sets == 2 or self.is_connected():
            return
        pivots = np.arange(0, n_sets, -(-n_sets // _NUM_PIVOTS))
        _, membership = self.cells(pivots)
        membership[:, pivots] = False
        if (membership.sum(axis=1) ** 2).sum() > _UNSPLITTABLE_SHARE * n_sets**2:
            self._link_rim()
            return
        for cell in map(np.flatnonzero, membership):
            if len(cell) > 1:
                _Region(
                    self.sets.take(cell), self.rows[cell], self.labels, self.threshold
                ).join()

    def _link_rim(self) -> None:
        """Use every set outside the largest component as a pivot."""
        _, first_indices, sizes = np.unique(
            self.labels[self.rows], return_index=True, return_counts=True
        )
        largest_component_row = self.rows[first_indices[sizes.argmax()]]
        for pivot, row in enumerate(self.rows):
            if self.labels[row] != self.labels[largest_component_row]:
                self.link(pivot)


def _join_regions(batch: pa.RecordBatch, threshold: Fraction) -> Columns:
    sets = _Sets.of(batch["shingles"])
    old_labels = batch["label"].to_numpy()
    new_labels = old_labels.copy()
    for start, end in pairwise(run_bounds(batch["region"].to_numpy())):
        rows = np.arange(end - start)
        _Region(sets.take(start + rows), rows, new_labels[start:end], threshold).join()
    changed = old_labels != new_labels
    return {"a": old_labels[changed], "b": new_labels[changed]}


def _assign_cells(batch: pa.RecordBatch, threshold: Fraction) -> Columns:
    batch = batch.sort_by([("slice", "ascending"), ("pivot_rank", "ascending")])
    sets = _Sets.of(batch["shingles"])
    labels = batch["label"].to_numpy().copy()
    assignments = []
    for start, end in pairwise(run_bounds(batch["slice"].to_numpy())):
        rows = np.arange(end - start)
        slice_labels = labels[start:end]
        pivots = rows[: len(rows) - batch["pivot_rank"][start:end].null_count]
        pivot_labels = slice_labels[pivots]
        centres, membership = _Region(
            sets.take(start + rows), rows, slice_labels, threshold
        ).cells(pivots)
        # Only the pivots are shared by all slices, so a component takes its first pivot's label.
        is_connected = slice_labels == slice_labels[pivots, None]
        slice_labels[:] = np.where(
            is_connected.any(axis=0),
            pivot_labels[is_connected.argmax(axis=0)],
            slice_labels,
        )
        membership[:, pivots] = False
        cell_idx, row_idx = np.nonzero(membership)
        in_core = (cell_idx > 0) & (
            slice_labels[row_idx] == slice_labels[np.array([0, *centres])[cell_idx]]
        )
        assignments.append((start + row_idx, cell_idx, in_core))
    row_idx, cell_idx, in_core = map(np.concatenate, zip(*assignments))
    return {
        **{
            name: batch[name].take(row_idx)
            for name in ("region", "key", "size", "load")
        },
        "old_label": batch["label"].take(row_idx),
        "label": labels[row_idx],
        "cell": cell_idx,
        "in_core": in_core,
    }
