"""Exact shingle document frequencies, computed in a single shuffle.

A corpus has about as many shingles as words, so one row per shingle is expensive to hash and sort.
Instead, shingles are shuffled as arrays, one per block of sets and hash bucket. Both the map and
reduce sides collapse the entries of a frequent shingle into one weighted entry, which prevents skew
from boilerplate and large groups of duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from shelfwave.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    counts_to_offsets,
    run_bounds,
)

# Number of shingles a task processes at a time, using about 60 MB.
BLOCK_SHINGLES = 500_000
_MIN_TASKS = 32

# Entries are stored as a 2D array with these three rows. A weight is a document count.
_ENTRY_COLUMNS = ("shingles", "keys", "weights")
_PACKET_SCHEMA = (
    "bucket long, shingles array<long>, keys array<long>, weights array<long>"
)
_FREQUENCY_SCHEMA = (
    "key long, shingle long, holders long, first_holder long, count long"
)


def count_shingle_frequencies(
    shingle_sets: DataFrame, rare_up_to: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Compute each shingle's document frequency (``holders``) and minimum key (``first_holder``).

    Each row of ``shingle_sets`` has a unique ``key`` and distinct ``shingles``. Shingles with a
    frequency of at most ``rare_up_to`` are aggregated into a ``count`` for each ``key`` containing
    them. These counts are partial, so callers must sum rows that match on all other columns. Every
    other ``shingle`` gets one row with a null key. ``block_shingles`` does not affect the totals.
    """
    shingle_sets = shingle_sets.select("key", "shingles")
    n_tasks, n_buckets = _plan_partitions(shingle_sets, block_shingles)
    map_fn = partial(
        _bucket_shingles,
        rare_up_to=rare_up_to,
        block_shingles=block_shingles,
        n_buckets=n_buckets,
    )
    bucketed = (
        map_batches(shingle_sets, map_fn, _PACKET_SCHEMA)
        .repartitionById(n_tasks, (col("bucket") % n_tasks).cast("int"))
        .sortWithinPartitions("bucket")
    )
    reduce_fn = partial(
        _aggregate_buckets, rare_up_to=rare_up_to, block_shingles=block_shingles
    )
    return map_batches(bucketed, reduce_fn, _FREQUENCY_SCHEMA)


def _plan_partitions(shingle_sets: DataFrame, block_shingles: int) -> tuple[int, int]:
    """Return the task and bucket counts, with roughly block-sized buckets split evenly over tasks."""
    n_blocks = (
        shingle_sets.agg(F.sum(size("shingles"))).first()[0] or 0
    ) / block_shingles
    shuffle_partitions = int(
        shingle_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = min(max(round(n_blocks), _MIN_TASKS), shuffle_partitions)
    return n_tasks, n_tasks * max(round(n_blocks / n_tasks), 1)


def _bucket_shingles(
    batches: Iterator[pa.RecordBatch],
    rare_up_to: int,
    block_shingles: int,
    n_buckets: int,
) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["shingles"].value_lengths().to_numpy()
        for start, end in pairwise(
            run_bounds(counts_to_offsets(sizes)[:-1] // block_shingles)
        ):
            shingles = batch["shingles"][start:end].flatten().to_numpy()
            if not len(shingles):
                continue
            keys = np.repeat(batch["key"][start:end].to_numpy(), sizes[start:end])
            entries = _collapse_frequent_shingles(
                np.stack([shingles, keys, np.ones_like(keys)]), rare_up_to
            )
            buckets = (entries[0] % n_buckets).astype(np.min_scalar_type(n_buckets))
            # A stable sort keeps equal keys adjacent, so they compress very well.
            order = np.argsort(buckets, kind="stable")
            bounds = run_bounds(buckets[order])
            list_arrays = (
                to_list_array(values[order], np.diff(bounds)) for values in entries
            )
            yield {
                "bucket": buckets[order[bounds[:-1]]],
                **dict(zip(_ENTRY_COLUMNS, list_arrays)),
            }


def _aggregate_buckets(
    batches: Iterator[pa.RecordBatch], rare_up_to: int, block_shingles: int
) -> Iterator[Columns]:
    chunks = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(run_bounds(batch["bucket"].to_numpy()))
    )
    for _, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0].as_py()):
        entries = _gathered(bucket_chunks, rare_up_to, block_shingles)
        (shingles, keys, _), (doc_freqs, min_keys) = entries, _compute_doc_frequencies(
            entries
        )
        freq_table = pa.table(
            {
                "key": keys,
                "shingle": shingles,
                "holders": doc_freqs,
                "first_holder": min_keys,
            }
        )
        is_rare = doc_freqs <= rare_up_to
        yield from _count_by_group(freq_table.filter(is_rare), "key", blank="shingle")
        yield from _count_by_group(
            freq_table.filter(~is_rare & (keys == min_keys)), "shingle", blank="key"
        )


def _gathered(
    chunks: Iterable[pa.RecordBatch], rare_up_to: int, block_shingles: int
) -> np.ndarray:
    """Concatenate one bucket's entries, collapsing them whenever they exceed the block size."""
    entries = np.empty((len(_ENTRY_COLUMNS), 0), np.int64)
    for chunk in chunks:
        if entries.shape[1] > block_shingles:
            entries = _collapse_frequent_shingles(entries, rare_up_to)
        entries = np.hstack(
            [entries, [chunk[name].flatten().to_numpy() for name in _ENTRY_COLUMNS]]
        )
    return entries


def _count_by_group(
    freq_table: pa.Table, group_col: str, blank: str
) -> Iterator[Columns]:
    groups = freq_table.group_by(
        [group_col, "holders", "first_holder"], use_threads=False
    )
    for batch in groups.aggregate([([], "count_all")]).combine_chunks().to_batches():
        columns = dict(zip(batch.column_names, batch.columns))
        yield columns | {
            "count": columns["count_all"],
            blank: pa.nulls(len(batch), pa.int64()),
        }


def _compute_doc_frequencies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequency and minimum key of each entry's shingle."""
    shingles, keys, weights = entries
    order = np.argsort(shingles)
    bounds = run_bounds(shingles[order])
    doc_freqs = np.empty_like(weights)
    min_keys = np.empty_like(keys)
    doc_freqs[order] = np.add.reduceat(weights[order], bounds[:-1]).repeat(
        np.diff(bounds)
    )
    min_keys[order] = np.minimum.reduceat(keys[order], bounds[:-1]).repeat(
        np.diff(bounds)
    )
    return doc_freqs, min_keys


def _collapse_frequent_shingles(entries: np.ndarray, rare_up_to: int) -> np.ndarray:
    """Collapse each frequent shingle's entries into one weighted entry with the minimum key."""
    (shingles, keys, _), (doc_freqs, min_keys) = entries, _compute_doc_frequencies(
        entries
    )
    is_rare = doc_freqs <= rare_up_to
    keep_mask = is_rare | (keys == min_keys)
    return np.stack(
        [
            shingles[keep_mask],
            keys[keep_mask],
            np.where(is_rare, 1, doc_freqs)[keep_mask],
        ]
    )
