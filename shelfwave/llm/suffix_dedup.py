"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

Suffixes are first bucketed by q-gram. Each bucket is refined by sorting on the bucket pointers of
the suffixes at a given offset, and the refined pointers are reused for the next, larger offset
(Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction", 2007). Sorting
stops at the match length: suffixes that still share a bucket start a repeated substring.

To distribute the work, Spark first buckets each suffix by the minimizer q-gram of its prefix, so
that equal substrings are co-located. Adjacent suffixes with the same minimizer are shuffled as one
*segment* of text. Bytes are fetched only for buckets with more than one distinct segment.
"""

from functools import partial, reduce
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    substring,
    xxhash64,
)

from shelfwave.llm import spans
from shelfwave.llm.batches import (
    Columns,
    map_groups,
    map_texts,
    concat_ranges,
    run_bounds,
)
from shelfwave.llm.grouping import with_group_totals
from shelfwave.llm.staging import interim_stages, stage, stage_with_row_ids
from shelfwave.llm.words import HASH_MULTIPLIER, TextBatch, find_minimizers

BUCKET_BYTES = 1_500_000

# Two pointers and a position are packed into one sort key, which limits the bytes per sort.
_POINTER_BITS = 21
_SORT_BYTES = 64 * 1024
_INITIAL_DEPTH = 2 * _POINTER_BITS // 8

# ``lead`` is the offset from a segment's first suffix to its minimizer q-gram.
_SEGMENT_SCHEMA = f"{spans.SPAN_SCHEMA}, lead int, bucket long, fingerprint long"


def remove_repeated_strings(
    docs: DataFrame, match_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of length ``match_bytes`` that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` spans, the ``kept`` bytes and
    ``text``, in which partially removed characters become U+FFFD. All occurrences are removed,
    including the first. Matches may overlap or occur within one document, but never cross document
    boundaries. ``bucket_bytes`` limits how much text a task sorts at once and does not affect the
    result.

    Texts are never truncated, and null text is treated as empty. Rows with a null id are processed
    normally. Duplicate rows match each other, and each produces an output row. Empty input returns
    an empty result, and extra columns are ignored.
    """
    if not 0 < 2 * match_bytes <= bucket_bytes <= 2**_POINTER_BITS - _SORT_BYTES:
        raise ValueError("bucket_bytes must hold two matches and be under two million")
    texts = spans.tag_texts(docs)
    with interim_stages() as stage_output:
        repeats = stage_output(_find_repeated_spans(texts, match_bytes, bucket_bytes))
    result = spans.remove_spans(texts, repeats)
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _find_repeated_spans(
    texts: DataFrame, match_bytes: int, bucket_bytes: int
) -> DataFrame:
    with interim_stages() as stage_output:
        split_fn = partial(_split_into_segments, match_bytes=match_bytes)
        segments = stage(map_texts(texts, split_fn, _SEGMENT_SCHEMA))
        candidates = with_group_totals(
            segments,
            ["bucket"],
            {"n": count("*")},
            ["doc_id", "start"],
            having=col("n") > 1,
        )
        counted = stage_output(_with_copy_counts(candidates.drop("n")))
    unresolved = stage(
        spans.with_span_bytes(_select_segments_to_sort(counted), texts).dropDuplicates(
            ["number"]
        )
    )

    within_limit = col("n_bytes") <= bucket_bytes
    repeats = [_select_duplicate_spans(counted)]
    to_sort = [unresolved.where(within_limit)]
    for leads_per_bucket in (isqrt(match_bytes), 1):
        if (oversized := unresolved.where(~within_limit)).isEmpty():
            break
        counted = stage(
            _with_copy_counts(
                _split_oversized_buckets(oversized, leads_per_bucket, match_bytes)
            )
        )
        unresolved = stage(_select_segments_to_sort(counted))
        repeats.append(_select_duplicate_spans(counted))
        to_sort.append(unresolved.where(within_limit))

    buckets = reduce(DataFrame.unionByName, to_sort).select(
        *spans.SPAN_COLUMNS, "bucket", "text"
    )
    refine_fn = partial(_refine_buckets, match_bytes=match_bytes)
    repeats.append(map_groups(buckets, "bucket", refine_fn, spans.SPAN_SCHEMA))
    return reduce(DataFrame.union, repeats)


def _qgram_length(match_bytes: int) -> int:
    return max(match_bytes // 4, min(match_bytes, 8))


def _split_into_segments(batch: pa.RecordBatch, match_bytes: int) -> Columns:
    """Split texts into runs of suffixes that share a minimizer (the q-gram with the lowest hash)."""
    texts = TextBatch(batch["text"])
    qgram_len = _qgram_length(match_bytes)
    hashes = (
        texts.eight_bytes() << np.uint64(8 * max(8 - qgram_len, 0))
    ) * HASH_MULTIPLIER
    counts = np.maximum(np.diff(texts.bounds) - match_bytes + 1, 0)
    suffixes = concat_ranges(texts.bounds[:-1], counts)
    minimizers = find_minimizers(hashes, match_bytes - qgram_len + 1)[suffixes]

    bounds = run_bounds(minimizers)
    anchor = minimizers[bounds[:-1]]
    start = suffixes[bounds[:-1]]
    end = suffixes[bounds[1:] - 1] + match_bytes
    row_idx = np.searchsorted(texts.bounds, start, side="right") - 1
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "text_tag": batch["text_tag"].take(row_idx),
        "start": start - texts.bounds[row_idx],
        "end": end - texts.bounds[row_idx],
        "lead": anchor - start,
        "bucket": texts.hashes(anchor, anchor + qgram_len).view(np.int64),
        "fingerprint": texts.hashes(start, end).view(np.int64),
    }


def _with_copy_counts(segments: DataFrame) -> DataFrame:
    """Assign each segment a row id and count the occurrences of its exact text."""
    aggs = {"copies": count("*"), "first_number": F.min("number")}
    with_ids = stage_with_row_ids(segments, "number")
    return with_group_totals(
        with_ids, ["bucket", "fingerprint"], aggs, ["number"]
    ).drop("fingerprint")


def _select_duplicate_spans(counted: DataFrame) -> DataFrame:
    return counted.where(col("copies") > 1).select(*spans.SPAN_COLUMNS)


def _select_segments_to_sort(counted: DataFrame) -> DataFrame:
    """Select the segments that still need sorting, with each bucket's size as ``n_bytes``.

    Segments are deduplicated, so a passage's sort cost does not depend on how often it occurs. Only
    buckets with multiple distinct segments, at least one of which has no duplicate, are kept.
    """
    return with_group_totals(
        counted.where(col("number") == col("first_number")).drop("first_number"),
        ["bucket"],
        {
            "n_distinct": count("*"),
            "fewest_copies": F.min("copies"),
            "n_bytes": F.sum(col("end") - col("start")),
        },
        ["number"],
        having=(col("n_distinct") > 1) & (col("fewest_copies") == 1),
    ).drop("copies", "n_distinct", "fewest_copies")


def _split_oversized_buckets(
    oversized: DataFrame, leads_per_bucket: int, match_bytes: int
) -> DataFrame:
    """Split oversized buckets in Spark, keying on a longer q-gram around the shared minimizer.

    Equal suffixes have the same offset (lead) to their minimizer. Suffixes with similar leads all
    cover a common byte range around it, which becomes the new bucket key. With one lead per bucket
    that range is the entire match, so each bucket contains only identical segments.
    """
    lead = col("lead")
    last_lead = lead - (length("text") - match_bytes)
    step = lit(leads_per_bucket)
    exploded = oversized.withColumn(
        "nearest", explode(sequence(last_lead - last_lead % step, lead, step))
    )
    min_lead = col("nearest")
    max_lead = least(min_lead + step - 1, lit(match_bytes - _qgram_length(match_bytes)))
    qgram = substring("text", lead - min_lead + 1, match_bytes - (max_lead - min_lead))

    new_lead = least(lead, max_lead)
    offset = lead - new_lead
    text = substring(
        "text", offset + 1, new_lead - greatest(last_lead, min_lead) + match_bytes
    )
    return exploded.select(
        *spans.DOCUMENT_KEYS,
        (col("start") + offset).alias("start"),
        (col("start") + offset + length(text)).alias("end"),
        new_lead.alias("lead"),
        xxhash64(qgram, min_lead).alias("bucket"),
        xxhash64(text).alias("fingerprint"),
        text.alias("text"),
    )


def _refine_buckets(batch: pa.RecordBatch, match_bytes: int) -> Columns:
    """Return the spans of repeated substrings in a batch of complete segment buckets."""
    bounds = TextBatch(batch["text"]).bounds
    bucket_bounds = run_bounds(batch["bucket"].to_numpy())
    chunk_bounds = bucket_bounds[run_bounds(bounds[bucket_bounds[:-1]] // _SORT_BYTES)]
    repeats = np.concatenate(
        [
            bounds[start]
            + find_repeated_suffixes(TextBatch(batch["text"][start:end]), match_bytes)
            for start, end in pairwise(chunk_bounds)
        ]
    )
    row_idx = np.searchsorted(bounds, repeats, side="right") - 1
    span_bounds = run_bounds(repeats - np.arange(len(repeats)) + row_idx)
    row_idx = row_idx[span_bounds[:-1]]
    doc_offset = batch["start"].to_numpy()[row_idx] - bounds[row_idx]
    return {
        "doc_id": batch["doc_id"].take(row_idx),
        "text_tag": batch["text_tag"].take(row_idx),
        "start": repeats[span_bounds[:-1]] + doc_offset,
        "end": repeats[span_bounds[1:] - 1] + match_bytes + doc_offset,
    }


def find_repeated_suffixes(texts: TextBatch, match_bytes: int) -> np.ndarray:
    """Return the sorted positions of suffixes that share a ``match_bytes`` prefix with another.

    A suffix's pointer is the index of its bucket in the suffix array. A suffix is dropped from the
    sort once it is the only one in its bucket or is shorter than the current depth.
    """
    suffixes = np.arange(len(texts.bytes))
    suffix_lengths = np.repeat(texts.bounds[1:], np.diff(texts.bounds)) - suffixes
    pointers = np.zeros(len(suffixes), np.int64)

    depth = min(_INITIAL_DEPTH, match_bytes)
    suffixes = suffixes[suffix_lengths >= depth]
    keys = (texts.eight_bytes()[suffixes].byteswap() >> np.uint64(64 - 8 * depth)).view(
        np.int64
    )
    while True:
        sorted_keys = np.sort(keys << _POINTER_BITS | suffixes)
        suffixes = sorted_keys & (2**_POINTER_BITS - 1)
        bounds = run_bounds(sorted_keys >> _POINTER_BITS)
        starts, sizes = bounds[:-1], np.diff(bounds)
        parent_pointers = pointers[suffixes[starts]]
        parent_bounds = run_bounds(parent_pointers)
        parent_starts = np.repeat(starts[parent_bounds[:-1]], np.diff(parent_bounds))
        pointers[suffixes] = np.repeat(parent_pointers + starts - parent_starts, sizes)
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        if depth == match_bytes:
            return np.sort(suffixes)
        offset = min(depth, match_bytes - depth)
        depth += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= depth]
        keys = pointers[suffixes] << _POINTER_BITS | pointers[suffixes + offset]
