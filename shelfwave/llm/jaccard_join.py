"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

The join uses the recursive Voronoi partitioning in ``metric_join``. Unrelated documents are all at
distance 1 from each other, so no pivot can separate them, and the recursion cannot start from the
whole corpus. The initial regions come from prefix filtering instead: each has a pivot document and
contains the documents that share one of their rarest shingles with it. No step is approximate.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, lit, when

from shelfwave.frames import prefilter_by_key_hash
from shelfwave.llm.batches import Columns, to_list_array, map_texts
from shelfwave.llm.components import connected_components
from shelfwave.llm.grouping import look_up
from shelfwave.llm.metric_join import (
    MAX_TASK_LOAD,
    threshold_to_fraction,
    similarity_join_by_region,
)
from shelfwave.llm.shingle_tally import count_shingle_frequencies
from shelfwave.llm.staging import interim_stages, stage, stage_with_row_ids
from shelfwave.llm.words import WordBatch

_SHINGLE_SET_SCHEMA = "doc_id long, fingerprint binary, size long, shingles array<long>"

# The sketch pass samples this multiple of the fraction of shingles that a match may lack.
_SKETCH_SHARE_FACTOR = Fraction(3, 2)
# Shingles with a higher document frequency are looked up only for sets with few rare shingles.
_RARE_MAX_DOC_FREQ = 16


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    A document is represented by its set of ``shingle_words``-word shingles, with ASCII lowercased;
    a shorter text is one shingle. Documents are connected if their similarity is greater than or
    equal to ``threshold``, and a component is identified by its smallest id.

    Texts are never truncated. A text that is null or has no words matches nothing. A row with a
    null id is excluded from matching and has a null component. Duplicate rows match each other,
    and each gets an output row. Empty input gives empty output, and other columns are ignored.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = docs.select(col("doc_id").cast("long"), "text")

    share = min(_SKETCH_SHARE_FACTOR * (1 - min_similarity), Fraction(1))
    build_sketches = partial(
        _build_shingle_sets, shingle_words=shingle_words, share=share
    )
    sketches = stage_with_row_ids(
        map_texts(texts, build_sketches, _SHINGLE_SET_SCHEMA), "key"
    )
    representatives = stage(
        _filter_candidate_docs(sketches, min_similarity)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )

    build_full_sets = partial(
        _build_shingle_sets, shingle_words=shingle_words, share=Fraction(1)
    )
    sets = map_texts(
        prefilter_by_key_hash(texts, representatives, ["doc_id"]),
        build_full_sets,
        _SHINGLE_SET_SCHEMA,
    )
    id_cols = ["doc_id", "fingerprint"]
    sets = stage_with_row_ids(
        sets.dropDuplicates(id_cols).join(representatives, id_cols, "semi"), "key"
    )
    edges = similarity_join_by_region(
        _assign_initial_regions(sets, min_similarity),
        sets,
        min_similarity,
        max_task_load,
    )

    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    clusters = representatives.join(components, "doc_id", "left").select(
        "fingerprint", coalesce("component", "doc_id").alias("component")
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return look_up(sketches, clusters, "fingerprint", ["key"]).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns.

    Duplicate rows are reduced to one. Rows with a null id are kept, deduplicated by text.
    """
    with interim_stages() as stage_result:
        clusters = cluster_near_duplicates(docs, shingle_words, threshold)
        duplicate_ids = stage_result(
            clusters.where(col("doc_id") != col("component_id")).select("doc_id")
        )
    return docs.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _build_shingle_sets(
    batch: pa.RecordBatch, shingle_words: int, share: Fraction
) -> Columns:
    """Return each set's fingerprint, size and shingles in the lowest ``share`` of the hash range."""
    sets = WordBatch(pc.ascii_lower(batch["text"])).shingle_sets(shingle_words)
    max_hash = max(int(share * 2**64) - 1, 0) - 2**63
    counts = [shingles.searchsorted(max_hash, side="right") for shingles in sets]
    sampled_shingles = np.concatenate(
        [shingles[:count] for shingles, count in zip(sets, counts)]
    )
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "size": [len(shingles) for shingles in sets],
        "shingles": to_list_array(sampled_shingles, np.array(counts)),
    }


def _meets_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= col("size") * threshold.numerator


def _filter_frequent_shingle_sets(
    sets: DataFrame, frequencies: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the sets that could match without the shingles that are rare in ``frequencies``."""
    rare_counts = (
        frequencies.dropna(subset="key")
        .groupBy("key")
        .agg(F.sum("count").alias("n_rare"))
    )
    n_frequent = col("size") - coalesce("n_rare", lit(0))
    return sets.join(rare_counts, "key", "left").where(
        _meets_min_overlap(n_frequent, threshold)
    )


def _filter_candidate_docs(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop the documents that provably have too many unique shingles to match another document.

    Every sketch covers the same hash range, so a shingle seen once is unique in the corpus.
    This prunes most of a corpus while shuffling only a small fraction of its shingles.
    """
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("size") > 0))
    return _filter_frequent_shingle_sets(
        valid_sketches, count_shingle_frequencies(sketches, rare_up_to=1), threshold
    )


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to regions by prefix filtering, so that any two similar sets share a region.

    A shingle's pivot is the first set that contains it. With shingles in ascending frequency order,
    the first one that two similar sets share must be followed, in both, by enough others to reach
    the threshold. A set is assigned only to those shingles' pivots, so boilerplate adds no regions.
    """
    rarest_first = Window.partitionBy("key").orderBy("holders", desc("region"))
    suffix_size = col("size") - F.sum("count").over(rarest_first) + col("count")
    with interim_stages() as stage_result:
        return stage_result(
            _count_prefix_shingles(sets, threshold)
            .groupBy("key", "holders", col("first_holder").alias("region"))
            .agg(F.sum("count").alias("count"))
            .join(sets.select("key", "size", col("doc_id").alias("label")), "key")
            .withColumn("from_here_on", suffix_size)
            .where(
                (col("holders") > 1)
                & _meets_min_overlap(col("from_here_on"), threshold)
            )
            .select("region", "key", "label", "size")
            .distinct()
        )


def _count_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Count each set's rare shingles, and its frequent ones if those alone could give a match."""
    frequencies = stage(count_shingle_frequencies(sets, _RARE_MAX_DOC_FREQ))
    lookup_keys = stage(
        _filter_frequent_shingle_sets(sets, frequencies, threshold).select("key")
    )
    shingles = (
        prefilter_by_key_hash(sets, lookup_keys, ["key"])
        .join(lookup_keys, "key", "semi")
        .select("key", explode("shingles").alias("shingle"))
    )
    frequent_shingles = frequencies.where(col("key").isNull()).drop("key")
    frequent_counts = look_up(shingles, frequent_shingles, "shingle", ["key"])
    return frequencies.unionByName(frequent_counts).dropna(subset=["key", "holders"])
