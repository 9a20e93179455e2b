"""Remove paragraphs that are exact or near duplicates of those in an earlier document.

Candidate pairs come from MinHash LSH, with bands tuned for high recall, and are verified by exact
Jaccard similarity. The connected components of the verified pairs form duplicate clusters, and
each cluster is retained only in its first document.

LSH would miss a passage pasted into the middle of a line, since it is not a separate paragraph.
Excerpts starting at content-defined anchors are therefore also clustered, by exact match. So are
whole texts, so that a duplicate document also loses the short lines between its paragraphs.
Each duplicate excerpt is then extended word by word for as long as it matches any earlier document.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from shelfwave.frames import prefilter_by_key_hash
from shelfwave.llm import spans
from shelfwave.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_groups,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
)
from shelfwave.llm.components import connected_components
from shelfwave.llm.grouping import look_up, with_group_totals
from shelfwave.llm.metric_join import threshold_to_fraction, similarity_join_by_region
from shelfwave.llm.staging import interim_stages, stage
from shelfwave.llm.words import HASH_MULTIPLIER, WordBatch, find_minimizers, splitmix64

_OCCURRENCE = ["doc_id", "start"]
_UNIT = [*spans.SPAN_COLUMNS, "left_margin", "right_margin", "key"]

# Target margins per salt bucket (the "lane" column). More frequent excerpts are salted to limit skew.
_LANE_MARGINS = 1_000
# Target margins per sort task, about 30 MB.
_TASK_MARGINS = 100_000


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH ``(bands, rows)`` that achieves ``recall`` at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


@dataclass(frozen=True)
class ParagraphDedupSettings:
    """Settings for duplicate paragraph and passage detection.

    A paragraph is a line, or a run of shorter lines, with at least ``min_words`` words. A text with
    fewer words is a single paragraph. Two paragraphs are near duplicates if their shingles, after
    ASCII lowercasing, have a Jaccard similarity of at least ``threshold``. Such a pair shares an
    LSH bucket with probability at least ``recall``. Any exact duplicate of ``passage_words`` words,
    at any position, is detected through an excerpt of ``excerpt_words`` words and removed in full.
    """

    min_words: int = 20
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 24
    passage_words: int = 50
    excerpt_words: int = 32

    def __post_init__(self):
        if (
            not self.shingle_words
            <= self.min_words
            <= self.excerpt_words
            <= self.passage_words
        ):
            raise ValueError(
                "Shingles, paragraphs, excerpts and passages must grow in that order"
            )


def remove_repeated_paragraphs(
    docs: DataFrame, settings: ParagraphDedupSettings = ParagraphDedupSettings()
) -> DataFrame:
    """Deduplicate paragraphs and passages across documents.

    Returns ``doc_id``, the remaining ``text``, ``n_bytes``, ``n_removed`` and ``removed``, which
    lists the removed byte spans. Whitespace around those spans is preserved. Within a cluster, the
    document with the smallest id keeps all its occurrences.

    Texts are never truncated, and a null text is returned as empty. Rows with a null id are
    excluded from matching and keep their full text. Duplicate rows count as one document and get
    the same result. Empty input produces empty output, and extra columns are ignored.
    """
    texts = spans.tag_texts(docs)
    with interim_stages() as stage_result:
        shared_spans = stage_result(_find_shared_spans(_cluster_units(texts, settings)))
    with interim_stages() as stage_result:
        extensions = stage_result(
            _find_repeated_margin_spans(_find_candidate_margins(shared_spans), texts)
        )
    removals = (
        shared_spans.where("is_repeat").select(*spans.SPAN_COLUMNS).union(extensions)
    )
    return spans.remove_spans(texts, removals).select(
        "doc_id",
        col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        "removed",
    )


def _cluster_units(texts: DataFrame, settings: ParagraphDedupSettings) -> DataFrame:
    """Return every paragraph, whole text and excerpt, with its cluster id as ``key``."""
    units = stage(
        map_texts(
            texts.where(col("doc_id").isNotNull()),
            lambda batch: _extract_units(batch, settings),
            f"{spans.SPAN_SCHEMA}, left_margin int, right_margin int, key long, bands array<long>",
        )
    )
    paragraphs = units.where(size("bands") > 0)
    excerpts = units.where(size("bands") == 0)

    components = connected_components(
        _verify_candidate_pairs(paragraphs, texts, settings)
    )
    clustered = look_up(
        paragraphs, components.withColumnRenamed("node", "key"), "key", _OCCURRENCE
    )
    clustered = clustered.withColumn("key", coalesce("component", "key"))
    return stage(clustered.select(*_UNIT)).union(excerpts.select(*_UNIT))


def _find_shared_spans(units: DataFrame) -> DataFrame:
    """Return the spans whose key occurs in more than one document.

    ``is_repeat`` flags spans outside the first document, and ``copies`` is the span count per key.
    """
    shared_spans = with_group_totals(
        units,
        ["key"],
        {
            "first_doc": F.min("doc_id"),
            "last_doc": F.max("doc_id"),
            "copies": count("*"),
        },
        _OCCURRENCE,
        having=col("first_doc") != col("last_doc"),
    )
    is_repeat = col("doc_id") != col("first_doc")
    return shared_spans.select(*units.columns, "copies", is_repeat.alias("is_repeat"))


def _find_candidate_margins(shared_spans: DataFrame) -> DataFrame:
    """Return the margins that need to be compared, keyed by excerpt and side."""
    excerpts = look_up(
        shared_spans,
        _find_uncovered_sides(shared_spans.where("is_repeat")),
        "key",
        _OCCURRENCE,
    )
    excerpts = stage(excerpts.where(col("left_open") | col("right_open")))

    def select_margins(side: str, start: Column, end: Column) -> DataFrame:
        return excerpts.where(col(f"{side}_open") & (start < end)).select(
            *spans.DOCUMENT_KEYS,
            start.alias("start"),
            end.alias("end"),
            lit(side == "left").alias("is_left"),
            xxhash64("key", lit(side)).alias("key"),
            ceil(col("copies") / _LANE_MARGINS).alias("n_lanes"),
        )

    left_margins = select_margins(
        "left", col("start") - col("left_margin"), col("start")
    )
    return left_margins.union(
        select_margins("right", col("end"), col("end") + col("right_margin"))
    )


def _find_uncovered_sides(duplicates: DataFrame) -> DataFrame:
    """Return the excerpt keys with any margin extending past the spans already being removed."""
    doc_window = Window.partitionBy(*spans.DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    runs = (
        duplicates.withColumn("opening", new_run_start)
        .withColumn("run_start", F.max("opening").over(doc_window))
        .withColumn(
            "run_end",
            F.max("end").over(Window.partitionBy(*spans.DOCUMENT_KEYS, "run_start")),
        )
    )
    side_conditions = {
        "left_open": col("start") - col("left_margin") < col("run_start"),
        "right_open": col("end") + col("right_margin") > col("run_end"),
    }
    return (
        runs.where(side_conditions["left_open"] | side_conditions["right_open"])
        .groupBy("key")
        .agg(
            *(
                bool_or(is_uncovered).alias(name)
                for name, is_uncovered in side_conditions.items()
            )
        )
    )


def _find_repeated_margin_spans(margins: DataFrame, texts: DataFrame) -> DataFrame:
    """Return spans covering each margin's longest match with an earlier document's for that key.

    Each margin is read once and compared with those that share its key and salt. This resolves the
    margin if its key has a single salt bucket or if the whole margin is a duplicate. Unresolved
    margins are then compared across salts.
    """
    candidate_texts = prefilter_by_key_hash(
        texts, margins.select("doc_id").distinct(), ["doc_id"]
    )
    salted_key = xxhash64("key", pmod(xxhash64(*_OCCURRENCE), col("n_lanes")))
    salted = spans.with_span_bytes(margins, candidate_texts).withColumn(
        "lane", salted_key
    )
    schema = f"{spans.SPAN_SCHEMA}, origin int, prefixes array<long>, edges array<int>"
    within_salt = stage(map_groups(salted, "lane", _compare_within_salt, schema))

    across_salts = _compare_across_salts(
        within_salt.where(col("origin").isNotNull()).drop("start", "end")
    )
    span_dfs = [
        within_salt.where(col("origin").isNull()),
        across_salts.where(col("key").isNull()),
        _find_shared_spans(across_salts.where(col("key").isNotNull())).where(
            "is_repeat"
        ),
    ]
    return reduce(DataFrame.union, (df.select(*spans.SPAN_COLUMNS) for df in span_dfs))


def _compare_across_salts(unresolved: DataFrame) -> DataFrame:
    """Sort and compare margins by prefix hash, so common prefixes are adjacent for any task count."""
    sort_keys = [col("prefixes")[0], "prefixes", *_OCCURRENCE]
    n_tasks = unresolved.count() // _TASK_MARGINS + 1
    sorted_margins = unresolved.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    compare_batches = partial(map, _compare_sorted_margins)
    return stage(
        map_batches(sorted_margins, compare_batches, f"{spans.SPAN_SCHEMA}, key long")
    )


def _compare_within_salt(batch: pa.RecordBatch) -> Columns:
    """Return the duplicate span of each resolved margin and the prefixes of each unresolved one.

    Words are ordered outwards from ``origin``, the offset where the margin adjoins its excerpt.
    ``prefixes`` holds the cumulative hash up to and including each word, and ``edges`` holds the
    byte offset where each prefix ends.
    """
    words = WordBatch(pc.ascii_lower(batch["text"].view(pa.string())))
    doc_id, is_left, start, end, key, n_salts = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "is_left", "start", "end", "key", "n_lanes")
    )
    row, word_idx = words.windows(1)
    distance = word_idx - words.bounds[row]
    outward_idx = np.where(is_left[row], words.bounds[row + 1] - 1 - distance, word_idx)
    positional_hashes = splitmix64(
        words.hashes[outward_idx] + distance.astype(np.uint64) * HASH_MULTIPLIER
    )
    prefix_sums = np.insert(np.cumsum(positional_hashes), 0, 0)
    base = splitmix64(key.view(np.uint64)) - prefix_sums[words.bounds[:-1]]
    prefixes = (base[row] + prefix_sums[1:]).view(np.int64)
    edges = np.where(is_left[row], words.starts[outward_idx], words.ends[outward_idx])
    edges += (start - words.texts.bounds[:-1])[row]

    n_repeated = np.bincount(
        row[_occurs_in_earlier_document(prefixes, doc_id[row])], minlength=len(batch)
    )
    origin = np.where(is_left, end, start)
    match_edge = np.where(
        n_repeated > 0, edges[words.bounds[:-1] + n_repeated - 1], origin
    )
    is_resolved = (n_salts == 1) | (n_repeated == words.counts)
    output_rows = np.flatnonzero(~is_resolved | (n_repeated > 0))
    n_prefixes = np.where(is_resolved, 0, words.counts)[output_rows]
    prefix_mask = ~is_resolved[row]
    return {
        **_build_spans(
            batch, output_rows, origin[output_rows], match_edge[output_rows]
        ),
        "origin": pa.array(origin[output_rows], mask=is_resolved[output_rows]),
        "prefixes": to_list_array(prefixes[prefix_mask], n_prefixes),
        "edges": to_list_array(edges[prefix_mask], n_prefixes),
    }


def _compare_sorted_margins(batch: pa.RecordBatch) -> Columns:
    """Return the span of each sorted margin that is duplicated in the batch, with a null ``key``.

    Only prefixes of the first and last margins can also occur in other batches. For each such
    prefix, the span in the batch's earliest document is also emitted, with the prefix as ``key``.
    """
    prefixes, edges = (
        batch[name].flatten().to_numpy() for name in ("prefixes", "edges")
    )
    counts = batch["prefixes"].value_lengths().to_numpy()
    row = np.repeat(np.arange(len(batch)), counts)
    is_repeat = _occurs_in_earlier_document(prefixes, batch["doc_id"].to_numpy()[row])
    match_continues = np.append(is_repeat[1:] & (row[1:] == row[:-1]), False)
    at_batch_boundary = np.isin(
        prefixes, np.append(prefixes[: counts[0]], prefixes[-counts[-1] :])
    )
    output_idx = np.flatnonzero(
        np.where(is_repeat, ~match_continues, at_batch_boundary)
    )
    return {
        **_build_spans(
            batch,
            row[output_idx],
            batch["origin"].to_numpy()[row[output_idx]],
            edges[output_idx],
        ),
        "key": pa.array(prefixes[output_idx], mask=is_repeat[output_idx]),
    }


def _occurs_in_earlier_document(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that also occur in a document with a smaller id."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _build_spans(
    batch: pa.RecordBatch, row: np.ndarray, origins: np.ndarray, edges: np.ndarray
) -> Columns:
    return {
        **{name: batch[name].take(row) for name in spans.DOCUMENT_KEYS},
        "start": np.minimum(origins, edges),
        "end": np.maximum(origins, edges),
    }


def _verify_candidate_pairs(
    paragraphs: DataFrame, texts: DataFrame, settings: ParagraphDedupSettings
) -> DataFrame:
    """Return edges between distinct paragraph keys that share a bucket and meet the threshold."""
    candidates = with_group_totals(
        paragraphs.select(
            "key",
            F.hash(*_OCCURRENCE).alias("occurrence"),
            explode("bands").alias("band"),
        ),
        ["band"],
        {"region": F.min("key"), "last_key": F.max("key")},
        ["occurrence"],
        having=col("region") != col("last_key"),
    )
    # Identify buckets by their minimum key, so a pair colliding in many bands is compared about once.
    bucket_members = stage(candidates.select("region", "key").distinct())
    representatives = (
        paragraphs.groupBy("key")
        .agg(F.min(struct(*spans.SPAN_COLUMNS)).alias("first"))
        .join(bucket_members, "key", "left_semi")
        .select("first.*", "key")
    )

    def compute_shingle_sets(batch: pa.RecordBatch) -> Columns:
        words = WordBatch(pc.ascii_lower(batch["text"].view(pa.string())))
        return {
            "key": batch["key"],
            "shingles": words.shingle_sets(settings.shingle_words),
        }

    paragraph_texts = (
        spans.with_span_bytes(representatives, texts)
        .select("key", "text")
        .dropDuplicates(["key"])
    )
    shingle_sets = stage(
        map_texts(
            paragraph_texts, compute_shingle_sets, "key long, shingles array<long>"
        )
    )
    sizes = shingle_sets.select(
        "key", col("key").alias("label"), size("shingles").alias("size")
    )
    return similarity_join_by_region(
        bucket_members.join(sizes, "key"),
        shingle_sets,
        threshold_to_fraction(settings.threshold),
    )


def _extract_units(batch: pa.RecordBatch, settings: ParagraphDedupSettings) -> Columns:
    """Extract paragraphs (with their LSH band hashes), whole texts and excerpts.

    Units with the same shingles get the same key. An excerpt's margins are the bytes on either
    side that a passage containing the excerpt could cover.
    """
    words = WordBatch(pc.ascii_lower(batch["text"]))
    shingles = splitmix64(words.shingles(settings.shingle_words))

    paragraph_starts, paragraph_ends = _find_paragraph_bounds(words, settings.min_words)
    text_bounds = np.unique(words.bounds)
    _, passage_starts = words.windows(settings.passage_words)
    anchors = find_minimizers(
        shingles, settings.passage_words - settings.excerpt_words + 1
    )[passage_starts]
    anchors = anchors[run_bounds(anchors)[:-1]]

    n_paragraphs = len(paragraph_starts)
    first = np.concatenate([paragraph_starts, text_bounds[:-1], anchors])
    end = np.concatenate(
        [paragraph_ends, text_bounds[1:], anchors + settings.excerpt_words]
    )
    n_shingles = np.maximum(end - first - settings.shingle_words + 1, 1)
    prefix_sums = np.insert(np.cumsum(shingles), 0, 0)
    bands = _compute_band_hashes(
        shingles, first[:n_paragraphs], n_shingles[:n_paragraphs], settings
    )

    row = np.searchsorted(words.bounds, first, side="right") - 1
    margin_words = np.zeros_like(first)
    margin_words[len(first) - len(anchors) :] = (
        settings.passage_words - settings.excerpt_words
    )
    margin_first = np.maximum(first - margin_words, words.bounds[row])
    margin_end = np.minimum(end + margin_words, words.bounds[row + 1])
    return {
        "doc_id": batch["doc_id"].take(row),
        "text_tag": batch["text_tag"].take(row),
        "start": words.starts[first] - words.texts.bounds[row],
        "end": words.ends[end - 1] - words.texts.bounds[row],
        "left_margin": words.starts[first] - words.starts[margin_first],
        "right_margin": words.ends[margin_end - 1] - words.ends[end - 1],
        "key": (prefix_sums[first + n_shingles] - prefix_sums[first]).view(np.int64),
        "bands": to_list_array(
            bands.ravel(),
            np.repeat([bands.shape[1], 0], [n_paragraphs, len(first) - n_paragraphs]),
        ),
    }


def _find_paragraph_bounds(
    words: WordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) word index of each paragraph.

    Short lines are first merged between blank lines, which keeps hard-wrapped paragraphs separate.
    Blocks that are still too short, such as spaced list items, are then merged across blank lines.
    """
    bounds = np.searchsorted(words.starts, words.texts.line_bounds())
    blank_lines = bounds[1:][np.diff(bounds) == 0]
    for breaks in (np.union1d(words.bounds, blank_lines), words.bounds):
        is_long = np.diff(bounds) >= min_words
        bounds = np.unique(
            np.concatenate([breaks, bounds[:-1][is_long], bounds[1:][is_long]])
        )
    is_text_boundary = np.isin(bounds, words.bounds)
    is_paragraph = (np.diff(bounds) >= min_words) | (
        is_text_boundary[:-1] & is_text_boundary[1:]
    )
    return bounds[:-1][is_paragraph], bounds[1:][is_paragraph]


def _compute_band_hashes(
    shingles: np.ndarray,
    first: np.ndarray,
    counts: np.ndarray,
    settings: ParagraphDedupSettings,
) -> np.ndarray:
    """Return one hash for each LSH band of each paragraph's MinHash signature."""
    n_bands, n_rows = tune_bands(
        settings.threshold, settings.recall, settings.max_hashes
    )
    permutations = splitmix64(
        np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)
    ) | np.uint64(1)
    values = shingles[concat_ranges(first, counts)]
    starts = counts_to_offsets(counts)[:-1]
    bands = np.zeros((len(first), n_bands), np.uint64)
    for i, multiplier in enumerate(permutations):
        band = i // n_rows
        bands[:, band] = splitmix64(
            bands[:, band] ^ np.minimum.reduceat(values * multiplier, starts)
        )
    return bands.view(np.int64)
