"""Rule-based document statistics and isolation forest anomaly detection.

Random splits isolate an outlier in few steps, so a short mean path length across random trees
indicates an anomaly (Liu, Ting and Zhou, "Isolation Forest", 2008). The forest is trained only on
good documents, because similar low-quality documents are common enough to form clusters and mask
each other. Both good and bad labels are then used to calibrate the anomaly score threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, floor, greatest, lit

from shelfwave.llm.batches import Columns, map_texts, run_bounds
from shelfwave.llm.labels import clean_labels
from shelfwave.llm.sampling import bounded_sample
from shelfwave.llm.staging import stage
from shelfwave.llm.words import HASH_MULTIPLIER, WordBatch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_other_marks",
]

_REPEAT_WINDOW = 3
_SCORE_BINS = 1000
# Rate differences well below this are negligible, even if good documents have zero variance.
_MIN_FEATURE_RANGE = 0.05


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``STATISTIC_COLUMNS`` (all 0 for null or empty text).

    ``word_chars`` counts code points in words, ``n_capitals`` counts A-Z, and ``n_other_marks``
    counts ASCII punctuation other than ``SYMBOLS``, periods and commas. ``n_lines`` counts lines
    containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any word trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} long" for name in ["doc_id", *STATISTIC_COLUMNS])
    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        _compute_batch_statistics,
        schema,
    )


def _build_byte_classes() -> dict[str, np.ndarray]:
    byte_values = np.arange(256)
    is_symbol = np.isin(byte_values, list(SYMBOLS))
    is_punctuation = np.array(
        [
            32 < c < 127 and not chr(c).isalnum() and chr(c) not in ".,"
            for c in byte_values
        ]
    )
    is_uppercase = (byte_values >= ord("A")) & (byte_values <= ord("Z"))
    return {
        "n_symbols": is_symbol,
        "n_capitals": is_uppercase,
        "n_other_marks": is_punctuation & ~is_symbol,
    }


_BYTE_CLASSES = _build_byte_classes()


def _compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"])
    texts = words.texts

    def count_per_text(rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(batch))

    line_bounds = texts.line_bounds()
    nonblank_lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_bounds)))
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    line_rows = np.searchsorted(texts.bounds, starts, side="right") - 1
    line_hashes = texts.hashes(starts, ends - (texts.bytes[ends - 1] == ord("\n")))
    order, group_bounds = _group_hashes_by_text(line_hashes, line_rows)
    n_distinct_lines = count_per_text(line_rows[order[group_bounds[:-1]]])

    window_rows, window_starts = words.windows(_REPEAT_WINDOW)
    order, group_bounds = _group_hashes_by_text(
        words.shingles(_REPEAT_WINDOW)[window_starts], window_rows
    )
    group_sizes = np.diff(group_bounds)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        window_starts[order[np.repeat(group_sizes > 1, group_sizes)], None]
        + np.arange(_REPEAT_WINDOW)
    ] = True

    is_char_start = texts.bytes & 0xC0 != 0x80
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": np.diff(texts.bounds)
        - texts.count(~(words.in_word & is_char_start)),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows) - n_distinct_lines,
        "n_repeat_words": np.diff(
            np.searchsorted(np.flatnonzero(is_repeated), words.bounds)
        ),
        **{
            name: texts.count(byte_mask.take(texts.bytes))
            for name, byte_mask in _BYTE_CLASSES.items()
        },
    }


def _group_hashes_by_text(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices that group equal hashes within each text, and the group bounds."""
    keys = hashes + rows.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    return order, run_bounds(keys[order])


def fails_base_rules() -> Column:
    """Return a predicate on the statistics columns for documents too short or repetitive to score."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _rate_features() -> Column:
    """Normalize the statistics to rates, so that length alone does not make a document anomalous.

    Duplicate lines are excluded because their words are already counted in ``n_repeat_words``.
    """
    ratios = [
        ("word_chars", "n_words"),
        ("n_symbols", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_other_marks", "n_words"),
        ("n_repeat_words", "n_words"),
    ]
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in ratios
        )
    )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest of array-backed complete binary trees.

    Node ``n`` has children ``2n`` and ``2n + 1`` and stores its split feature's training range.
    Had an out-of-range row been in the training sample, the random split would have isolated it
    with a probability that grows with its distance from that range. Its expected path length is
    reduced accordingly, so the forest also detects out-of-distribution rows.
    """

    features: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    paths_left: np.ndarray
    usual_path: float

    @classmethod
    def fit(
        cls, rows: np.ndarray, n_trees: int, tree_rows: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        max_depth = max(tree_rows - 1, 1).bit_length()
        shape = (n_trees, 2 ** (max_depth + 1))
        features = np.zeros(shape, np.intp)
        remaining_path_lengths = np.zeros(shape)
        thresholds, lows, highs = (
            np.full(shape, value) for value in (np.inf, -np.inf, np.inf)
        )

        def build_subtree(tree: int, node: int, depth: int, sample: np.ndarray) -> None:
            if depth == max_depth or len(sample) < 2:
                # Split thresholds are infinite from a leaf down, so rows reach its leftmost descendant.
                remaining_path_lengths[tree, node << (max_depth - depth)] = (
                    _average_path_length(len(sample))
                )
                return
            feature = features[tree, node] = rng.integers(sample.shape[1])
            values = sample[:, feature]
            low, high = lows[tree, node], highs[tree, node] = values.min(), values.max()
            threshold = thresholds[tree, node] = rng.uniform(low, high)
            build_subtree(tree, 2 * node, depth + 1, sample[values <= threshold])
            build_subtree(
                tree,
                2 * node + 1,
                depth + 1,
                sample[values > threshold] if low < high else sample,
            )

        for tree in range(n_trees):
            build_subtree(tree, 1, 0, rows[rng.permutation(len(rows))[:tree_rows]])
        return cls(
            features,
            thresholds,
            lows,
            highs,
            remaining_path_lengths,
            max(_average_path_length(tree_rows), 1.0),
        )

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. Inliers score about 0.5 or less."""
        path_lengths = [
            self._path_lengths(tree, rows) for tree in range(len(self.cuts))
        ]
        return 2 ** (-sum(path_lengths) / len(path_lengths) / self.usual_path)

    def _path_lengths(self, tree: int, rows: np.ndarray) -> np.ndarray:
        nodes, length, survival_prob = (
            np.ones(len(rows), np.intp),
            np.zeros(len(rows)),
            1.0,
        )
        for _ in range(self.cuts.shape[1].bit_length() - 2):
            values = rows[np.arange(len(rows)), self.features[tree][nodes]]
            threshold, low, high = (
                limits[tree][nodes] for limits in (self.cuts, self.lows, self.highs)
            )
            distance_to_range = np.abs(values - np.clip(values, low, high))
            length += survival_prob * np.isfinite(threshold)
            survival_prob *= 1 - distance_to_range / (
                distance_to_range + high - low + _MIN_FEATURE_RANGE
            )
            nodes = 2 * nodes + (values > threshold)
        return length + survival_prob * self.paths_left[tree][nodes]


def _average_path_length(n_rows: int) -> float:
    """Return the expected depth at which a random tree isolates one of ``n_rows`` rows."""
    return 2 * sum(1 / i for i in range(2, n_rows + 1))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 100,
    tree_rows: int = 256,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return each document's statistics, ``base_failed``, ``anomaly_score`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The forest is fitted on at
    most ``sample_rows`` good documents. A document is kept if it passes the base rules and its
    score does not exceed the threshold that minimizes misclassifications over all labelled
    documents. Unless both classes are present, only the base rules apply.

    Texts are never truncated; null and empty texts fail the base rules. Each input row produces one
    output row, even if its id is null or duplicated, and identical texts get identical results.
    Empty input produces empty output, and extra columns are ignored.
    """
    statistics = stage(compute_rule_statistics(docs)).withColumn(
        "base_failed", fails_base_rules()
    )
    labelled = stage(
        statistics.where(~col("base_failed")).join(clean_labels(labels), "doc_id")
    )
    good_docs = labelled.where(col("quality") == 1).select(
        "doc_id", _rate_features().alias("rates")
    )
    sample = bounded_sample(good_docs, "doc_id", sample_rows, seed).collect()
    forest = IsolationForest.fit(
        np.array([row.rates for row in sample]), n_trees, tree_rows, seed
    )

    @arrow_udf("double")
    def anomaly_score(rates: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(rates.flatten().to_numpy().reshape(len(rates), -1))
        )

    score = anomaly_score(_rate_features())
    threshold_bin = _calibrate_threshold_bin(
        labelled.withColumn("step", _score_bin(score))
    )
    return statistics.withColumn("anomaly_score", score).withColumn(
        "kept",
        ~col("base_failed") & (_score_bin(col("anomaly_score")) <= threshold_bin),
    )


def _score_bin(score: Column) -> Column:
    return floor(score * _SCORE_BINS)


def _calibrate_threshold_bin(labelled: DataFrame) -> int:
    """Return the score histogram bin that minimizes errors as a threshold, or the median of ties."""
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for quality, score_bin, count in (
        labelled.groupBy("quality", "step").count().collect()
    ):
        histogram[quality, score_bin] = count
    if not histogram.any(axis=1).all():
        return _SCORE_BINS
    false_positives, true_positives = histogram.cumsum(axis=1)
    errors = false_positives + (true_positives[-1] - true_positives)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])
