"""A text quality classifier based on two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text compresses better with the dictionary
of the class it resembles, so the normalised difference in compressed size is used as a feature,
which logistic calibration turns into a probability. A second feature is the compression ratio
without a dictionary, since repetitive text compresses well without either.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length

from shelfwave.llm.batches import limit_arrow_batch_size, slice_text_batches
from shelfwave.llm.labels import clean_labels
from shelfwave.llm.sampling import bounded_sample
from shelfwave.llm.staging import stage

DEFAULT_MIN_SCORE = 0.7

_DICTIONARY_BYTES = 64 * 1024
# Compress in blocks, because in a long text back-references soon outweigh dictionary matches.
_BLOCK_BYTES = 512
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: the (bad, good) ``dictionaries`` and the calibration ``weights``."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_docs: int = 2000,
        sample_bytes: int = 4_000_000,
    ) -> "CompressionClassifier":
        """Fit on a sample of at most ``sample_docs`` texts and ``sample_bytes`` bytes per class.

        ``labels`` has ``doc_id`` and ``quality``. Calibration uses out-of-fold features, weighted
        to the class priors of all labels. The sample excludes invalid labels, empty texts and
        texts larger than a quarter of ``sample_bytes``. If either class has no sampled texts, every
        text scores the smoothed fraction of good labels, which is 0.5 when there are no labels.
        """
        labelled_df = stage(
            clean_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        counts = {0: 0, 1: 0} | dict(labelled_df.groupBy("quality").count().collect())
        bad, good = _sample_texts(docs, labelled_df, sample_docs, sample_bytes)
        dictionaries = (_train_dictionary(bad), _train_dictionary(good))
        if not bad or not good:
            return cls(
                dictionaries,
                np.array([0, 0, np.log((counts[1] + 1) / (counts[0] + 1))]),
            )

        features = ([], [])
        for fold in range(_NUM_FOLDS):
            train_texts = [
                [t for i, t in enumerate(ts) if i % _NUM_FOLDS != fold]
                for ts in (bad, good)
            ]
            compressors = _build_compressors(map(_train_dictionary, train_texts))
            for class_features, texts in zip(features, (bad, good)):
                class_features.append(
                    _compression_features(compressors, texts[fold::_NUM_FOLDS])
                )
        good_prior = counts[1] / (counts[0] + counts[1])
        return cls(
            dictionaries, _fit_platt_scaling(*map(np.concatenate, features), good_prior)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is good. Null and empty texts score 0."""
        dictionaries = self.dictionaries
        weights = self.weights

        @arrow_udf("double")
        def quality_score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _build_compressors(dictionaries)
            for batch in slice_text_batches(
                pa.record_batch({"text": texts}) for texts in arrays
            ):
                texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
                scores = _sigmoid(_compression_features(compressors, texts) @ weights)
                yield pa.array(scores * [bool(text) for text in texts])

        return quality_score(text)


def score_quality(
    docs: DataFrame,
    classifier: CompressionClassifier,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least ``min_score``, else 0.

    Texts are never truncated, and null and empty texts score 0. Each input row yields one output
    row, even if its id is null or duplicated, and empty input yields empty output. Existing
    ``score`` and ``predicted`` columns are overwritten; all other columns are preserved.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored_df = docs.withColumn("score", classifier.score(col("text")))
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    classifier: CompressionClassifier,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Keep the documents that score at least ``min_score``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(classifier.score(col("text")) >= min_score)


def _sample_texts(
    docs: DataFrame, labelled_df: DataFrame, sample_docs: int, sample_bytes: int
) -> tuple[list[bytes], list[bytes]]:
    class_dfs = (labelled_df.where(col("quality") == label) for label in (0, 1))
    sampled_df = DataFrame.union(
        *(bounded_sample(df, "doc_id", sample_docs) for df in class_dfs)
    )
    texts_df = docs.select("doc_id", col("text").cast("binary")).join(
        broadcast(sampled_df), "doc_id"
    )
    size = length("text")
    cumulative_size = F.sum(size).over(
        Window.partitionBy("quality").orderBy(F.hash("doc_id"), "text")
    )
    rows = (
        texts_df.where(size.between(1, sample_bytes // 4))
        .distinct()
        .withColumn("so_far", cumulative_size)
        .where(col("so_far") <= sample_bytes)
        .collect()
    )
    rows.sort(key=lambda row: row.so_far)
    bad, good = (
        [bytes(row.text) for row in rows if row.quality == label] for label in (0, 1)
    )
    return bad, good


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw text if there are too few samples."""
    blocks = [block for text in texts for block in _split_into_blocks(text)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            blocks,
            k=256,
            d=8,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-_DICTIONARY_BYTES:]


def _build_compressors(dictionaries: Iterable[bytes]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, followed by one without a dictionary."""
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in (*dictionaries, b"")
    ]


def _compression_features(
    compressors: list[zstandard.ZstdCompressor], texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's normalised size difference, log no-dictionary ratio and intercept term."""
    sizes = np.ones((len(texts), 4))
    for row, text in zip(sizes, texts):
        blocks = _split_into_blocks(text)
        row += [
            *(
                sum(map(len, map(compressor.compress, blocks)))
                for compressor in compressors
            ),
            len(text),
        ]
    bad_size, good_size, no_dict_size, raw_size = sizes.T
    difference = (bad_size - good_size) / (bad_size + good_size)
    ratio = np.minimum(no_dict_size / raw_size, 1)
    return np.column_stack([difference, np.log(ratio), np.ones(len(texts))])


def _fit_platt_scaling(
    bad: np.ndarray, good: np.ndarray, good_prior: float
) -> np.ndarray:
    """Fit Platt scaling (logistic regression on smoothed labels) using Newton's method."""
    features = np.concatenate([bad, good])
    counts = np.array([len(bad), len(good)])
    targets = np.repeat([1 / (len(bad) + 2), 1 - 1 / (len(good) + 2)], counts)
    sample_weights = np.repeat(
        np.array([1 - good_prior, good_prior]) * counts.sum() / counts, counts
    )
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        scores = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (scores - targets))
            + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * sample_weights * scores * (1 - scores)) @ features
        # Damp the Newton step by half to avoid overshooting on well-separated classes.
        weights -= (
            np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient)
            / 2
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
