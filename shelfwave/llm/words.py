"""Vectorized word tokenization and shingling for batches of texts, using NumPy.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
carriage return. Words and shingles are compared by 64-bit hashes.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from shelfwave.llm.batches import concat_ranges

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Spans up to this length use vectorized hashing, eight bytes per step. Longer spans are hashed
# individually.
_SHORT_SPAN_LENGTH = 64


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, leftmost on ties.

    Identical windows select the same relative position, and adjacent windows usually share a
    minimizer.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & index_mask).view(np.int64)


class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self._padded = data[offsets[0] : offsets[-1]].to_pybytes() + bytes(8)
        self.bounds = offsets - offsets[0]
        self.bytes = np.frombuffer(self._padded, np.uint8)[:-8]

    def eight_bytes(self) -> np.ndarray:
        """Return a view of the little-endian uint64 starting at each byte offset."""
        return np.ndarray(len(self.bytes), "<u8", self._padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span."""
        lengths = ends - starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        uint64_view = self.eight_bytes()
        pending = np.flatnonzero((lengths > 0) & (lengths <= _SHORT_SPAN_LENGTH))
        for offset in range(0, _SHORT_SPAN_LENGTH, 8):
            remaining = lengths[pending] - offset
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            chunk = uint64_view[starts[pending] + offset] << excess_bits
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        long_spans = np.flatnonzero(lengths > _SHORT_SPAN_LENGTH)
        hashes[long_spans] = [
            xxhash.xxh3_64_intdigest(self._padded[start:end])
            for start, end in zip(
                starts[long_spans].tolist(), ends[long_spans].tolist()
            )
        ]
        return hashes

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def line_bounds(self) -> np.ndarray:
        """Return each line's start offset, then the final end offset. Lines include the newline."""
        return np.union1d(self.bounds, np.flatnonzero(self.bytes == ord("\n")) + 1)


class WordBatch:
    """A tokenized batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBatch(texts)
        data = self.texts.bytes
        self.in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        curr = np.append(self.in_word, False)
        prev = np.insert(self.in_word, 0, False)
        is_edge = curr != prev
        is_edge[self.texts.bounds] = True
        self.starts = np.flatnonzero(is_edge & curr)
        self.ends = np.flatnonzero(is_edge & prev)
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def shingles(self, length: int) -> np.ndarray:
        """Hash the ``length``-word shingle starting at each word, truncated at its text's end."""
        words_left = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(self.starts)
        )
        shingles = self.hashes.copy()
        for step in range(1, length):
            extended = shingles[:-step] * HASH_MULTIPLIER + self.hashes[step:]
            np.copyto(shingles[:-step], extended, where=words_left[:-step] > step)
        return shingles

    def shingle_sets(self, length: int) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with fewer than ``length`` words has one shingle, or none if it has no words.
        """
        shingles = self.shingles(length).view(np.int64)
        counts = np.maximum(self.counts - length + 1, np.minimum(self.counts, 1))
        return [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(self.bounds.tolist(), counts.tolist())
        ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
