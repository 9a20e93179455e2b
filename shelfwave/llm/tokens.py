"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import re
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwave.llm.batches import counts_to_offsets, concat_ranges
from shelfwave.llm.words import WordBatch

# Preprocessing config of vocabularies that lowercase, drop whitespace and mark word endings.
_WORD_WISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin-1 letters, which the steps above only lowercase and split from trailing non-letter ASCII.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([!-~]{0,8})")
_CACHED_ENDINGS = 4096

# The word hash table and the token id buffer each use 16 MB per worker.
_SLOT = np.dtype([("hash", np.uint64), ("start", np.uint32), ("count", np.uint32)])
_ID = np.dtype("<u4")
_SLOT_BITS = 20
_STORE_BYTES = 16 * 2**20

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids, treating null as empty.

    ``vocab_json`` is the content of the vocabulary file. No special tokens are added, and nothing
    is truncated. If the vocabulary tokenizes each word independently, token ids are cached per word.
    Broadcast the encoder before its first use so that each worker reuses its cache across tasks.
    """

    def __init__(self, vocab_json: str):
        self._vocabulary = vocab_json
        self._is_word_wise = _is_word_wise(json.loads(vocab_json))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._is_word_wise:
            return [
                _encode_text(self._tokenizer, text or "") for text in texts.to_pylist()
            ]
        words = WordBatch(texts)
        ids, counts = self._word_ids.look_up(words)
        bounds = counts_to_offsets(counts)[words.bounds].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(bounds)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> "_WordIds":
        return _WordIds(self._tokenizer)


def _is_word_wise(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        all(config[step] == expected for step, expected in _WORD_WISE_STEPS.items())
        and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
        and not config["model"].get("dropout")
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return pack(f"<{len(ids)}I", *ids)


class _WordIds:
    """Direct-mapped cache of token ids per word, in flat arrays that use far less memory than a dict.

    Words are keyed by their 64-bit hash, which maps to one slot. On a slot collision, the new word
    evicts the old one.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._ending_ids = lru_cache(_CACHED_ENDINGS)(partial(_encode_text, tokenizer))
        self._table = np.zeros(2**_SLOT_BITS, _SLOT)
        self._store = bytearray()

    def look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        if len(self._store) > _STORE_BYTES:
            self._table.fill(0)
            self._store.clear()
        slots = (words.hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        _, first_idx, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        self._table[slots[misses[first_idx]]] = new_entries = self._add(
            words, misses[first_idx]
        )
        entries[misses] = new_entries[inverse]
        starts, counts = (
            entries[field].astype(np.int64) for field in ("start", "count")
        )
        return np.frombuffer(self._store, _ID)[concat_ranges(starts, counts)], counts

    def _add(self, words: WordBatch, indices: np.ndarray) -> np.ndarray:
        """Encode the words at ``indices``, buffer their token ids and return their table entries."""
        data = words.texts.bytes.tobytes()
        spans = zip(words.starts[indices].tolist(), words.ends[indices].tolist())
        ids = [self._encode(data[start:end]) for start, end in spans]
        entries = np.empty(len(indices), _SLOT)
        entries["hash"] = words.hashes[indices]
        entries["count"] = [len(word_ids) // _ID.itemsize for word_ids in ids]
        entries["start"] = (
            len(self._store) // _ID.itemsize + counts_to_offsets(entries["count"])[:-1]
        )
        self._store += b"".join(ids)
        return entries

    def _encode(self, word: bytes) -> bytes:
        """Encode one word. As a fast path, plain words skip preprocessing and go to the model."""
        text = word.decode(errors="replace")
        if word.isalpha():
            return self._from_model(text.lower())
        if not (match := _PLAIN_WORD.fullmatch(text)):
            return _encode_text(self._tokenizer, text)
        symbols = match[1].lower().encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return self._from_model(symbols) + self._ending_ids(match[2])

    def _from_model(self, symbols: str) -> bytes:
        ids = [token.id for token in self._tokenize(symbols)]
        return pack(f"<{len(ids)}I", *ids)
