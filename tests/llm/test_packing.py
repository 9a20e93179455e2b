import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwave.llm.packing import (
    assemble_sequences,
    compute_piece_lengths,
    pack_pieces,
    tokenize_into_pieces,
)
from shelfwave.llm.queries import VOCABULARY_FILE, harmonic_packing
from shelfwave.llm.tokens import TextEncoder
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def get_vocabulary_path(name: str = VOCABULARY_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    encode = TextEncoder(get_vocabulary_path(name).read_text(encoding="utf-8")).encode
    fragments = st.sampled_from(
        ["<|endoftext|>", "'s", " ", "\n", "\u0301", "ΟΔΟΣ", "İ", ".", "Aß"]
    )
    latin1 = st.text(st.characters(max_codepoint=255), max_size=5)

    @settings(deadline=None, max_examples=400)
    @given(st.lists(fragments | latin1 | st.text(max_size=3), max_size=12).map("".join))
    def check_encoding(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(pa.array([text, None])) == [as_bytes(expected), b""]

    check_encoding()
    all_latin1_text = " ".join(f"a{chr(code)}b, {chr(code)}" for code in range(256))
    expected = tokenizer.encode(all_latin1_text, add_special_tokens=False).ids
    assert encode(pa.array([all_latin1_text])) == [as_bytes(expected)]


def test_piece_lengths_respect_max_waste():
    for n_tokens in range(1, 4200):
        lengths = compute_piece_lengths(n_tokens, 2048, 0.05)
        assert sum(lengths) == n_tokens
        assert all(length >= 0.95 * (2048 // (2048 // length)) for length in lengths)
    assert compute_piece_lengths(3200, 2048, max_waste=1) == [2048, 1152]


def get_sequence_lengths(pieces: list) -> list[int]:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    totals = []
    for sequence in sequences.values():
        offsets, lengths = zip(*sorted(sequence))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        totals.append(sum(lengths))
    return totals


def test_packing_round_trips_edge_cases(spark, ids_of):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(120)]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_vocabulary_path(), end_id=1, capacity=256
    )
    packed = pack_pieces(pieces_df, capacity=256)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 256, 7).collect()
    }
    packed = packed.collect()
    assert max(get_sequence_lengths(packed)) <= 256

    actual = Counter()
    for piece in packed:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :]
        actual.update(
            (piece.doc_id, piece.start + i, ids[i]) for i in range(piece.length)
        )
    assert actual == Counter(
        (d, i, t) for d, text in rows for i, t in enumerate(ids_of(text))
    )
    for sequence in sequences.values():
        n_tokens = sum(sequence.lengths)
        assert sequence.ids[4 * n_tokens :] == as_bytes([7] * (256 - n_tokens))


def test_full_sequence_piece_count_matches_size_class(spark):
    pieces_df = spark.range(500).selectExpr(
        "id", "id % 100 + 1 length", "'x' offset", "1 class"
    )
    sequences = defaultdict(list)
    for piece in pack_pieces(pieces_df, capacity=100).collect():
        sequences[piece.sequence_id].append(100 // piece.length)
    irregular = [s for s in sequences.values() if s != [len(s)] * len(s)]
    assert len(irregular) <= 6 and len(sequences) > 300


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), get_vocabulary_path(), end_id=1
    )
    assert pack_pieces(pieces_df).collect() == []


def test_sample_data(spark, sample_dir, ids_of):
    pieces = sorted(harmonic_packing(spark, sample_dir).collect())
    ids_by_doc = {
        i: ids_of(text)
        for i, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    offsets = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            offsets[piece.doc_id],
            len(token_ids),
        )
        offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : offsets[piece.doc_id]])
        )
    assert offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
