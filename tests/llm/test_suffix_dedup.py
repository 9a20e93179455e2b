import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwave.llm.queries import suffix_dedup
from shelfwave.llm.suffix_dedup import (
    BUCKET_BYTES,
    remove_repeated_strings,
    find_repeated_suffixes,
)
from shelfwave.llm.words import TextBatch
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def brute_force(rows, length: int):
    """Yield the expected (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5), st.integers(1, 23)
)
def test_repeated_suffixes_match_brute_force(texts, length):
    substrings_by_offset, offset = {}, 0
    for text in texts:
        substrings_by_offset |= {
            offset + i: text[i : i + length] for i in range(len(text) - length + 1)
        }
        offset += len(text)
    substring_counts = Counter(substrings_by_offset.values())
    actual = find_repeated_suffixes(TextBatch(pa.array(texts)), length)
    assert actual.tolist() == [
        start
        for start, substring in substrings_by_offset.items()
        if substring_counts[substring] > 1
    ]


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, BUCKET_BYTES), (200, 900), (7, 40)]
)
def test_deduplication_matches_brute_force_on_edge_cases(spark, length, bucket_bytes):
    ascii_text = generate_text("exact", 60).encode("ascii", "ignore").decode()
    rows = [
        row
        for row in make_edge_case_rows()
        if length == 200 or len(row[1] or "") < 5000
    ]
    rows += [
        (1, f"A{ascii_text[:200]}B"),
        (2, f"C{ascii_text[:200]}D"),
        (3, f"E{ascii_text[1:200]}F"),
    ]
    # Documents 4 and 5 would duplicate document 6 if matches could cross document boundaries.
    rows += [
        (4, generate_text("cross", 50)[:150]),
        (5, generate_text("cross", 50)[150:]),
        (6, generate_text("cross", 50)),
    ]
    # These two characters share their first UTF-8 byte, so the duplicate span ends mid-character.
    rows += [
        (7, generate_text("half", 50) + "é"),
        (8, generate_text("half", 50) + "è"),
        (8, "ab" * 150),
    ]
    rows += [
        (100 + i, replace_random_words(generate_text("copied", 120), i, i % 6))
        for i in range(30)
    ]
    for i in range(30):
        rows.append(
            (
                200 + i,
                f"{generate_text(i, 30)} {generate_text('line', 10 + i)} {generate_text(-i, 30)}",
            )
        )
    actual = remove_repeated_strings(
        documents(spark, rows), length, bucket_bytes
    ).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(row.removed), bytes(row.kept)) for row in actual
    ) == Counter(brute_force(rows, length))
    assert all(row.text == row.kept.decode(errors="replace") for row in actual)


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force(rows, 200)
    ]
    assert sorted(suffix_dedup(spark, sample_dir).collect()) == sorted(expected)
