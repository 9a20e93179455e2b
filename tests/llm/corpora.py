"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "size",
    "score",
    "start",
    "count",
    "rank",
    "label",
    "spans",
    "row",
    "_lane",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate random text that is unlikely to share word sequences with text from another seed."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "ber",
        "cho",
        "dé",
        "el",
        "fu",
        "gri",
        "ho",
        "ist",
        "ßa",
        "ku",
        "lo",
        "mi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicates and unusual characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "one"),
        (9005, "\ufeff😀 no\u00a0break\x00 \x1c İ"),
        (9006, generate_text("long", 60_000)),
        (9007, "x" * 3000),
        (9008, generate_text("twice", 70)),
        (9008, generate_text("twice", 70)),
        (None, generate_text("nameless", 70)),
        (-(2**63), generate_text("lowest", 70)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    rows = [(*row, None)[:3] for row in rows]
    types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.table(
        {
            name: pa.array([r[i] for r in rows], dtype)
            for i, (name, dtype) in enumerate(types.items())
        }
    )
    df = spark.createDataFrame(table).repartition(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_shingles(text: str | None, length: int) -> frozenset:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - length + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + length]) for start in starts)
