"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfwave.frames import block_filter_pushdown
from shelfwave.llm import packing
from shelfwave.llm.compression_quality import CompressionClassifier, score_quality
from shelfwave.llm.jaccard_join import cluster_near_duplicates
from shelfwave.llm.mixing import SourceMix, Source
from shelfwave.llm.neighbours import PostingIndex
from shelfwave.llm.paragraph_dedup import remove_repeated_paragraphs
from shelfwave.llm.personal_data import find_personal_data
from shelfwave.llm.quality_rules import apply_quality_rules
from shelfwave.llm.suffix_dedup import remove_repeated_strings
from shelfwave.llm.web_archive import archive_pages, read_archived_pages
from shelfwave.sources.datasets import DataFolder
from shelfwave.sources.folders import new_scratch_folder

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
CORE_PII_KINDS = ("email", "ip", "card", "phone")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all vectors and return the top 20 by inner product for every 20th vector."""
    vectors = DataFolder(spark, data_dir).read("embeddings")
    return PostingIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    labels = DataFolder(docs.sparkSession, data_dir).read("labels")
    return CompressionClassifier.fit(docs, labels.where(~is_held_out()))


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality with a compression classifier."""
    docs = DataFolder(spark, data_dir).read("documents")
    scored = score_quality(docs, fit_quality_classifier(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def weights_in_turn(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized weighted mix."""
    return SourceMix(
        DataFolder(spark, data_dir).read("documents"), weights_in_turn
    ).usage()


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_repeated_paragraphs(DataFolder(spark, data_dir).read("documents"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = DataFolder(spark, data_dir).read("documents")
    return cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""
    pii = find_personal_data(DataFolder(spark, data_dir).read("documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return block_filter_pushdown(pii.select("doc_id", "spans")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*CORE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    tables = DataFolder(spark, data_dir)
    return apply_quality_rules(tables.read("documents"), tables.read("labels"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the scratch folder and read the records back."""
    folder = new_scratch_folder(spark, "archives").path
    archive_pages(DataFolder(spark, data_dir).read("pages"), folder)
    return read_archived_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result per document."""
    cleaned = remove_repeated_strings(DataFolder(spark, data_dir).read("documents"))
    return cleaned.select(
        *["doc_id", "n_bytes", "n_removed"],
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    vocab_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = packing.tokenize_into_pieces(docs, vocab_path, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the layout."""
    return packing_layout(DataFolder(spark, data_dir).read("documents"))
