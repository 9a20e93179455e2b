"""Helpers for extracting and removing byte spans from documents.

A span has ``doc_id``, ``text_tag``, ``start`` and an exclusive ``end``. The tag is a short hash of
the text and part of the join key, so spans match the right text even with null or duplicate ids.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

DOCUMENT_KEYS = ["doc_id", "text_tag"]
SPAN_COLUMNS = [*DOCUMENT_KEYS, "start", "end"]
SPAN_SCHEMA = "doc_id long, text_tag int, start int, end int"


def tag_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_tag`` and ``text`` per document, treating null text as empty."""
    text = coalesce("text", lit(""))
    return docs.select(
        col("doc_id").cast("long"), F.hash(text).alias("text_tag"), text.alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_span_bytes(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a binary ``text`` column with the bytes that each span covers."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEYS).agg(
        collect_list(struct("*")).alias("spans")
    )

    def extract_spans(data: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "text", _slice_bytes(data, span.start, span.end)
            ),
        )

    joined = _join_by_document(texts, spans_by_doc, "inner")
    return joined.select(inline(let(col("text").cast("binary"), extract_spans)))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each text. The spans may be overlapping, adjacent or duplicated.

    Returns ``doc_id``, ``n_bytes``, the merged ``removed`` spans, their total length ``n_removed``
    and the ``kept`` bytes.
    """
    empty_spans = array().cast("array<struct<start:int, end:int>>")
    joined = _join_by_document(texts, _merge_spans(spans), "left").select(
        "doc_id",
        col("text").cast("binary").alias("data"),
        coalesce("removed", empty_spans).alias("removed"),
    )
    removed = col("removed")

    def concat_kept_bytes(data: Column) -> Column:
        starts = array_prepend(removed.getField("end"), 0)
        ends = array_append(removed.getField("start"), length(data))
        # Casts between binary and string are lossless, even if a multi-byte character is split.
        pieces = zip_with(
            starts, ends, lambda a, b: _slice_bytes(data, a, b).cast("string")
        )
        return array_join(pieces, "").cast("binary")

    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return joined.select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        "removed",
        let(col("data"), concat_kept_bytes).alias("kept"),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    preceding = (
        Window.partitionBy(*DOCUMENT_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = spans.withColumn(
        "reached", coalesce(F.max("end").over(preceding), lit(-1))
    )
    interval_start = when(col("start") > col("reached"), struct("start", "reached"))
    spans_by_doc = with_max_end.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_list(interval_start)).alias("openings"),
        F.max("end").alias("last_end"),
    )
    # Each merged interval ends at the running maximum end recorded at the start of the next one.
    ends = array_append(
        F.slice("openings.reached", 2, size("openings")), col("last_end")
    )
    merged = zip_with(
        "openings.start",
        ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return spans_by_doc.select(*DOCUMENT_KEYS, merged.alias("removed"))


def _join_by_document(texts: DataFrame, spans_by_doc: DataFrame, how: str) -> DataFrame:
    other = spans_by_doc.withColumnsRenamed(
        {"doc_id": "other_id", "text_tag": "other_tag"}
    )
    condition = col("doc_id").eqNullSafe(col("other_id")) & (
        col("text_tag") == col("other_tag")
    )
    return texts.join(other, condition, how).drop("other_id", "other_tag")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)
