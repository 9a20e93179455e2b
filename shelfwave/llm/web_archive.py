"""Read and write web pages as WARC archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    format_string,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from shelfwave.llm import warc_source
from shelfwave.llm.grouping import with_group_totals
from shelfwave.llm.spans import let
from shelfwave.llm.staging import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# The base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, the web archive convention."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = [
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in (1, 11, 21, 31)
        ]
        digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
        return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to the archives in ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response, and the others as revisit records that refer to it and have no payload.

    Pages are never truncated. Null html is stored as an empty payload and a null url becomes
    ``about:blank``. A row with a null ID is a response that no revisit refers to. Duplicate rows
    each get a record of the same type. Empty input still creates the directory, and extra columns
    are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    content_hashes = stage(
        pages.where(length("payload") >= min_revisit_bytes).select("page_id", "content")
    )
    revisits = with_group_totals(
        content_hashes,
        ["content"],
        {"original": F.min("page_id"), "last_id": F.max("page_id")},
        ["page_id"],
        having=col("original") != col("last_id"),
    )
    revisits = stage(revisits.where(col("page_id") != col("original")).distinct())

    is_revisit = col("original").isNotNull()
    size = length("payload")
    fetched_at = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", fetched_at),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", fetched_at)),
        "Content-Type": lit("application/http;msgtype=response"),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original"),
        "Payload-Length": when(is_revisit, size),
    }
    fields = [
        x for name, value in headers.items() for x in (lit(name), value.cast("string"))
    ]
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    records = pages.join(revisits, ["page_id", "content"], "left").select(
        create_map(*fields).alias("headers"),
        concat(format_string(_HTTP_HEADER_TEMPLATE, size).cast("binary"), body).alias(
            "block"
        ),
    )
    warc_source.register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def _record_id(page_id_col: str, fetched_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's ID without a lookup."""
    name = concat_ws("/", lit(fetched_at.isoformat()), page_id_col, F.hex("content"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a directory of archives.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page's ID), ``html``,
    ``payload_bytes`` and ``payload_digest``. For responses, the size and digest are computed from
    the payload. For revisits, they come from the headers and ``html`` is null.
    """
    records = warc_source.read_records(
        spark, path, "record_type IN ('response', 'revisit')"
    )
    is_response = col("record_type") == "response"
    headers = col("headers")
    size = when(is_response, length("payload")).otherwise(
        headers["payload-length"].try_cast("long")
    )
    digest = when(is_response, payload_digest(col("payload"))).otherwise(
        substring_index("payload_digest", ":", -1)
    )
    return records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        when(is_response, make_valid_utf8(col("payload").cast("string"))).alias("html"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
    )
