import gzip
import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import lit

from shelfwave.llm.queries import warc_round_trip
from shelfwave.llm.warc_records import compress_record
from shelfwave.llm.warc_source import WarcReader, read_records
from shelfwave.llm.web_archive import archive_pages, read_archived_pages
from tests.llm.corpora import generate_text, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return b32encode(sha1((html or "").encode()).digest()).decode()


def read_directly(path, *filters, **options) -> list[dict]:
    reader = WarcReader({"path": str(path), **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    special_html = "é😀\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text("page", 200_000)
    rows = [
        (5, "http://a.example", special_html),
        (3, "http://b.example/\r\nX: 1", special_html),
    ]
    rows += [
        (5, None, special_html),
        (None, None, special_html),
        (1, "", None),
        (2, "u", ""),
        (7, "v", long_html),
    ]
    conflicting_columns = {"original": lit(1), "payload": lit(2)}
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        conflicting_columns
    )
    archive_dir = str(tmp_path / "with space")
    archive_pages(pages_df, f"file:{archive_dir}")

    actual = read_archived_pages(spark, archive_dir).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.html) for r in actual) == {
        (3, "response", None, special_html): 1,
        (5, "revisit", 3, None): 2,
        (None, "response", None, special_html): 1,
        (1, "response", None, ""): 1,
        (2, "revisit", 1, None): 1,
        (7, "response", None, long_html): 1,
    }
    assert Counter(
        (r.page_id, r.payload_bytes, r.payload_digest) for r in actual
    ) == Counter(
        (page_id, len((html or "").encode()), digest(html)) for page_id, _, html in rows
    )
    records = read_directly(archive_dir)
    response_ids = {r["record_id"] for r in records if r["record_type"] == "response"}
    assert {
        r["refers_to"] for r in records if r["record_type"] == "revisit"
    } < response_ids
    decompressed = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "with space").iterdir()
    ]
    assert sum(content.count(b"\r\nWARC-Type: ") for content in decompressed) == len(
        rows
    )


def test_small_payloads_are_not_written_as_revisit_records(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    archive_pages(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=4
    )
    actual = (
        read_archived_pages(spark, str(tmp_path))
        .select("page_id", "refers_to")
        .collect()
    )
    assert dict(actual) == {1: None, 2: None, 3: None, 4: 3}


def test_empty_input(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert read_archived_pages(spark, str(tmp_path / "empty")).collect() == []


@pytest.fixture
def members() -> list[bytes]:
    record_specs = [
        ("warcinfo", None),
        ("resource", "http://a.example"),
        ("metadata", "ftp://b.example"),
    ]
    headers = [
        {"WARC-Type": record_type, "WARC-Target-URI": uri}
        for record_type, uri in record_specs
    ]
    return [
        compress_record(header, generate_text(header["WARC-Type"], 9000).encode(), 1)
        for header in headers
    ]


def test_header_filters_are_pushed_down(spark, tmp_path, members, capsys):
    for i, member in enumerate(members):
        (tmp_path / f"{i}.warc.gz").write_bytes(member)
    (tmp_path / "failed-attempt.warc.gz.open").write_bytes(members[1])
    assert (
        read_records(spark, str(tmp_path), partitionBytes=1).rdd.getNumPartitions() == 3
    )
    for condition, expected in {
        "not startswith(target_uri, 'ftp')": ["resource"],
        "target_uri is null": ["warcinfo"],
        "record_type in ('resource', 'metadata') and length(payload) > 9": [
            "metadata",
            "resource",
        ],
    }.items():
        filtered_df = read_records(spark, str(tmp_path), condition)
        assert sorted(row.record_type for row in filtered_df.collect()) == expected
    filtered_df.explain()
    (post_scan_filter,) = re.findall(r"\) Filter (.*)", capsys.readouterr().out)
    assert "payload" in post_scan_filter and "record_type" not in post_scan_filter


def test_filters_do_not_leak_between_scans(spark, tmp_path, members):
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    records_df = read_records(spark, str(tmp_path))
    union_df = records_df.where("record_type = 'resource'").union(
        records_df.where("target_uri IS NULL")
    )
    assert [row.record_type for row in union_df.collect()] == ["resource", "warcinfo"]
    assert records_df.count() == 3


def test_skipped_payloads_are_not_decoded(tmp_path, members):
    # Deliberately corrupt the middle record's payload.
    members[1] = members[1][:-2000] + bytes(2000)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    non_resource_filter = datasource.Not(
        datasource.EqualTo(("record_type",), "resource")
    )
    assert [row["payload"] for row in read_directly(tmp_path, non_resource_filter)] == [
        generate_text(record_type, 9000).encode()
        for record_type in ("warcinfo", "metadata")
    ]
    assert len(read_directly(tmp_path, payloads="false")) == 3
    with pytest.raises(Exception, match="decompressing|byte"):
        read_directly(tmp_path)


def test_reads_third_party_archives(tmp_path, members):
    raw_records = [gzip.decompress(member) for member in members]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records)))
    rows = read_directly(tmp_path, datasource.EqualTo(("record_type",), "resource"))
    assert [row["payload"] for row in rows] == [
        generate_text("resource", 9000).encode()
    ] * 2


@pytest.mark.parametrize(
    "damage", [lambda m: m[:-50], lambda m: b"<html>", gzip.compress]
)
def test_corrupt_archive_raises_value_error(tmp_path, members, damage):
    (tmp_path / "a.warc.gz").write_bytes(damage(members[0]))
    with pytest.raises(ValueError):
        read_directly(tmp_path)


def test_round_trip_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), digest(html), "response", None)
        for page_id, html in rows
    ]
    assert sorted(warc_round_trip(spark, sample_dir).collect()) == sorted(expected)
