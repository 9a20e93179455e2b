"""The ``warc`` data source: ``read_records`` and ``df.write.format("warc")``.

The reader assigns whole files to partitions and supports filter pushdown on header columns. It
parses a record's headers first and decompresses the payload only if they match the filters. Paths
are opened with Arrow file systems, so they may be local, on HDFS or in an object store.

Read options: ``payloads=false`` skips payload decoding; ``partitionBytes`` is the target partition
size. Write options: ``fileBytes`` is the file rollover size; ``level`` is the gzip level.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfwave.frames import block_filter_pushdown
from shelfwave.llm.warc_records import WarcRecord, compress_record, iter_records

# Maps each header column to the WARC header field it is read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in _HEADER_COLUMNS),
        StructField("content_length", LongType()),
        StructField("file", StringType()),
        StructField("offset", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("payload", BinaryType()),
    ]
)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}

_FILE_BYTES = 128 * 2**20
_PARTITION_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**20


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the records matching ``where``, pushing header predicates down to the reader.

    Prefer this to ``spark.read.format("warc")``. Spark 4.1 reuses one reader per loaded DataFrame,
    so filters pushed down for one query would apply to every query on it. This function blocks
    pushdown of any filters added later, so Spark evaluates them instead.
    """
    register(spark)
    return block_filter_pushdown(
        spark.read.format("warc").options(**options).load(path).where(where)
    )


class WarcDataSource(datasource.DataSource):
    """Reads one row per record; writes rows of ``headers`` (a map) and ``block`` (binary)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever appended to")
        return WarcWriter(self.options)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme:
        return fs.FileSystem.from_uri(
            quote(path, safe=":/@").replace("s3a://", "s3://", 1)
        )
    return fs.LocalFileSystem(), path


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a row predicate with SQL null semantics.

    Return None if the filter cannot be pushed down, for example because it needs the payload.
    """
    if isinstance(condition, datasource.Not):
        predicate = _build_header_predicate(condition.child)
        return predicate and (
            lambda row: None if (match := predicate(row)) is None else not match
        )
    column = condition.attribute[0]
    if column not in (*_HEADER_COLUMNS, "content_length", "file", "offset"):
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(
            condition, datasource.IsNull
        )
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict):
        self._path = options["path"]
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", _PARTITION_BYTES))
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        predicates = [_build_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Group whole files into input partitions.

        The path is either a single archive or a directory that is searched recursively.
        """
        filesystem, path = _locate(self._path)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: file.path):
            if group_bytes >= self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append((file.path, file.size))
            group_bytes += file.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(SCHEMA)
        rows = []
        buffered_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += 1024 + len(row["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, files: list[tuple[str, int]]) -> Iterator[dict]:
        filesystem, _ = _locate(self._path)
        for path, size in files:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for record in iter_records(file, size):
                    row = {
                        name: record.headers.get(key)
                        for name, key in _HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": record.length,
                        "file": path,
                        "offset": record.offset,
                    }
                    if all(predicate(row) for predicate in self._tests):
                        payload = _read_payload(record) if self._with_payloads else None
                        yield row | {"headers": record.headers, "payload": payload}


def _read_payload(record: WarcRecord) -> bytes:
    """Return the raw body of an HTTP record, or the whole block of any other record."""
    if record.headers.get("content-type", "").startswith("application/http"):
        return record.block().partition(b"\r\n\r\n")[2]
    return record.block()


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    files: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Each task attempt writes temporary files that readers ignore; job commit renames them."""

    def __init__(self, options: dict):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self._level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _locate(self._path)
        filesystem.create_dir(output_dir)
        members = (member for batch in iterator for member in self._members(batch))
        files = []
        for first_member in members:
            files.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{files[-1]}.open", None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(files)

    def _members(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        headers = batch["headers"]
        names, values = (
            x.to_numpy(zero_copy_only=False) for x in (headers.keys, headers.items)
        )
        for (start, end), block in zip(
            pairwise(headers.offsets.to_pylist()), batch["block"]
        ):
            fields = dict(zip(names[start:end], values[start:end]))
            yield compress_record(fields, block.as_py() or b"", self._level)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _locate(self._path)
        filesystem.create_dir(output_dir)
        for message in messages:
            for file in message.files:
                filesystem.move(f"{file}.open", file)
