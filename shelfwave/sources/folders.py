"""Directory utilities for Hadoop-compatible file systems, and shared scratch storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

# Spark assigns files to tasks by size. Capping records per file limits the rows each task sorts.
SMALL_FILE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": 100_000}


class Folder:
    """A local, HDFS or object store directory, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def matches(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._fs.globStatus(self._path.suffix(f"/{pattern}")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the directory, or 0 if it is missing."""
        if not self._fs.exists(self._path):
            return 0
        return self._fs.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file. Fails if the file already exists."""
        stream = self._fs.create(self._path.suffix(f"/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


class StagedRows:
    """A DataFrame staged as Parquet in a unique directory under ``parent`` and read back."""

    def __init__(
        self, rows: DataFrame, parent: Folder, label: str = "rows", **options: str | int
    ):
        self._folder = parent / f"{label}.{uuid.uuid4().hex}"
        rows.write.options(**options).parquet(self._folder.path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    def discard(self) -> None:
        """Delete the staging directory."""
        self._folder._fs.delete(self._folder._path, True)


def get_scratch_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate results, under the cluster's ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir) / "shelfwave"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Folder(spark, _get_local_scratch_dir())


def new_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique, unused path under the scratch directory."""
    return get_scratch_folder(spark) / f"{label}.{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shelfwave-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{Path(temp_dir).as_posix()}"


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Compute ``rows`` once and write them to scratch storage, where they survive executor loss.

    Parquet is used instead of ``checkpoint()`` because it is much smaller, supports column
    pruning and gives the optimizer accurate size statistics. ``options`` are passed to the
    Parquet writer.
    """
    staged = StagedRows(rows, get_scratch_folder(rows.sparkSession), **options)
    if (scope := _scratch_scope.get()) is not None:
        scope.callback(staged.discard)
    return staged.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete data materialized in the block. Data materialized outside a scope is kept."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scratch_scope.reset, _scratch_scope.set(exit_stack))
        yield
