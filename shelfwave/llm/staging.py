"""Staging of intermediate results to truncate lineage between the steps of an operator."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from shelfwave.sources.folders import materialize, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the upstream shuffle files.

    Spark otherwise keeps shuffle files until the next garbage collection, so a multi-step job
    needs disk space for all of them at once. The cleanup setting is overridden only for this write.
    """
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, original_value)


def stage_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row id column ``name`` and stage the result so that the ids stay stable."""
    return stage(rows.withColumn(name, monotonically_increasing_id()))


@contextmanager
def interim_stages() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data staged inside the ``with`` block on exit.

    Yields a function that stages to the enclosing scope, for results that must outlive the block.
    """
    outer_context = copy_context()
    with scratch_scope():
        yield partial(outer_context.run, stage)
