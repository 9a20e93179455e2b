"""Simulate a partial table write, as when the application is killed while moving files."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfwave.sources.specs import TableSpec
from shelfwave.sources.tables import Table


@contextmanager
def crash_while_writing(spec: TableSpec, after_rows: int) -> Iterator[None]:
    """Fail a write to the table after ``after_rows`` rows, and assert that the block raises."""
    original_insert = Table._insert

    def failing_insert(table: Table, df, overwrite=None):
        if table.spec is not spec:
            return original_insert(table, df, overwrite)
        original_insert(table, df.limit(after_rows), overwrite)
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, "_insert", failing_insert)
        yield
