"""Fault injection that simulates a job crashing just before a given write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from patronage.sources import storage


@contextmanager
def stopped_before(table_suffix: str, target_version: int) -> Iterator[None]:
    original_write = storage._write

    def write_or_fail(df, table, version, *args):
        if table.endswith(table_suffix) and version == target_version:
            raise OSError("stopped on purpose")
        return original_write(df, table, version, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(storage, "_write", write_or_fail)
        yield
