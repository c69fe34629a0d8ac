"""Test helpers for simulating a mid-job failure and restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from lanewright import Store
from lanewright.sources.commits import Table


def reopen_store(store: Store) -> Store:
    """Return a new ``Store`` on the same folder, simulating a process restart."""
    return Store(store.inputs, store.folder)


@contextmanager
def stop_before_writing(store: Store, table: str) -> Iterator[None]:
    """Inject a failure just before ``table`` is written and assert that the enclosed job raises."""
    original_write = Table._write

    def failing_write(self, *args):
        if self.path == store.path(table):
            raise OSError("stopped for the test")
        original_write(self, *args)

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped for the"
    ):
        yield
