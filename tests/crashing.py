"""Fault injection that crashes a job immediately after one of its writes commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from depthline.sources.files import ManagedDirectory


@contextmanager
def crash_after_write(number: int = 1) -> Iterator[None]:
    """Inject a crash after the ``number``-th commit across all tables and assert that the job fails."""
    original_create_text = ManagedDirectory.create_text
    write_counter = count(1)

    def create_and_crash(directory: ManagedDirectory, name: str, text: str) -> None:
        original_create_text(directory, name, text)
        if next(write_counter) == number:
            raise RuntimeError("planned crash")

    with patch.object(ManagedDirectory, "create_text", create_and_crash):
        with pytest.raises(Exception, match="planned crash"):
            yield
