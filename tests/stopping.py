"""Helpers that simulate a job crash immediately before or after a table commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from panelkit.storage.filesystem import HadoopPath


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at_commit(table: str, *, committed: bool = False) -> Iterator[None]:
    """Crash on each commit to the table directory named ``table``, after its data is written."""
    original_create_text = HadoopPath.create_text

    def crash_on_commit(path: HadoopPath, text: str) -> None:
        is_target_commit = f"/{table}/commits/" in str(path)
        if committed or not is_target_commit:
            original_create_text(path, text)
        if is_target_commit:
            raise SimulatedCrash(f"stopped at {table}")

    with patch.object(HadoopPath, "create_text", crash_on_commit):
        yield
