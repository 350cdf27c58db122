"""Fault injection helpers that simulate a process crash just before or after a table commit."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from tripmart.sources.files import Folder
from tripmart.sources.tables import StoredTable


class Stopped(Exception):
    """Raised to simulate a process crash."""


def stop_before_publishing(table: StoredTable) -> AbstractContextManager:
    """In this context, fail writes to ``table`` after the data is written but before the commit."""
    return _inject_commit_failure(table, publishes=False)


def stop_after_publishing(table: StoredTable) -> AbstractContextManager:
    """In this context, fail writes to ``table`` after the commit but before success is reported."""
    return _inject_commit_failure(table, publishes=True)


def _inject_commit_failure(
    table: StoredTable, publishes: bool
) -> AbstractContextManager:
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path.endswith(f"{table.location}/versions")
        if publishes or not is_target:
            original_create_text(folder, name, text)
        if is_target:
            raise Stopped

    return patch.object(Folder, "create_text", create_text_or_fail)
