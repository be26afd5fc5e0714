"""Fault injection: simulate a job crash immediately before or after a commit."""

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from afterbell.sinks.store import TableStore


class SimulatedCrash(Exception):
    pass


def crash_at_commit(commit_number: int, after: bool = False) -> AbstractContextManager:
    """Raise ``SimulatedCrash`` at the given commit, counting from 1 across all stores."""
    original_commit = TableStore.commit
    call_counter = count(1)

    def commit_or_crash(store: TableStore) -> None:
        should_crash = next(call_counter) == commit_number
        if after or not should_crash:
            original_commit(store)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    return patch.object(TableStore, "commit", commit_or_crash)
