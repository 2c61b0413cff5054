"""Fault injection helpers that crash a job at commit boundaries."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from larderwatch.sources.store import Snapshot


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at_commit(number, afterwards=False):
    """Raise SimulatedCrash at the given commit in the block, counting from 1.

    The crash occurs after all data is written but before the commit takes effect, or just after it takes effect
    if `afterwards` is true.
    """
    original_commit = Snapshot.commit
    call_counter = count(1)

    def commit_or_crash(*args, **kwargs):
        if next(call_counter) != number:
            return original_commit(*args, **kwargs)
        if afterwards:
            original_commit(*args, **kwargs)
        raise SimulatedCrash

    with patch.object(Snapshot, "commit", commit_or_crash):
        yield
