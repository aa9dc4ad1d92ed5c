"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise instead of running on its ``call``-th call, and expect the block to fail as a result."""
    original, calls = getattr(owner, method), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(method)
        if len(calls) == call:
            raise RuntimeError(MESSAGE)
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match=MESSAGE
    ):
        yield
