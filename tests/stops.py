"""Fault injection helpers that simulate a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_call(owner: type, method: str, number: int) -> Iterator[None]:
    """Patch a method to allow the first ``number`` calls and raise ``SimulatedCrash`` on every later call."""
    original = getattr(owner, method)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, wrapper)
        yield
