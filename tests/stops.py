"""Fault injection for simulating an application crash at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

_MESSAGE = "stopped for the test"


@contextmanager
def stopped_at(
    target,
    name: str,
    predicate: Callable[..., bool] = lambda *_: True,
    *,
    after: bool = False
) -> Iterator:
    """Patch ``target.name`` to raise when its arguments satisfy ``predicate``, and assert that the block fails.

    The error is raised before the original call runs, or after it if ``after`` is true.
    """
    original = getattr(target, name)

    def inject_failure(*args):
        if not predicate(*args):
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError(_MESSAGE)

    with mock.patch.object(target, name, inject_failure), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
