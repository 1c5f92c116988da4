"""Fault injection for simulating mid-job failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stop_after(
    target_class: type, method_name: str, predicate: Callable[[object], bool]
) -> Iterator[None]:
    """Inject an error after the method runs on an object matching `predicate`, and expect the enclosed job to fail."""
    original_method = getattr(target_class, method_name)

    def fail_after_call(self, *args, **kwargs):
        original_method(self, *args, **kwargs)
        if predicate(self):
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target_class, method_name, fail_after_call)
        yield
