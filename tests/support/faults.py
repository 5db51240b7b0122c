"""Fault injection for failing a job at a specific step."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest import mock


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def inject_failure(
    target_class: type, method_name: str, on_call: int = 1
) -> AbstractContextManager:
    """Patch a method so call number ``on_call`` raises ``InjectedFailure`` instead of running."""
    original = getattr(target_class, method_name)
    call_counter = count(1)

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) == on_call:
            raise InjectedFailure(method_name)
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, fail_or_delegate)
