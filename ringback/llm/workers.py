"""Memory management for Python workers that are reused across tasks.

Spark keeps idle workers alive for later tasks. Unless released, their caches and unused allocator
memory reduce the memory available to later stages, even those that run no Python.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cache, lru_cache
from threading import Event, Thread

import pyarrow as pa

IDLE_SECONDS = 8.0

_caches = []


def cached_while_busy(function: Callable) -> Callable:
    """Cache a function's most recent result across tasks until the worker becomes idle."""
    cached_function = lru_cache(maxsize=1)(function)
    _caches.append(cached_function)
    return cached_function


def mark_busy() -> None:
    """Record worker activity. Memory is released after an idle timeout following the last call."""
    _get_activity_event().set()


@cache
def _get_activity_event() -> Event:
    activity = Event()
    Thread(target=_release_when_idle, args=[activity], daemon=True).start()
    return activity


def _release_when_idle(activity: Event) -> None:
    while activity.wait():
        activity.clear()
        time.sleep(IDLE_SECONDS)
        if not activity.is_set():
            for cached_function in _caches:
                cached_function.cache_clear()
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
