"""Tests for cache eviction on idle workers."""

import time

from ringback.llm import workers


def test_cache_is_evicted_when_worker_is_idle(monkeypatch):
    deadline = time.monotonic() + 4 * workers.IDLE_SECONDS
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0.2)
    get_cached_value = workers.cached_while_busy(lambda: object())
    workers.mark_busy()
    initial_value = get_cached_value()
    assert get_cached_value() is initial_value
    while get_cached_value() is initial_value:
        assert time.monotonic() < deadline
        time.sleep(0.05)
