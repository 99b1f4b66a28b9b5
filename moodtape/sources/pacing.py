"""Per-task rate limiting for requests to remote services."""

import time
from collections.abc import Hashable


class RateLimiter:
    """Enforces a minimum interval between requests per key. Intervals for different keys elapse concurrently."""

    def __init__(self) -> None:
        self._started = time.monotonic()
        self._last_request: dict[Hashable, float] = {}

    def wait(
        self, key: Hashable, interval_s: float, first_after_s: float = 0.0
    ) -> None:
        """Block until ``interval_s`` after the key's last request, or if none, ``first_after_s`` after creation."""
        last_request_at = self._last_request.get(key)
        due_at = (
            self._started + first_after_s
            if last_request_at is None
            else last_request_at + interval_s
        )
        time.sleep(max(0.0, due_at - time.monotonic()))
        self._last_request[key] = time.monotonic()
