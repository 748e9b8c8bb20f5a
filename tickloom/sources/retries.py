"""Retry logic for failed writes."""

import logging
from collections.abc import Callable
from typing import TypeVar

# Maximum number of attempts per load before the error is propagated.
MAX_LOAD_ATTEMPTS = 3

_log = logging.getLogger(__name__)
T = TypeVar("T")


def with_retries(
    action: Callable[[], T], description: str, attempts: int = MAX_LOAD_ATTEMPTS
) -> T:
    """Run an idempotent action with retries, propagating the error if the last attempt fails."""
    for attempt in range(1, attempts):
        try:
            return action()
        except Exception as error:
            reason = str(error).partition("\n")[0]
            _log.warning(
                "Attempt %d of %d to %s failed: %s",
                attempt,
                attempts,
                description,
                reason,
            )
    return action()
