"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickloom.plans import (
    analytics,
    estimates,
    ingest,
    market,
    messages,
    models,
    quality,
    series,
    storage,
    streams,
)

JOB_MODULES = (
    ingest,
    messages,
    storage,
    analytics,
    series,
    quality,
    market,
    streams,
    estimates,
    models,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
