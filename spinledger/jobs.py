"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spinledger.plans import (
    catalog,
    learning,
    listeners,
    loads,
    monitoring,
    previews,
    publishing,
)
from spinledger.streaming import jobs as streams

_JOB_MODULES = (
    loads,
    previews,
    publishing,
    monitoring,
    listeners,
    catalog,
    learning,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions by name. Each takes ``(spark, data_dir)`` first."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
