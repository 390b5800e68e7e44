"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    audits,
    builds,
    checks,
    dashboard,
    estimates,
    learning,
    names,
    star,
    streams,
    updates,
)

_MODULES = (
    star,
    builds,
    checks,
    audits,
    dashboard,
    updates,
    streams,
    estimates,
    names,
    learning,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
