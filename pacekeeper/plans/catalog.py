"""Registry of all built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pacekeeper.plans import (
    audiences,
    audits,
    delivery,
    estimates,
    forecasts,
    geo,
    reports,
    steps,
    streams,
    throttles,
    upkeep,
)

JOB_MODULES = (
    reports,
    throttles,
    geo,
    delivery,
    forecasts,
    audits,
    audiences,
    estimates,
    upkeep,
    streams,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
