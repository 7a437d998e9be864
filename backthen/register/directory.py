"""Mapping of job names to the register's job functions, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from backthen.register import (
    audits,
    configured,
    estimates,
    links,
    lookups,
    maintenance,
    periods,
    predictions,
    reports,
    requests,
    snapshots,
    stored,
    streams,
)

_MODULES = (
    audits,
    configured,
    estimates,
    links,
    lookups,
    maintenance,
    periods,
    predictions,
    reports,
    requests,
    snapshots,
    stored,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
