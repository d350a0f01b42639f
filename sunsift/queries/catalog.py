"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunsift.queries import (
    analytics,
    audits,
    daily_files,
    dashboard,
    design_files,
    processing,
    streams,
    validation,
)

_MODULES = (
    daily_files,
    design_files,
    validation,
    processing,
    audits,
    dashboard,
    analytics,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
