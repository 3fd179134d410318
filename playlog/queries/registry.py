"""Registry of all query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlog.queries import (
    discovery,
    estimates,
    extraction,
    loads,
    merges,
    models,
    monthly,
    preparation,
    quality,
    reports,
    retention,
    streams,
)

_MODULES = (
    extraction,
    preparation,
    merges,
    loads,
    quality,
    monthly,
    reports,
    retention,
    streams,
    estimates,
    discovery,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith("_")
}
