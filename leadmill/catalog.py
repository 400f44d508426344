"""Catalog of named queries and streaming jobs for the CLI and schedulers."""

import inspect
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leadmill.streaming.job import StreamJob
from leadmill.streaming.landing import ArchiveIngest, ReleaseWatch
from leadmill.streaming.records import LeadSnapshots, StatusAlerts
from leadmill.streaming.traffic import RequestTraffic

_QUERY_PACKAGES = "plans intake serving quality history markets networks models".split()
_PARSERS = {int: int, float: float, datetime: datetime.fromisoformat}

STREAMS: dict[str, type[StreamJob]] = {
    "archive_ingest": ArchiveIngest,
    "release_completeness": ReleaseWatch,
    "lead_snapshots": LeadSnapshots,
    "status_alerts": StatusAlerts,
    "request_traffic": RequestTraffic,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"leadmill.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_arguments(
    query: Callable, overrides: Iterable[str], defaults: Mapping[str, Any]
) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` overrides and merge them over the ``defaults`` the query accepts.

    String parameters, such as search terms, are required. Raises ``ValueError`` if one is missing
    or an override names an unknown parameter.
    """
    _, _, *parameters = inspect.signature(query).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in parameters}
    arguments = {name: value for name, value in defaults.items() if name in types}
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in types:
            raise ValueError(
                f"{query.__name__} takes {', '.join(types) or 'nothing'}, not {name}"
            )
        arguments[name] = _PARSERS.get(types[name], str)(raw_value)
    if missing := [
        name for name, type_ in types.items() if type_ is str and name not in arguments
    ]:
        raise ValueError(f"{query.__name__} needs a value for {', '.join(missing)}")
    return arguments
