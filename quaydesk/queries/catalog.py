"""Finding the ready-made queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaydesk.queries import (
    ingest,
    learning,
    reports,
    sheet,
    streams,
    text,
    threads,
    triage,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_default_queries() -> dict[str, Query]:
    """Every query that needs nothing but a session and a data folder."""
    return {
        name: function
        for module in (ingest, threads, reports, sheet, text, triage, streams, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _has_no_required_options(function)
    }


def _has_no_required_options(function: Callable) -> bool:
    options = list(inspect.signature(function).parameters.values())[2:]
    return all(option.default is not option.empty for option in options)
