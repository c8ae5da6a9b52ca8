"""Query lookup by name for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from askedbefore.queries import (
    corpus,
    graph,
    ingest,
    rankers,
    refresh,
    reports,
    similarity,
    splitting,
    steps,
    streams,
    text,
)

MODULES = (
    ingest,
    corpus,
    refresh,
    reports,
    splitting,
    text,
    similarity,
    rankers,
    graph,
    streams,
    steps,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, ordered from ingestion to serving."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
