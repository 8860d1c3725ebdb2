"""Catalogue of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hairline.queries import (
    dataset,
    feedback,
    monitoring,
    pictures,
    replies,
    runs,
    scoring,
    streams,
    training,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            dataset,
            pictures,
            training,
            scoring,
            replies,
            runs,
            feedback,
            monitoring,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
