"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strandline.plans import (
    annotation,
    clusters,
    features,
    genomes,
    ingest,
    reads,
    staging,
    streams,
    validation,
)

_QUERY_MODULES = (
    ingest,
    staging,
    validation,
    annotation,
    features,
    reads,
    genomes,
    clusters,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
