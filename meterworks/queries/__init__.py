"""Entry points of the form `(spark, data_dir)` that run each job on a table directory with arguments from `settings`.

Queries that write tables use a new directory under `spark.checkpoint.dir`. To customize the arguments or the
output path, call the underlying job or operator directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterworks.queries import (
    audits,
    billing,
    deliveries,
    jobs,
    requests,
    routing,
    streams,
    usage,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (
            audits,
            billing,
            deliveries,
            jobs,
            requests,
            routing,
            streams,
            usage,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
