"""Registry of all reports by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfscore.queries import (
    authors,
    catalog,
    dump,
    learning,
    ratings,
    readers,
    requests,
    streams,
)
from shelfscore.sources.stored import publish_table

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        dump,
        catalog,
        ratings,
        requests,
        authors,
        readers,
        learning,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run one of the named reports on a data directory.

    Publishes a table with the report's name.
    """
    return publish_table(REPORTS[name](spark, data_dir), f"{output}/{name}")
