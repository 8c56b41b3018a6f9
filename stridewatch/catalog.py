"""Registry of named queries: jobs and reports that run on a data folder and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stridewatch import plans, records, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function under its own name so the CLI can run it."""
    _QUERIES[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, sorted by name."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def load_reference_sql(function: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if the query has no fixed result.

    The SQL is read from the ``sql`` folder next to the query's module and depends on ``records/terms.sql``.
    """
    sql_file = resources.files(function.__module__) / "sql" / f"{function.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(records) / "terms.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text('utf-8')})"
