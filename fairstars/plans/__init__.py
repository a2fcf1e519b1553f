"""Predefined queries over the shop's tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new
directory under ``spark.checkpoint.dir``; to choose the output location, call the underlying job or model directly.

Queries expressible in plain SQL have a DuckDB reference implementation in ``sql/<name>.sql``, which the tests compare
them against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files(__name__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_common_tables(sql: str) -> str:
    """Make a DuckDB query self-contained by prepending the CTEs in ``sql/common_tables.sql``."""
    return (
        f"{(_SQL_FOLDER / 'common_tables.sql').read_text()}\nSELECT * FROM (\n{sql}\n)"
    )


def reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if absent. The SQL expects views named after the input tables."""
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return with_common_tables(sql_file.read_text()) if sql_file.is_file() else None
