"""Jobs and operators exposed as functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` is the directory of input tables. Queries that write data take an optional ``output`` path,
which defaults to a new directory under the shared checkpoint directory, and return the written data.

The ``.sql`` files next to the queries are simple DuckDB reference implementations that are not
designed to scale. They document the semantics, and the tests validate the queries against them.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import date
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

# Default reference date for the lookback windows of gap detection and the catalog.
AS_OF = date(2026, 4, 20)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all subpackages, keyed by name."""
    return {
        name: function
        for subpackage in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(subpackage.name), inspect.isfunction
        )
        if function.__module__ == subpackage.name and not name.startswith("_")
    }


@cache
def _load_sql_statements() -> dict[str, str]:
    query_dirs = (entry for entry in files(__name__).iterdir() if entry.is_dir())
    sql_files = (
        entry
        for query_dir in query_dirs
        for entry in query_dir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text()
        for sql_file in sql_files
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the transitive dependencies of ``name`` in dependency order, mapping table alias to statement name."""
    dependencies: dict[str, str] = {}
    for line in re.findall(
        r"^-- uses: (.*)$", _load_sql_statements()[name], re.MULTILINE
    ):
        for dependency, _, alias in (
            item.partition(" as ") for item in line.split(", ")
        ):
            dependencies |= _resolve_dependencies(dependency) | {
                alias or dependency: dependency
            }
    return dependencies


def build_sql(name: str) -> str:
    """Build the query in ``<name>.sql``, prepending the dependencies in its ``-- uses:`` lines as CTEs."""
    ctes = _resolve_dependencies(name) | {name: name}
    definitions = ",\n".join(
        f"{alias} AS (\n{_load_sql_statements()[sql_name]})"
        for alias, sql_name in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
