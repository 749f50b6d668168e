"""The queries that run on a data folder, by name, and the plain SQL that states their results.

Each package offers its queries in a module `queries`. Where a result can be stated exactly, the
package's `sql` folder has it as DuckDB SQL over the same tables, which the tests compare it with.
"""

import re
from collections.abc import Callable
from importlib import import_module, resources
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = "sources warehouse plans quality reports streaming mining learning".split()


def discover_queries() -> dict[str, Query]:
    modules = [import_module(f"trastienda.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """The SQL file of that name, if there is one, with each `{{other}}` as a subquery."""
    for package in PACKAGES:
        file = resources.files(f"trastienda.{package}") / "sql" / f"{name}.sql"
        if file.is_file():
            text = file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda used: f"(\n{load_reference_sql(used[1])})",
                text,
            )
    return None
