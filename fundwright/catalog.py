"""Catalog of built-in queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "fundwright.plans.channels",
    "fundwright.plans.switches",
    "fundwright.plans.funds",
    "fundwright.plans.transactions",
    "fundwright.plans.flows",
    "fundwright.plans.events",
    "fundwright.plans.runs",
    "fundwright.plans.users",
    "fundwright.plans.reporting",
    "fundwright.streaming",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def queries() -> dict[str, Query]:
    """Return every `queries` module's public functions. Each takes a session and a directory."""
    modules = (import_module(f"{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists in an `expected` directory."""
    return name in _load_statements()


def load_expected_sql(name: str) -> str:
    """Load the DuckDB statement `<name>.sql`, prepending its `-- uses:` dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    statements = _load_statements()
    if not dependencies:
        return statements[name]
    ctes = ",\n".join(f"{dep} AS (\n{statements[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    )
    return list(
        dict.fromkeys(
            [*(n for dep in direct_deps for n in _resolve_dependencies(dep)), name]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in resources.files(package).joinpath("expected").iterdir()
    }
