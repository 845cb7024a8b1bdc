"""Discover jobs and load their equivalent SQL definitions."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame

from sheafline import plans, streaming

Job = Callable[..., DataFrame]

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in all ``jobs`` modules, keyed by name."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [*(info.name for info in submodules if info.ispkg), streaming.__name__]
    return {
        name: job
        for module in (
            importlib.import_module(f"{package}.jobs") for package in packages
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def load_sql_definition(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's result from its input tables, if any.

    The query is loaded from ``NAME.sql`` next to the job's module. Shared views listed in a
    ``-- uses:`` line are prepended as CTEs.
    """
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.is_file():
        return None
    query = sql_path.read_text(encoding="utf-8")
    views = _resolve_view_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{view})" for name, view in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the views a query transitively depends on, in topological order."""
    views = {}
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            view = (resources.files(plans) / "views" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            views |= {**_resolve_view_dependencies(view), name: view}
    return views
