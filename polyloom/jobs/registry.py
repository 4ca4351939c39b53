"""Job discovery and lookup of each job's equivalent SQL query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs(package: str = __package__) -> dict[str, Job]:
    """Return a package's jobs by name: public functions that take (spark, data_dir) and return a DataFrame."""
    module_names = (
        info.name
        for info in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        )
    )
    members = (
        member
        for name in module_names
        for member in vars(importlib.import_module(name)).values()
    )
    return dict(
        sorted(
            {member.__name__: member for member in members if _is_job(member)}.items()
        )
    )


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to running a job with its default arguments, or None if there is none."""
    if not (package := inspect.getmodule(job).__package__):
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
