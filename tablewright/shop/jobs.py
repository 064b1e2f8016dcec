"""Discovery of the shop's jobs and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tablewright import shop

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public shop functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in pkgutil.walk_packages(shop.__path__, f"{shop.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), _is_job
        )
        if not name.startswith("_")
    }


def read_reference_sql(job: Job) -> str | None:
    """Read ``<job name>.sql`` from the job's package, or return None if it does not exist.

    The query defines the job's expected result in DuckDB SQL over the source tables. It documents
    the job, and tests compare the job's output against it.
    """
    sql_file = (
        resources.files(sys.modules[job.__module__].__package__) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )
