"""Look up the built-in jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("posts", "messages", "history", "storage", "streams", "learning")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every module in `JOB_PACKAGES`, keyed by name."""
    jobs: dict[str, Job] = {}
    for package_name in JOB_PACKAGES:
        package = import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                (name, function)
                for name, function in functions
                if function.__module__ == module_info.name and not name.startswith("_")
            )
    return jobs
