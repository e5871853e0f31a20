"""Job discovery: finds every ``run_<name>(spark, source, ...)`` function in the library."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "marts",
    "ingest",
    "quality",
    "analytics",
    "sketches",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions keyed by name, in package order."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"sportello.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = member
    return jobs
