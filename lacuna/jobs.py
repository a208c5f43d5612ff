"""Discovery of the library's jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lacuna import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``plans`` and ``streaming`` that require only a session and a data directory."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    functions = (value for value in vars(module).values() if inspect.isfunction(value))
    return {
        job.__name__: job
        for job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    is_public = not function.__name__.startswith("_")
    return is_public and inspect.getfullargspec(function).args == ["spark", "data_dir"]
