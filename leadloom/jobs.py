"""Job discovery for the CLI and other callers that run jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from leadloom import plans

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return public functions defined in the module whose signature starts ``spark, data_dir``."""
    jobs = {}
    for name, func in inspect.getmembers(module, inspect.isfunction):
        is_exported = func.__module__ == module.__name__ and not name.startswith("_")
        if is_exported and list(inspect.signature(func).parameters)[:2] == [
            "spark",
            "data_dir",
        ]:
            jobs[name] = func
    return jobs


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in :mod:`leadloom.plans`, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
