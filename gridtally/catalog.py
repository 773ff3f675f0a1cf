"""Catalog of runnable jobs, keyed by name, for the CLI and schedulers."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from gridtally import plans

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the jobs in :mod:`gridtally.plans`, keyed by name."""
    return discover_jobs(
        *[
            import_module(f"{plans.__name__}.{module.name}")
            for module in pkgutil.iter_modules(plans.__path__)
        ]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions in ``modules`` whose required parameters are exactly ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_params(function) == ["spark", "data_dir"]
    }


def parameters(job: Job) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def _get_required_params(job: Job) -> list[str]:
    return [
        name
        for name, param in inspect.signature(job).parameters.items()
        if param.default is param.empty
    ]
