"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from barloom import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``barloom.plans`` and ``barloom.streaming``, keyed by name.

    A job is a public function whose first parameters are ``(spark, data_dir)``. Functions named ``read_...``
    are input readers and are excluded.
    """
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_full_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs that require only ``spark`` and ``data_dir``. The others also require ticker arguments."""
    return {
        name: job
        for name, job in get_all_jobs().items()
        if all(
            param.default is not param.empty
            for param in list(inspect.signature(job).parameters.values())[2:]
        )
    }
