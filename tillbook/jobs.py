"""Discover jobs by function signature, so new jobs need no registration."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame

from tillbook import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming retail jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    return (
        not function.__name__.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(function)["return"] is DataFrame
    )
