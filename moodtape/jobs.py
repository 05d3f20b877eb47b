"""Job discovery for the CLI and tests."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from moodtape import models, plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, member in vars(import_module(module.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.name
                )
                if is_module_function and _is_job(member):
                    jobs[name] = member
    return jobs


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not func.__name__.startswith("_")
        and required == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
